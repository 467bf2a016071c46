"""Accumulating-fact completion update.

Instead of one update statement per feed row, the feed is reduced to one
latest time per order line with a partial (map-side) aggregation and applied
with one join, so a hot id never reaches a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import elapsed_hours

KEY = "order_item_id"
CREATE = "accm_txn_create_time"
COMPLETE = "accm_txn_complete_time"
HOURS = "txn_process_time_hours"


def latest_completions(feed: DataFrame, key: str = KEY, time: str = COMPLETE) -> DataFrame:
    """``(key, time)``: the latest non-NULL feed time per id; NULL-time rows are ignored."""
    return (feed.select(key, time).where(F.col(time).isNotNull())
            .groupBy(key).agg(F.max(time).alias(time)))


def apply_completions(fact: DataFrame, feed: DataFrame, key: str = KEY) -> DataFrame:
    """Set completion time and whole process hours on the fact from the feed.

    The completion time is the latest feed time, never earlier than a time
    already stored; hours are recomputed from the stored creation time.
    Feed ids without a fact row add nothing.  Applying the same feed twice
    gives the same rows.
    """
    latest = latest_completions(feed, key).withColumnRenamed(COMPLETE, "_feed_time")
    out = fact.join(latest, key, "left")
    complete = F.greatest(F.col(COMPLETE), F.col("_feed_time"))
    out = out.withColumn(COMPLETE, complete).drop("_feed_time")
    return out.withColumn(HOURS, elapsed_hours(F.col(CREATE), F.col(COMPLETE)))


def orphan_feed_ids(feed: DataFrame, known: DataFrame, key: str = KEY, time: str = COMPLETE) -> DataFrame:
    """Feed ids matching no known id: ``(key, feed_rows, latest_time)``; NULL-time rows count."""
    ids = known.select(key).where(F.col(key).isNotNull()).distinct()
    agg = feed.groupBy(key).agg(F.count("*").alias("feed_rows"), F.max(time).alias("latest_time"))
    return agg.join(ids, key, "left_anti")
