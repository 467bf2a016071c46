"""Completion events applied continuously to the stored accumulating fact.

The stream keeps no state: each micro-batch of feed rows goes to the same
month-rewriting update that the batch job uses.
That update keeps the later of the stored and incoming times, so replaying
a micro-batch after a restart, late events and repeated events all leave the
fact unchanged; the checkpoint records which input files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.completions import COMPLETE, KEY
from starloom.operators.facts import update_completions

FEED_SCHEMA = f"{KEY} bigint, {COMPLETE} timestamp_ntz"


def start_completion_stream(spark: SparkSession, feed_dir: str, warehouse_dir: str, checkpoint: str,
                            unmatched_dir: str, files_per_batch: int = 1000,
                            available_now: bool = True) -> StreamingQuery:
    """Start applying feed files under ``feed_dir`` to the fact of the warehouse in ``warehouse_dir``.

    Feed ids matching no fact row are written per micro-batch under
    ``unmatched_dir`` (a replayed batch replaces its own report).
    """
    feed = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(feed_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        orphans = update_completions(s, warehouse_dir, batch)
        orphans.select(KEY).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(unmatched_dir)

    writer = (feed.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def unmatched_ids(spark: SparkSession, unmatched_dir: str) -> DataFrame:
    """Distinct feed ids that matched no fact row over all micro-batches."""
    return spark.read.parquet(unmatched_dir).select(KEY).distinct()
