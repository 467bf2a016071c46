"""The accumulating order-item fact: load, partitioned storage and completion updates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import date_key, parse_export_time, try_parse_export_time
from starloom.operators.completions import (
    COMPLETE, CREATE, HOURS, KEY, apply_completions, latest_completions, orphan_feed_ids,
)
from starloom.operators.relational import distinct_lines, lookup_key, lookup_version, translate_geography
from starloom.session import guard_union_partitioning
from starloom.sources.snapshots import Piece, TableSet, month_name

LOCATION_COLUMNS = ["order_city", "order_state", "order_country", "order_region", "market"]
MEASURES = ["order_item_quantity", "sales_amount", "order_item_discount", "order_item_total",
            "order_profit_per_order"]
FACT_COLUMNS = ["order_item_id", "order_id", "customer_sk", "product_sk", "location_sk", "shipment_sk",
                "order_date_key", "shipping_date_key", *MEASURES, CREATE, COMPLETE, HOURS]
FACT = "fact_order_item"
PARTITION = "order_month"
#: A month in more folders than this is written anew.
MOST_PIECES = 8


def load_fact(order_lines: DataFrame, names: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
              dim_location: DataFrame, dim_shipment: DataFrame) -> DataFrame:
    """One fact row per distinct order line with dimension keys, date keys and measures.

    Type 2 dimensions are looked up as of the order day; location and
    shipment by their attributes with NULLs equal.  Any miss gives -1.  Times
    are ``order_time`` and ``shipping_time`` if the lines have them, else they
    are read from the exported texts, and an unreadable order date fails the
    job.  A line without an order day takes the current versions.
    """
    if "order_time" not in order_lines.columns:
        order_lines = (order_lines.withColumn("order_time", parse_export_time(F.col("order_date")))
                       .withColumn("shipping_time", try_parse_export_time(F.col("shipping_date"))))
    need = ["src_row", "order_item_id", "order_id", "customer_id", "product_card_id", "order_time",
            "shipping_time", "shipping_mode", "delivery_status", *LOCATION_COLUMNS, *MEASURES]
    lines = distinct_lines(order_lines.select(*need))
    lines = translate_geography(lines, names)
    lines = lines.withColumnRenamed("order_time", CREATE).withColumnRenamed("shipping_time", "_ship_time")
    day = F.coalesce(F.to_date(CREATE), F.lit("9999-12-31").cast("date"))
    lines = lookup_version(lines, dim_customer, "customer_id", day, "customer_sk")
    lines = lookup_version(lines, dim_product, "product_card_id", day, "product_sk")
    lines = lookup_key(lines, dim_location, LOCATION_COLUMNS, "location_sk")
    lines = lookup_key(lines, dim_shipment, ["shipping_mode", "delivery_status"], "shipment_sk")
    return lines.select(
        "order_item_id", "order_id", "customer_sk", "product_sk", "location_sk", "shipment_sk",
        date_key(F.col(CREATE)).alias("order_date_key"),
        date_key(F.col("_ship_time")).alias("shipping_date_key"),
        *MEASURES, CREATE,
        F.lit(None).cast("timestamp_ntz").alias(COMPLETE),
        F.lit(None).cast("bigint").alias(HOURS))


def with_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(PARTITION, F.date_format(F.col(CREATE), "yyyy-MM"))


def read_fact(tables: TableSet) -> DataFrame:
    return tables.read(FACT).select(*FACT_COLUMNS)


def months_of(rows: DataFrame) -> list[str]:
    """The months that ``rows`` stand in; the calendar bounds their number."""
    return [month_name(r[0]) for r in rows.select(PARTITION).distinct().collect()]


def add_rows(tables: TableSet, rows: DataFrame) -> list[Piece]:
    """The folders of the fact with ``rows``, none of them stored yet, added to their months.

    Months keep the folders they have.  One that would have more than
    :data:`MOST_PIECES` is written anew as one, so readers open a bounded
    number of folders however many loads there were.
    """
    pieces = [*tables.of(FACT), *tables.write(FACT, with_partition(rows), PARTITION)]
    crowded = {m for m, n in Counter(p.month for p in pieces).items() if n > MOST_PIECES}
    if crowded:
        whole = tables.draft({FACT: pieces}).read(FACT, crowded)
        pieces = [p for p in pieces if p.month not in crowded] + tables.write(FACT, whole, PARTITION)
    return pieces


def replace_months(tables: TableSet, months: Collection[str], rows: DataFrame) -> list[Piece]:
    """The folders of the fact with all of ``months`` replaced by ``rows``."""
    return [p for p in tables.of(FACT) if p.month not in months] + tables.write(FACT, rows, PARTITION)


def update_completions(spark: SparkSession, warehouse_dir: str, feed: DataFrame) -> DataFrame:
    """Apply the feed to the stored fact, rewriting only months that hold changed rows.

    Changed rows are those whose completion time moves forward.  A stop at any
    moment leaves the fact as it was, and the rerun does the whole update.
    Returns the feed ids that match no fact row.
    """
    guard_union_partitioning(spark)
    tables = TableSet.latest(spark, warehouse_dir)
    stored = tables.read(FACT)
    latest = latest_completions(feed).withColumnRenamed(COMPLETE, "_feed_time")
    months = months_of(stored.select(KEY, PARTITION, COMPLETE).join(latest, KEY)
                       .where(F.col(COMPLETE).isNull() | (F.col("_feed_time") > F.col(COMPLETE))))
    if months:
        updated = apply_completions(tables.read(FACT, months), feed)
        tables.commit({FACT: replace_months(tables, months, updated)})
    return orphan_feed_ids(feed, stored.select(KEY))
