"""Streams restarted on the same checkpoint neither lose nor double events."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from starloom.operators.completions import apply_completions
from starloom.operators.facts import FACT, add_rows, read_fact
from starloom.schema import EXTRACT_SCHEMA
from starloom.sources.snapshots import TableSet
from starloom.streaming.completions import start_completion_stream, unmatched_ids
from starloom.streaming.ingest import ingested, start_extract_ingest

T = dt.datetime


def _fact(spark):
    rows = [(i, 100 + i, 1, 1, 1, 1, 20150101, 20150102, 1, 1.0, 0.0, 1.0, 0.5, T(2015, 1 + i % 3, 1, 10, 0),
             None, None) for i in range(1, 7)]
    return spark.createDataFrame(
        rows, "order_item_id long, order_id long, customer_sk long, product_sk long, location_sk long, "
              "shipment_sk long, order_date_key int, shipping_date_key int, order_item_quantity int, "
              "sales_amount double, order_item_discount double, order_item_total double, "
              "order_profit_per_order double, accm_txn_create_time timestamp_ntz, "
              "accm_txn_complete_time timestamp_ntz, txn_process_time_hours long")


def store_fact(spark, root):
    """A warehouse that holds nothing but the small fact."""
    tables = TableSet.latest(spark, root)
    return tables.commit({FACT: add_rows(tables, _fact(spark))})


FEED = [[(1, T(2015, 1, 1, 12, 0)), (2, T(2015, 2, 1, 9, 0))],
        [(1, T(2015, 1, 1, 11, 0)), (9, T(2015, 1, 1, 11, 0)), (3, None)],
        [(3, T(2015, 3, 2, 10, 0)), (1, T(2015, 1, 1, 12, 0))],
        [(2, T(2015, 2, 3, 0, 0)), (5, T(2015, 2, 1, 10, 59))]]


def test_completion_stream_restart_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    fact_path, feed_dir, ckpt, unmatched = f"{base}/fact", f"{base}/feed", f"{base}/ckpt", f"{base}/unmatched"
    store_fact(spark, fact_path)
    schema = "order_item_id long, accm_txn_complete_time timestamp_ntz"
    for i, rows in enumerate(FEED[:2]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed_dir}/f{i}")
    start_completion_stream(spark, f"{feed_dir}/*", fact_path, ckpt, unmatched).awaitTermination()
    for i, rows in enumerate(FEED[2:], start=2):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed_dir}/f{i}")
    start_completion_stream(spark, f"{feed_dir}/*", fact_path, ckpt, unmatched).awaitTermination()
    # A third start on the same checkpoint finds nothing new.
    start_completion_stream(spark, f"{feed_dir}/*", fact_path, ckpt, unmatched).awaitTermination()
    feed = spark.createDataFrame([r for rows in FEED for r in rows], schema)
    expected = sorted(tuple(r) for r in apply_completions(_fact(spark), feed).collect())
    got = sorted(tuple(r) for r in read_fact(TableSet.latest(spark, fact_path)).collect())
    assert got == expected
    assert [r.order_item_id for r in unmatched_ids(spark, unmatched).collect()] == [9]


def test_extract_ingest_restart_keeps_each_line_once(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    src, target, quarantine, ckpt = f"{base}/src", f"{base}/t", f"{base}/q", f"{base}/ckpt"
    lines = spark.read.parquet(f"{sf_dir}/order_lines.parquet").select(*EXTRACT_SCHEMA.names)
    # An invented unreadable order date, to be quarantined.
    bad = lines.limit(1).withColumn("src_row", F.lit(10 ** 9)).withColumn("order_date", F.lit("31/31/2015 99:99"))
    lines = lines.unionByName(bad)
    bounds = [0, 2000, 4000, 10 ** 10]
    for i in range(3):
        lines.where((F.col("src_row") >= bounds[i]) & (F.col("src_row") < bounds[i + 1])).coalesce(1).write.parquet(
            f"{src}/p{i}")
        start_extract_ingest(spark, f"{src}/*", target, quarantine, ckpt).awaitTermination()
    got = ingested(spark, target)
    assert got.count() == got.select("order_item_id").distinct().count()
    good = lines.where(F.col("src_row") < 10 ** 9)
    assert got.count() == good.select("order_item_id").distinct().count()
    firsts = good.groupBy("order_item_id").agg(F.min("src_row").alias("src_row"))
    assert got.join(firsts, ["order_item_id", "src_row"], "left_anti").count() == 0
    assert spark.read.parquet(quarantine).count() == 1


def test_files_that_arrived_together_are_ingested_together(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    line = spark.read.parquet(f"{sf_dir}/order_lines.parquet").select(*EXTRACT_SCHEMA.names).limit(1)
    for i, row in enumerate([7, 3, 5]):
        line.withColumn("src_row", F.lit(row).cast("long")).coalesce(1).write.parquet(f"{base}/src/p{i}")
    start_extract_ingest(spark, f"{base}/src/*", f"{base}/t", f"{base}/q", f"{base}/ckpt").awaitTermination()
    assert [r.src_row for r in ingested(spark, f"{base}/t").collect()] == [3]
