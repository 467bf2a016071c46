"""Loads and updates that stop halfway, and values at the edge of what the rules accept."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starloom.operators.checks import duplicate_keys
from starloom.operators.facts import FACT, read_fact, update_completions
from starloom.plans import warehouse
from starloom.session import checkpoint_root, scratch_dir
from starloom.sources.snapshots import TableSet
from starloom.sources.versioned import committed_loads, read_current, refresh
from tests.test_streaming import store_fact


def test_a_stopped_update_loses_no_fact_row(spark):
    path = scratch_dir(spark, "fact")

    def stored():
        return sorted(map(tuple, read_fact(TableSet.latest(spark, path)).collect()), key=repr)

    tables = store_fact(spark, path)
    before = stored()
    ids = [r[0] for r in before]
    feed = spark.createDataFrame([(ids[0], dt.datetime(2030, 1, 1)), (-5, None)],
                                 "order_item_id bigint, accm_txn_complete_time timestamp_ntz")
    # What an update leaves that stopped before its marker was finished: new folders, a marker without _SUCCESS.
    tables.write(FACT, tables.read(FACT).limit(1), "order_month")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/_loads/99999999-stopped")
    assert len(committed_loads(spark, f"{path}/_loads")) == 1
    assert stored() == before
    assert [r[0] for r in update_completions(spark, path, feed).collect()] == [-5]
    after = {r.order_item_id: r.accm_txn_complete_time for r in read_fact(TableSet.latest(spark, path)).collect()}
    assert sorted(after) == sorted(ids) and after[ids[0]] == dt.datetime(2030, 1, 1)


def test_an_empty_load_shows_as_empty(spark):
    path = scratch_dir(spark, "loads")
    refresh(spark.range(3), path)
    assert read_current(spark, path).count() == 3
    refresh(spark.range(0), path)
    assert read_current(spark, path).count() == 0


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://example:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    session = type("Session", (), {"sparkContext": Context()})()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_version_reports_hold_their_laws(spark, sf_dir):
    history = warehouse.customer_history_report(spark, sf_dir).collect()
    assert all((r.version_number == 1) == (r.changed_columns == []) for r in history)
    sales = warehouse.sales_by_product_price_version(spark, sf_dir)
    old, new = (spark.read.parquet(f"{sf_dir}/{t}.parquet").select("order_item_id") for t in ("order_lines", "next_order_lines"))
    assert sales.agg(F.sum("lines")).first()[0] == old.union(new).distinct().count()
    late = warehouse.late_delivery_by_destination(spark, sf_dir)
    orders = spark.read.parquet(f"{sf_dir}/order_lines.parquet").select("order_id").distinct().count()
    assert late.agg(F.sum("orders")).first()[0] == orders and late.where("order_country IS NULL").count() == 0
