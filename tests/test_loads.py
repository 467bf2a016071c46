"""One warehouse over many loads: all history stays, all tables change together, late changes move fact rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators import facts as fx
from starloom.operators.facts import FACT
from starloom.plans import loads
from starloom.session import scratch_dir
from starloom.sources.snapshots import TableSet


@pytest.fixture(scope="module")
def timely(spark, sf_dir):
    """Every fact row's versions after both extracts, with all changes applied in time."""
    return loads.load_next_extract(spark, sf_dir).collect()


def test_successive_nights_add_up(spark, sf_dir, duck):
    rows = [r.asDict() for r in loads.run_successive_nights(spark, sf_dir).collect()]
    assert len(rows) == 15 and not any(r["facts_without_row"] for r in rows)
    for table in {r["table_name"] for r in rows}:
        so_far = 0
        for r in sorted((r for r in rows if r["table_name"] == table), key=lambda r: r["night"]):
            so_far += r["rows_added"]
            assert r["rows"] == so_far
    early = "CAST(strptime(order_date, '%m/%d/%Y %H:%M') AS DATE) < DATE '2018-07-01'"
    lines = {1: "FROM order_lines", 2: f"FROM (FROM order_lines UNION ALL BY NAME FROM next_order_lines WHERE {early})",
             3: "FROM (FROM order_lines UNION ALL BY NAME FROM next_order_lines)"}
    for night, source in lines.items():
        stored = {r["table_name"]: r["rows"] for r in rows if r["night"] == night}
        assert stored[FACT] == duck.execute(f"SELECT count(DISTINCT order_item_id) {source}").fetchone()[0]
        combinations = duck.execute(f"SELECT count(*) FROM (SELECT DISTINCT shipping_mode, delivery_status {source})")
        assert stored["dim_shipment"] == combinations.fetchone()[0]


def test_a_load_is_all_or_nothing(spark, sf_dir, monkeypatch):
    root = scratch_dir(spark, "warehouse")
    lines, names, updates = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in
                             ("order_lines", "country_names", "customer_updates"))
    first = loads.load_lines(spark, root, "first", lines.where("src_row < 100"), names)
    stored = sorted(first.read("dim_customer").collect())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(fx, "load_fact", stop)
        loads.load_lines(spark, root, "second", lines, names, updates)
    assert TableSet.latest(spark, root) == first
    second = loads.load_lines(spark, root, "second", lines, names, updates)
    keys = {r.customer_sk: (r.customer_id, r.scd_start_date) for r in second.read("dim_customer").collect()}
    assert all(keys[r.customer_sk] == (r.customer_id, r.scd_start_date) for r in stored)
    assert second.read(FACT).count() == lines.select("order_item_id").distinct().count()
    assert loads.load_lines(spark, root, "second", lines, names, updates) == second
    # The same changes under another name are no longer after the current versions.
    with pytest.raises(ValueError, match="not after the current version"):
        loads.load_lines(spark, root, "third", lines, names, updates)
    assert TableSet.latest(spark, root) == second


def test_many_loads_leave_few_folders(spark, sf_dir):
    root = scratch_dir(spark, "warehouse")
    lines = spark.read.parquet(f"{sf_dir}/order_lines.parquet").where("order_date LIKE '5/%/2015 %'")
    names = spark.read.parquet(f"{sf_dir}/country_names.parquet")
    tables = loads.load_lines(spark, root, "start", lines.limit(0), names)
    assert tables.read(FACT).count() == 0
    rows = fx.load_fact(lines, names, *[tables.read(t) for t in loads.DIMENSION_KEYS]).repartition(1).cache()
    for i in range(fx.MOST_PIECES + 3):
        tables = tables.commit({FACT: fx.add_rows(tables, rows.where(F.col("order_item_id") % 11 == i))})
        assert len(tables.of(FACT)) <= fx.MOST_PIECES + 1
    assert tables.read(FACT).count() == rows.count()


def test_late_changes_give_the_history_of_timely_ones(spark, sf_dir, timely):
    timely = {r.order_item_id: r for r in timely}
    moved = loads.apply_late_customer_changes(spark, sf_dir).collect()
    versions = {r.order_item_id: r.new_version_start for r in moved}
    assert moved and len(versions) == len(moved)
    for item, r in timely.items():
        assert versions.get(item, dt.date(1900, 1, 1)) == r.customer_version_start
    for r in moved:
        assert r.new_version_start <= r.order_day and r.new_segment == timely[r.order_item_id].customer_segment


def test_late_changes_applied_again_move_nothing(spark, sf_dir):
    tables = loads.warehouse_of_both_extracts(spark, sf_dir, customer_changes=False)
    updates = spark.read.parquet(f"{sf_dir}/customer_updates.parquet")
    before = tables.read(FACT)
    after, moved = loads.correct_customer_history(tables, updates)
    columns = [c for c in before.columns if c != "customer_sk"]
    assert after.read(FACT).select(columns).exceptAll(before.select(columns)).count() == 0
    assert after.read(FACT).count() == before.count()
    assert before.select("order_item_id", "customer_sk").exceptAll(
        after.read(FACT).select("order_item_id", "customer_sk")).count() == moved.count()
    assert loads.correct_customer_history(after, updates)[1].count() == 0


def test_segments_then_and_now_add_up(spark, sf_dir, timely):
    rows = loads.sales_by_segment_then_and_now(spark, sf_dir).collect()
    assert sum(r["lines"] for r in rows) == len(timely)
    for segment, lines in Counter(r.customer_segment for r in timely).items():
        assert sum(r["lines"] for r in rows if r.segment_then == segment) == lines
    assert any(r.segment_then != r.segment_now for r in rows)
