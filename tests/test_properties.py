"""Properties: round trips, non-overlapping histories, no lost rows, and plan shapes."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import format_by_year, normalize_mixed_date, parse_export_time
from starloom.plans import analytics, entities, profiling, quality, warehouse


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 12, 31)),
                min_size=1, max_size=40))
def test_year_format_reads_back_to_the_same_day(spark, times):
    times = [t.replace(second=0, microsecond=0) for t in times]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    back = df.select(normalize_mixed_date(format_by_year(F.col("t"))).alias("d")).collect()
    assert [r.d for r in back] == [t.date() for t in times]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 12, 31)),
                min_size=1, max_size=40))
def test_export_text_parses_back(spark, times):
    texts = [f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02d}" for t in times]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r.t for r in df.select(parse_export_time(F.col("s")).alias("t")).collect()]
    assert got == [t.replace(second=0, microsecond=0) for t in times]


def test_customer_histories_never_overlap(spark, sf_dir):
    dim = warehouse.apply_customer_changes(spark, sf_dir).toPandas()
    for _, g in dim.groupby("customer_id"):
        g = g.sort_values("scd_start_date")
        starts, ends = list(g.scd_start_date), list(g.scd_end_date)
        assert sum(e is None for e in ends) == 1 and ends[-1] is None
        assert all(ends[i] == starts[i + 1] for i in range(len(g) - 1))
    assert dim.customer_sk.is_unique


PLANNED = [analytics.sales_by_market_month, analytics.customer_reorder_gaps, analytics.top_products_by_sales_per_year,
           entities.customer_entity, entities.assemble_order_lines, quality.duplicate_order_item_ids,
           profiling.pattern_profile, profiling.value_distribution_profile, warehouse.late_arriving_lines,
           warehouse.apply_customer_changes]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plans_stay_in_the_jvm_and_never_pair_all_rows(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
