"""Type 2 merges, append-only and junk dimensions, keys and the fact, on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators import dimensional as dim
from starloom.operators.completions import apply_completions
from starloom.operators.keys import assign_dense_keys
from starloom.operators.relational import lookup_version

D = dt.date


def _products(spark):
    base = spark.createDataFrame([(1, 1, "Tent", 10.0, 0, 5), (2, 2, "Lamp", 20.0, 0, 6)],
                                 "product_sk long, product_card_id long, product_name string, "
                                 "product_price double, product_status int, category_id long")
    return base.withColumn(dim.START, F.lit(D(1900, 1, 1))).withColumn(dim.END, F.lit(None).cast("date"))


def _merge(dimdf, batch):
    return dim.scd2_merge(dimdf, batch, "product_card_id", "product_sk", ["product_price"],
                          ["product_name", "product_status"], carry=["category_id"])


def test_price_change_opens_version_and_replay_is_noop(spark):
    batch = spark.createDataFrame(
        [(1, "Tent", 12.0, 0, D(2017, 1, 1)), (1, "Tent II", 12.0, 1, D(2017, 6, 1)),
         (2, "Lamp X", 20.0, 0, D(2017, 3, 1)), (3, "New", 5.0, 0, D(2017, 2, 1))],
        "product_card_id long, product_name string, product_price double, product_status int, effective_date date")
    once = _merge(_products(spark), batch)
    rows = sorted((r.product_card_id, r.scd_start_date, r.scd_end_date, r.product_price, r.product_name,
                   r.category_id) for r in once.collect())
    assert rows == [
        (1, D(1900, 1, 1), D(2017, 1, 1), 10.0, "Tent", 5),
        (1, D(2017, 1, 1), None, 12.0, "Tent II", 5),
        (2, D(1900, 1, 1), None, 20.0, "Lamp X", 6),
        (3, D(1900, 1, 1), None, 5.0, "New", None),
    ]
    assert once.select("product_sk").distinct().count() == 4
    twice = _merge(once, batch)
    def strip(df):
        return sorted(tuple(r) for r in df.drop("product_sk").collect())
    assert strip(twice) == strip(once)


def test_null_tracked_values_compare_equal(spark):
    d = spark.createDataFrame([(1, 1, None, "a", D(1900, 1, 1), None)],
                              "sk long, k long, seg string, name string, scd_start_date date, scd_end_date date")
    b = spark.createDataFrame([(1, None, "b", D(2018, 1, 1)), (1, "x", "b", D(2018, 2, 1))],
                              "k long, seg string, name string, effective_date date")
    out = sorted((r.scd_start_date, r.seg, r.name) for r in dim.scd2_merge(d, b, "k", "sk", ["seg"], ["name"])
                 .collect())
    assert out == [(D(1900, 1, 1), None, "b"), (D(2018, 2, 1), "x", "b")]


def test_version_lookup_as_of(spark):
    d = spark.createDataFrame([(1, 7, D(1900, 1, 1), D(2017, 1, 1)), (2, 7, D(2017, 1, 1), None)],
                              "sk long, k long, scd_start_date date, scd_end_date date")
    f = spark.createDataFrame([(7, dt.datetime(2016, 12, 31, 23, 0)), (7, dt.datetime(2017, 1, 1, 0, 0)),
                               (8, dt.datetime(2017, 1, 1, 0, 0))], "k long, t timestamp_ntz")
    got = sorted((r.k, r.t, r.sk) for r in lookup_version(f, d, "k", F.col("t"), "sk").collect())
    assert [g[2] for g in got] == [1, 2, -1]


def test_dense_keys_do_not_depend_on_partitioning(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("x")).distinct()
    for parts in (1, 3, 16):
        got = assign_dense_keys(ids.repartition(parts), ["x"], key="k", partitions=parts)
        rows = got.orderBy("x").collect()
        assert [r.k for r in rows] == list(range(1, len(rows) + 1))


def test_append_members_keeps_old_keys(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x")], "sk long, c string, s string")
    inc = spark.createDataFrame([("a", None), ("c", "y"), ("b", "x"), ("c", "y"), (None, None)], "c string, s string")
    out = {(r.c, r.s): (r.sk, r.is_new) for r in dim.append_members(old, inc, ["c", "s"], "sk").collect()}
    assert out[("a", None)] == (1, False) and out[("b", "x")] == (2, False)
    assert out[("c", "y")][1] and out[(None, None)][1]
    assert {out[("c", "y")][0], out[(None, None)][0]} == {3, 4}


def test_date_dimension_span(spark):
    cal = dim.date_dimension(spark)
    assert cal.count() == 5844
    first = cal.orderBy("date_key").first()
    assert first.date_key == 20140101 and first.iso_weekday == 3


def test_completion_update_keeps_latest_and_is_idempotent(spark):
    fact = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1, 10, 0), None, None), (2, dt.datetime(2020, 1, 1, 10, 0),
                                                           dt.datetime(2020, 1, 2, 10, 0), 24)],
        "order_item_id long, accm_txn_create_time timestamp_ntz, accm_txn_complete_time timestamp_ntz, "
        "txn_process_time_hours long")
    feed = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1, 12, 30)), (1, dt.datetime(2020, 1, 1, 11, 0)), (1, None),
         (2, dt.datetime(2020, 1, 1, 11, 0)), (9, dt.datetime(2020, 1, 1, 11, 0))],
        "order_item_id long, accm_txn_complete_time timestamp_ntz")
    once = apply_completions(fact, feed)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, dt.datetime(2020, 1, 1, 10, 0), dt.datetime(2020, 1, 1, 12, 30), 2),
                    (2, dt.datetime(2020, 1, 1, 10, 0), dt.datetime(2020, 1, 2, 10, 0), 24)]
    assert sorted(tuple(r) for r in apply_completions(once, feed).collect()) == rows


def test_suffix_duplicates_numbers_repeats_in_order(spark):
    from starloom.operators.relational import suffix_duplicates
    rows = [(i, v) for i, v in enumerate(["a", "b", "a", None, "a", "b", None, "c"])]
    df = spark.createDataFrame(rows, "o long, v string")
    got = {r.o: r.suffix for r in suffix_duplicates(df, "v", ["o"]).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 0, 4: 2, 5: 1, 6: 1, 7: 0}


def test_primary_key_check_reports_nulls_and_duplicates(spark):
    from starloom.operators.checks import check_primary_key
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (None, "w")], "k long, v string")
    got = {(r.k, r.rows, r.problem) for r in check_primary_key(df, ["k"]).collect()}
    assert got == {(1, 2, "duplicate_key"), (None, 1, "null_key")}
