"""Dimensional modelling: Type 2 histories, append-only and junk dimensions, calendars.

Intervals are ``[scd_start_date, scd_end_date)`` with a NULL end meaning
current.  Merging a change batch is one window computation per key: existing
versions and batch rows are sorted by date, a row opens a version only when
its tracked values differ from the event before it, and untracked values of
a version come from the last event that belongs to it.  Replaying a batch
therefore changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import late_flag
from starloom.operators.keys import assign_dense_keys, max_key
from starloom.session import guard_union_partitioning

START = "scd_start_date"
END = "scd_end_date"
OPEN_START = dt.date(1900, 1, 1)


def initial_versions(df: DataFrame, key: str, sk: str, columns: Sequence[str],
                     start: dt.date = OPEN_START) -> DataFrame:
    """First load: one open version per row of ``df`` (already one row per key)."""
    out = df.select(*columns).withColumn(START, F.lit(start)).withColumn(END, F.lit(None).cast("date"))
    return assign_dense_keys(out, [key], key=sk).select(sk, *columns, START, END)


def _same(a: Sequence[Column], b: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def scd2_merge(dim: DataFrame, batch: DataFrame, key: str, sk: str, tracked: Sequence[str],
               overwrite: Sequence[str], carry: Sequence[str] = (), effective: str = "effective_date",
               first_start: dt.date = OPEN_START) -> DataFrame:
    """Apply a change batch (already one row per key and date) to a Type 2 dimension.

    ``tracked`` columns open a new version when they change (NULL equals
    NULL); ``overwrite`` columns are corrected in place on the version a row
    falls into; ``carry`` columns of a new version are copied from the key's
    current version (NULL for keys new to the dimension).  A key new to the
    dimension opens its first version at ``first_start``.  Keys absent from
    the batch keep their rows untouched.
    """
    guard_union_partitioning(dim.sparkSession)
    data_cols = list(tracked) + list(overwrite)
    ev_dim = dim.select(key, F.col(sk).alias("_sk"), F.col(START).alias("_date"), *data_cols, *carry,
                        F.lit(0).alias("_src"))
    ev_new = batch.select(key, F.lit(None).cast("bigint").alias("_sk"), F.col(effective).alias("_date"),
                          *data_cols, *[F.lit(None).alias(c) for c in carry], F.lit(1).alias("_src"))
    ev = ev_dim.unionByName(ev_new, allowMissingColumns=False)
    touched = batch.select(key).distinct()
    # Keys outside the batch pass through without being re-windowed.
    untouched = dim.join(touched, key, "left_anti")
    ev = ev.join(touched, key, "left_semi")

    w = Window.partitionBy(key).orderBy(F.col("_date"), F.col("_src"))
    prev = [F.lag(c).over(w) for c in tracked]
    first_event = F.row_number().over(w) == 1
    opens = (F.col("_src") == 0) | first_event | ~_same([F.col(c) for c in tracked], prev)
    ev = ev.withColumn("_opens", opens)
    ev = ev.withColumn("_grp", F.sum(F.col("_opens").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The current version's carried values, for versions the batch opens.
    cur_w = Window.partitionBy(key)
    for c in carry:
        ev = ev.withColumn(f"_cur_{c}", F.max_by(F.col(c), F.when(F.col("_src") == 0, F.col("_date"))).over(cur_w))
    ev = ev.withColumn("_had_dim", F.max(F.when(F.col("_src") == 0, 1).otherwise(0)).over(cur_w))

    g = Window.partitionBy(key, "_grp").orderBy(F.col("_date"), F.col("_src"))
    g_all = g.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for c in overwrite:
        ev = ev.withColumn(c, F.last(F.col(c)).over(g_all))
    ev = ev.where("_opens")
    start = F.when((F.col("_had_dim") == 0) & (F.row_number().over(w) == 1), F.lit(first_start)).otherwise(
        F.col("_date"))
    ev = ev.withColumn(START, start).withColumn(END, F.lead("_date").over(w))
    for c in carry:
        ev = ev.withColumn(c, F.when(F.col("_src") == 0, F.col(c)).otherwise(F.col(f"_cur_{c}")))
    cols = [key, *data_cols, *carry, START, END]
    kept = ev.where(F.col("_sk").isNotNull()).select(F.col("_sk").alias(sk), *cols)
    fresh = ev.where(F.col("_sk").isNull()).select(*cols)
    base = max(max_key(dim, sk), 0) + 1
    fresh = assign_dense_keys(fresh, [key, START], key=sk, start=base).select(sk, *cols)
    out = untouched.select(sk, *cols).unionByName(kept).unionByName(fresh)
    return out.select(*dim.columns)


def assign_dense_keys_nulls_first(df: DataFrame, columns: Sequence[str], sk: str, start: int = 1) -> DataFrame:
    """Key rows 1..n in ascending order of ``columns``, NULLs first."""
    return assign_dense_keys(df, [F.col(c).asc_nulls_first() for c in columns], key=sk, start=start).select(
        sk, *columns)


def append_members(dim: DataFrame, incoming: DataFrame, columns: Sequence[str], sk: str) -> DataFrame:
    """Append-only dimension: add unseen member combinations, never change old ones.

    Returns every member with ``is_new``; existing members keep their keys and
    new members get keys above the largest existing one.  Matching treats
    NULL as equal to NULL.
    """
    guard_union_partitioning(dim.sparkSession)
    cand = incoming.select(*columns).distinct()
    existing = dim.select(sk, *columns)
    new = cand.join(existing, [cand[c].eqNullSafe(existing[c]) for c in columns], "left_anti")
    base = max(max_key(dim, sk), 0) + 1
    new = assign_dense_keys(new, [F.col(c).asc_nulls_first() for c in columns], key=sk, start=base)
    return (existing.withColumn("is_new", F.lit(False))
            .unionByName(new.select(sk, *columns).withColumn("is_new", F.lit(True))))


def junk_dimension(lines: DataFrame, mode: str = "shipping_mode", status: str = "delivery_status",
                   sk: str = "shipment_sk") -> DataFrame:
    """One row per (mode, status) with the derived late flag, numbered in ascending text order, NULLs first."""
    combos = lines.select(mode, status).distinct()
    keyed = assign_dense_keys(combos, [F.col(mode).asc_nulls_first(), F.col(status).asc_nulls_first()], key=sk)
    return keyed.select(sk, mode, status, late_flag(F.col(status)).alias("late_delivery_risk"))


def date_dimension(spark: SparkSession, first: dt.date = dt.date(2014, 1, 1),
                   last: dt.date = dt.date(2029, 12, 31)) -> DataFrame:
    """A calendar from ``first`` to ``last`` inclusive, keyed by ``yyyyMMdd``."""
    days = (last - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date")).cast("int")
        .alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.expr("extract(DAYOFWEEK_ISO FROM full_date)").alias("iso_weekday"),
        F.weekofyear("full_date").alias("iso_week"),
        (F.expr("extract(DAYOFWEEK_ISO FROM full_date)") >= 6).alias("is_weekend"))


def versions_as_of(dim: DataFrame, dates: Sequence[dt.date], key: str, value: str) -> DataFrame:
    """For each date, each key's version valid on it: ``(as_of_date, key, value)``.

    The date list is a small literal array exploded next to each version.
    """
    arr = F.array(*[F.lit(d) for d in dates])
    v = dim.select(key, value, START, END, F.explode(arr).alias("as_of_date"))
    valid = (F.col(START) <= F.col("as_of_date")) & (F.col(END).isNull() | (F.col(END) > F.col("as_of_date")))
    return v.where(valid).select("as_of_date", key, value)
