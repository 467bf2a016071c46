"""Row selection and joins: first row per key, lookups, translation, reassembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | str = "src_row") -> DataFrame:
    """Keep the whole first row of each key, first meaning smallest ``order_by``.

    NULL keys form one group.  ``order_by`` must be a total order (the extract's
    ``src_row`` is unique).  ``row_number() == 1`` lets Spark insert a
    ``WindowGroupLimit`` before the shuffle, so a hot key is cut down to one row
    per input partition before it is exchanged.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_first_rank", F.row_number().over(w)).where("_first_rank = 1").drop("_first_rank")


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One line per ``order_item_id``: the first export of each order line."""
    return first_per_key(order_lines, ["order_item_id"])


def key_frequency(df: DataFrame, key: Column | str, name: str = "key") -> DataFrame:
    """Rows per non-NULL derived key: ``(name, rows)``."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("rows"))


def attach(df: DataFrame, lookup: DataFrame, key: str, column: str, default=None) -> DataFrame:
    """Copy a per-key value from ``lookup`` to every row of ``df``; a miss gets ``default``."""
    joined = df.join(lookup.select(key, F.col(column).alias("_attached")), on=key, how="left")
    value = F.col("_attached") if default is None else F.coalesce(F.col("_attached"), F.lit(default))
    return joined.withColumn(column, value).drop("_attached")


def translate(df: DataFrame, lookup: DataFrame, column: str, field: str,
              source_col: str = "source_value", field_col: str = "field",
              target_col: str = "english_value") -> DataFrame:
    """Replace ``column`` by its lookup translation for ``field``; unmatched values stay.

    Matching is exact.  The lookup is a small fixed table, so the join is left to
    Spark's size-checked broadcast selection.
    """
    m = (lookup.where(F.col(field_col) == field)
         .select(F.col(source_col).alias("_src"), F.col(target_col).alias("_dst")))
    out = df.join(m, df[column] == m["_src"], "left")
    return out.withColumn(column, F.coalesce(F.col("_dst"), F.col(column))).drop("_src", "_dst")


def translate_geography(df: DataFrame, names: DataFrame,
                        country: str = "order_country", region: str = "order_region") -> DataFrame:
    """Translate destination country and region names through ``names``."""
    return translate(translate(df, names, country, "country"), names, region, "region")


def lookup_key(df: DataFrame, dim: DataFrame, on: Sequence[str], sk: str, missing: int = -1) -> DataFrame:
    """Replace natural key columns by a dimension's surrogate key, NULLs equal; a miss gets ``missing``."""
    d = dim.select(sk, *[F.col(c).alias(f"_d_{c}") for c in on])
    cond = None
    for c in on:
        e = df[c].eqNullSafe(d[f"_d_{c}"])
        cond = e if cond is None else cond & e
    out = df.join(d, cond, "left")
    return out.withColumn(sk, F.coalesce(F.col(sk), F.lit(missing)).cast("bigint")).drop(*[f"_d_{c}" for c in on])


def lookup_version(df: DataFrame, dim: DataFrame, key: str, as_of: Column, sk: str,
                   start: str = "scd_start_date", end: str = "scd_end_date",
                   carry: Sequence[str] = (), missing: int | None = -1) -> DataFrame:
    """Pick the Type 2 version of ``key`` valid on the day of ``as_of``: ``start <= day < end``.

    A NULL end is open.  The join keeps the equality on ``key`` so it is a hash
    or sort-merge join (with AQE skew splitting), never a nested loop.  A miss
    keeps its row with ``sk = missing``; ``carry`` copies version columns.
    """
    left = df.withColumn("_as_of_day", F.to_date(as_of))
    d = dim.select(F.col(key).alias("_v_key"), F.col(sk).alias("_v_sk"),
                   F.col(start).alias("_v_start"), F.col(end).alias("_v_end"),
                   *[F.col(c).alias(f"_v_{c}") for c in carry])
    cond = ((left[key] == d["_v_key"]) & (d["_v_start"] <= left["_as_of_day"])
            & (d["_v_end"].isNull() | (left["_as_of_day"] < d["_v_end"])))
    out = left.join(d, cond, "left")
    skv = F.col("_v_sk") if missing is None else F.coalesce(F.col("_v_sk"), F.lit(missing))
    out = out.withColumn(sk, skv.cast("bigint"))
    for c in carry:
        out = out.withColumn(c, F.col(f"_v_{c}"))
    return out.drop("_as_of_day", "_v_key", "_v_sk", "_v_start", "_v_end", *[f"_v_{c}" for c in carry])


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order rows by ``keys`` ascending, NULLs last, for export.

    Only worth its range shuffle ahead of a sink: sorted files carry tight
    min/max statistics, so later scans skip more row groups.
    """
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def suffix_duplicates(df: DataFrame, column: str, order_by: Sequence[str], out: str = "suffix") -> DataFrame:
    """Number repeats of ``column``'s value: the first row (by ``order_by``) gets 0, later ones 1, 2, ...

    The number is the row's position in (value, order) order minus the
    position of the value's first row, with positions from range-partitioned
    dense keys, so a very common value is never numbered inside one task.
    """
    from starloom.operators.keys import assign_dense_keys
    pos = assign_dense_keys(df, [column, *order_by], key="_sfx_pos")
    firsts = pos.groupBy(column).agg(F.min("_sfx_pos").alias("_sfx_first")).withColumnRenamed(column, "_sfx_value")
    joined = pos.join(firsts, pos[column].eqNullSafe(F.col("_sfx_value")))
    return joined.withColumn(out, F.col("_sfx_pos") - F.col("_sfx_first")).drop("_sfx_pos", "_sfx_first",
                                                                               "_sfx_value")
