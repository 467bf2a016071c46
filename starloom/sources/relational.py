"""Whole-table scans of relational sources, split into key ranges read in parallel."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lo: int, hi: int, parts: int) -> list[str]:
    """SQL predicates that split ``column`` into ``parts`` ranges covering every row once.

    The first range also takes values below ``lo`` and NULLs; the last takes
    everything from its start upwards, so rows at the bounds and outside the
    sampled minimum and maximum are never lost or read twice.
    """
    parts = max(1, min(parts, max(1, hi - lo + 1)))
    step = (hi - lo + 1) / parts
    cuts = [lo + int(round(step * i)) for i in range(1, parts)]
    cuts = sorted(set(c for c in cuts if lo < c <= hi))
    if not cuts:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {a} AND {column} < {b}")
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def key_bounds(df: DataFrame, column: str) -> tuple[int, int] | None:
    """Smallest and largest key, from one aggregate that the source can answer from statistics."""
    r = df.agg(F.min(column), F.max(column)).first()
    return None if r[0] is None else (int(r[0]), int(r[1]))


def read_table(spark: SparkSession, url: str, table: str, key: str, parts: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a whole JDBC table in ``parts`` parallel key ranges."""
    props = dict(properties or {})
    bounds_q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b"
    b = spark.read.jdbc(url, bounds_q, properties=props).first()
    if b is None or b[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, predicates=range_predicates(key, int(b[0]), int(b[1]), parts),
                           properties=props)


def scan_in_ranges(source: Callable[[], DataFrame], key: str, parts: int) -> DataFrame:
    """Scan a table through the same range predicates, one filtered read per range.

    ``source`` returns a fresh reader of the table (a catalog table or any
    source with filter push-down), so each range is pushed to the scan.
    """
    base = source()
    b = key_bounds(base, key)
    if b is None:
        return base
    out = None
    for p in range_predicates(key, b[0], b[1], parts):
        part = source().where(F.expr(p))
        out = part if out is None else out.unionByName(part)
    return out
