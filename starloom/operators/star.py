"""Queries over the star schema: the fact joined to its dimensions, then aggregated."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def star_query(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]], by: Sequence[str],
               measures: dict[str, Column], rollup: bool = False) -> DataFrame:
    """Join ``fact`` to each dimension on its surrogate key, then group by dimension attributes.

    ``dims`` maps a name to ``(dimension, key column)``; only the key and the
    grouped attributes are read from each dimension, so scans stay narrow.
    Unresolved keys (-1) join nothing and group under NULL attributes.
    """
    out = fact
    for dim, key in dims.values():
        wanted = [c for c in by if c in dim.columns]
        out = out.join(dim.select(key, *wanted), key, "left")
    grouped = out.rollup(*by) if rollup else out.groupBy(*by)
    return grouped.agg(*[expr.alias(name) for name, expr in measures.items()])


def store_cells(facts: DataFrame, by: Sequence[str], measures: dict[str, Column], distinct: str, path: str,
                precision: int = 14) -> str:
    """Store one row per combination of ``by``: the sums of ``measures`` and a sketch of the distinct ``distinct``.

    Sketches merge, so distinct counts of any coarser group follow from the
    stored cells; ``precision`` 14 keeps them within about 2%.
    """
    cells = facts.groupBy(*by).agg(*[F.sum(m).alias(name) for name, m in measures.items()],
                                   F.hll_sketch_agg(distinct, precision).alias("_distinct"))
    cells.write.mode("errorifexists").parquet(path)
    return path


def subtotals_of_cells(cells: DataFrame, by: Sequence[str], distinct: str) -> DataFrame:
    """Every subtotal over ``by`` from stored cells, with the estimated distinct count as ``distinct``.

    ``grouped_by`` names the columns that a row is grouped by.
    """
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    sums = [F.sum(c).alias(c) for c in cells.columns if c not in (*by, "_distinct")]
    return cells.cube(*by).agg(named.alias("grouped_by"), *sums, F.hll_sketch_estimate(
        F.hll_union_agg("_distinct")).alias(distinct)).select(
        "grouped_by", *by, distinct, *[c for c in cells.columns if c not in (*by, "_distinct")])


def subtotals_with_distinct(rows: DataFrame, by: Sequence[str], sums: Sequence[str], distinct: str,
                            out: str) -> DataFrame:
    """Every subtotal over ``by``: the sums of ``sums``, and as ``out`` the exact number of different ``distinct``.

    ``rows`` is read twice.  The combinations that one value of ``distinct``
    occurs in are listed once and counted for each subtotal, so the
    aggregation holds one entry per subtotal and not one per value.
    """
    by = list(by)
    cells = rows.groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums])
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
    totals = cells.cube(*by).agg(named.alias("grouped_by"), *[F.sum(c).alias(c) for c in sums])
    kept = [set(chosen) for n in range(len(by) + 1) for chosen in combinations(by, n)]

    def reduced(chosen: set[str]) -> Column:
        name = F.lit(",".join(c for c in by if c in chosen)).alias("grouped_by")
        return F.array_distinct(F.transform("_cells", lambda cell: F.struct(name, *[
            (cell[c] if c in chosen else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in by])))

    listed = rows.where(F.col(distinct).isNotNull()).groupBy(distinct).agg(F.collect_set(F.struct(*by)).alias("_cells"))
    counted = (listed.select(F.explode(F.flatten(F.array(*map(reduced, kept)))).alias("_s")).select("_s.*")
               .groupBy("grouped_by", *by).agg(F.count("*").alias(out)))
    return totals.unionByName(counted, allowMissingColumns=True).groupBy("grouped_by", *by).agg(
        F.coalesce(F.sum(out), F.lit(0)).alias(out), *[F.sum(c).alias(c) for c in sums])
