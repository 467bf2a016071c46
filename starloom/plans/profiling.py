"""Profiling jobs over the extract and over the staging tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import profile as pr
from starloom.schema import EXTRACT_COLUMNS
from starloom.session import materialize, scratch_dir
from starloom.sources.tables import load_extract


def null_ratio_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.null_ratio(load_extract(spark, tables_dir))


def column_statistics_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.column_stats(load_extract(spark, tables_dir))


def string_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.length_distribution(load_extract(spark, tables_dir))


def value_distribution_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.value_distribution(load_extract(spark, tables_dir))


def pattern_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.pattern_profile(load_extract(spark, tables_dir))


def candidate_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.candidate_keys(load_extract(spark, tables_dir))


def functional_dependency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.functional_dependencies(load_extract(spark, tables_dir))


def store_without_sparse(lines: DataFrame, path: str) -> DataFrame:
    """Write ``lines`` without its sparse columns to ``path``; returns the columns left out."""
    found = materialize(pr.sparse_columns(lines), "sparse-columns")
    lines.drop(*[r["column_name"] for r in found.collect()]).write.mode("errorifexists").parquet(path)
    return found


def store_without_redundant(lines: DataFrame, path: str) -> DataFrame:
    """Write ``lines`` without columns that another one decides to ``path``; returns all such pairs."""
    found = materialize(pr.redundant_columns(lines), "redundant-columns")
    pairs = [(r["determinant"], r["dependent"]) for r in found.collect()]
    lines.drop(*pr.surplus_dependents(pairs)).write.mode("errorifexists").parquet(path)
    return found


def find_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_without_sparse(load_extract(spark, tables_dir), scratch_dir(spark, "lines-without-sparse"))


def find_redundant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_without_redundant(load_extract(spark, tables_dir), scratch_dir(spark, "lines-without-redundant"))


def approximate_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approximate_profile(load_extract(spark, tables_dir))


_ALL = [n for n, _ in EXTRACT_COLUMNS]
_STR = [n for n, t in EXTRACT_COLUMNS if isinstance(t, T.StringType)]
_NUM = [n for n, t in EXTRACT_COLUMNS if not isinstance(t, T.StringType)]
_INTS = [n for n, t in EXTRACT_COLUMNS if isinstance(t, (T.ShortType, T.IntegerType, T.LongType))]

NULL_RATIO_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) AS null_share FROM order_lines" for c in _ALL)

COLUMN_STATISTICS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, "
    f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev FROM order_lines" for c in _NUM)

STRING_LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length, count(*) AS value_count "
    f"FROM order_lines WHERE {c} IS NOT NULL GROUP BY 2" for c in _STR)

VALUE_DISTRIBUTION_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS value_count, "
    f"count(*)::DOUBLE / (SELECT count(*) FROM order_lines) AS share, "
    f"(SELECT count(DISTINCT {c}) FROM order_lines) AS distinct_values "
    f"FROM order_lines WHERE {c} IS NOT NULL GROUP BY 2" for c in _STR + _INTS
) + ") WHERE value_count >= 0.001 * (SELECT count(*) FROM order_lines)"

_SHAPE = ("regexp_replace(regexp_replace(regexp_replace({0}, '\\p{{Nd}}', '9', 'g'), '\\p{{L}}+', 'a', 'g'), "
          "'[ \\t\\r\\n]+', ' ', 'g')")
PATTERN_PROFILE_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_SHAPE.format(c)} AS pattern FROM order_lines WHERE {c} IS NOT NULL"
    for c in _STR) + """),
c AS (SELECT column_name, pattern, count(*) AS value_count FROM s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, pattern) AS rank,
             sum(value_count) OVER (PARTITION BY column_name) AS total,
             coalesce(sum(value_count) OVER (PARTITION BY column_name ORDER BY value_count DESC, pattern
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM c)
SELECT column_name, pattern, CAST(rank AS INTEGER) AS rank, value_count, value_count::DOUBLE / total AS share
FROM r WHERE rank <= 10 AND before::DOUBLE / total < 0.95
"""

CANDIDATE_KEY_PROFILE_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM order_lines" for c in _ALL) + """),
vc AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL),
per AS (SELECT column_name, count(*) AS d, count(*) FILTER (WHERE n > 1) AS dup FROM vc GROUP BY 1),
top AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value NULLS FIRST) AS k
        FROM vc WHERE n > 1),
lists AS (SELECT column_name, list(value ORDER BY k) AS violations FROM top WHERE k <= 100 GROUP BY 1)
SELECT per.column_name, per.d / (SELECT count(*) FROM order_lines) AS key_strength, per.dup AS duplicated_values,
       coalesce(lists.violations, []::VARCHAR[]) AS violations
FROM per LEFT JOIN lists USING (column_name)
WHERE per.d / (SELECT count(*) FROM order_lines) >= 0.95
"""

FIND_SPARSE_COLUMNS_SQL = f"SELECT column_name, null_share FROM ({NULL_RATIO_PROFILE_SQL}) WHERE null_share >= 0.87"


def profile_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Run the seven profile requests on every column of each table.

    Returns one long DataFrame per request, each with a ``table_name`` column
    so that all tables land in one report per request.  The values of all
    tables are counted once and stored; five requests read those counts.
    """
    counts = materialize(pr.count_values_of_tables(tables), "values-of-tables")
    by = ["table_name", "column_name"]
    text = counts.where("is_text")
    empty = F.sum(F.when(F.col("value").isNull(), F.col("value_count")).otherwise(0))

    def each(request) -> DataFrame:
        return reduce(DataFrame.unionByName, [request(df).select(F.lit(name).alias("table_name"), "*")
                                              for name, df in tables.items()])

    return {
        "null_ratio": counts.groupBy(*by).agg(empty.alias("null_count"),
                                              (empty / F.sum("value_count")).alias("null_share")),
        "column_stats": each(pr.column_stats),
        "length_distribution": text.where("value IS NOT NULL").groupBy(*by, pr.trimmed_length("value").alias(
            "length")).agg(F.sum("value_count").alias("value_count")),
        "value_distribution": pr.frequent_values(counts, by),
        "patterns": pr.common_patterns(text, by),
        "candidate_keys": pr.near_keys(counts, by),
        "functional_dependencies": each(pr.functional_dependencies),
    }
