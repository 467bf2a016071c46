"""Profile reports as XML: one document per profiled table, for people and tools outside the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns whose text comes from the data and may hold anything.
FREE_TEXT = ("value", "pattern")
FINDING = "finding"
_SCHEMA = """request string, column_name string, null_count bigint, null_share double, min_value double,
    max_value double, mean double, stddev double, length int, value string, value_count bigint, share double,
    distinct_values bigint, pattern string, rank int, key_strength double, duplicated_values bigint,
    violations array<string>, determinant string, dependent string, strength double, violating_rows bigint,
    table_name string"""


def quoted(text: Column) -> Column:
    """A text as a JSON string: XML knows no control characters and readers change line ends and outer spaces."""
    inside = F.regexp_extract(F.to_json(F.struct(text.alias("t"))), r"(?s)^\{\"t\":(.*)\}$", 1)
    for code in ("FFFE", "FFFF"):
        inside = F.replace(inside, F.lit(chr(int(code, 16))), F.lit(f"\\u{code}"))
    return F.when(text.isNotNull(), inside)


def unquoted(text: Column) -> Column:
    """Invert :func:`quoted`."""
    return F.from_json(F.concat(F.lit('{"t":'), text, F.lit("}")), "t string")["t"]


def write_xml_reports(reports: dict[str, DataFrame], path: str) -> str:
    """Write the results of all profile requests, one document per ``table_name``, to a new folder.

    Every result is a ``finding`` that names its request and holds its columns
    as elements.  What a profile reports of a table is bounded by its columns,
    so one task writes each document.
    """
    findings = []
    for request, df in reports.items():
        df = df.withColumn("request", F.lit(request))
        for c in FREE_TEXT:
            df = df.withColumn(c, quoted(F.col(c))) if c in df.columns else df
        if "violations" in df.columns:
            # A NULL among the violations is written as null, without quotes.
            df = df.withColumn("violations", F.transform(
                "violations", lambda v: F.coalesce(quoted(v), F.lit("null"))))
        findings.append(df)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), findings)
    (rows.repartition("table_name").sortWithinPartitions("table_name", "request").write.mode("errorifexists")
     .partitionBy("table_name").format("xml").option("rootTag", "profile").option("rowTag", FINDING).save(path))
    return path


def read_xml_reports(spark: SparkSession, path: str) -> DataFrame:
    """All findings of the reports under ``path``, with their texts as they stood in the data."""
    rows = spark.read.schema(_SCHEMA).format("xml").option("rowTag", FINDING).option("mode", "FAILFAST").load(path)
    for c in FREE_TEXT:
        rows = rows.withColumn(c, unquoted(F.col(c)))
    return rows.withColumn("violations", F.transform("violations", unquoted))
