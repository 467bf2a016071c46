"""Reading the Parquet tables a job works on, and replacing stored tables safely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import EXTRACT_NAMES
from starloom.session import guard_union_partitioning


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``.

    Jobs here union and then join intermediate results, so the session is
    first told not to report union partitioning (see
    :func:`starloom.session.guard_union_partitioning`).
    """
    guard_union_partitioning(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line extract with its declared column order."""
    return load_table(spark, tables_dir, "order_lines").select(*EXTRACT_NAMES)
