"""Fully refreshed tables that keep their previous contents until a new load commits.

Each load is a folder ``load_id=<sortable id>`` of its own.  Spark writes the
marker ``_SUCCESS`` into it last, once every file is in place, and readers
take the latest folder that has the marker.  A load that stops halfway is
never read, a load without rows is read as an empty table, and nothing is
ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

LOAD_ID = "load_id"


def new_load_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def refresh(df: DataFrame, path: str, load_id: str | None = None) -> str:
    """Write ``df`` as a new load of the table at ``path`` and return its load id."""
    lid = load_id or new_load_id()
    df.write.mode("errorifexists").parquet(f"{path}/{LOAD_ID}={lid}")
    return lid


def committed_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose writing finished, oldest first."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    names = sorted(s.getPath().getName() for s in files.listStatus(root) if s.isDirectory())
    return [f"{path}/{n}" for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed load of the table at ``path``."""
    loads = committed_loads(spark, path)
    if not loads:
        raise FileNotFoundError(f"no load of {path} has finished")
    return spark.read.parquet(loads[-1])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
