"""Session helpers: a local session for tests and tools, and shared scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "16g",
    "spark.sql.unionOutputPartitioning": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured as the library expects (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("starloom")
    for k, v in {**LOCAL_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names storage that every executor can reach.  Only
    when it is unset (a local run or a test) is a fresh local folder created
    and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="starloom-ckpt-")
    sc.setCheckpointDir(configured)
    # Spark appends a per-application sub-folder; use what it chose.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The POSIX path behind ``path`` when it is on a locally mounted file system."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df, name: str):
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor recomputes nothing before this
    point) and fixes values that would otherwise change on recomputation,
    such as sampled range bounds or partition ids.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def guard_union_partitioning(spark: SparkSession) -> None:
    """Stop unions from reporting their children's hash partitioning.

    With adaptive execution, Spark 4.1 can otherwise plan a join that zips a
    union with a coalesced side of a different partition count and fail.
    Turning the report off only costs an extra exchange after such unions.
    """
    if spark.conf.get("spark.sql.unionOutputPartitioning", "true") != "false":
        spark.conf.set("spark.sql.unionOutputPartitioning", "false")
