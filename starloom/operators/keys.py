"""Dense surrogate keys without a single-task global ``row_number``.

Rows are range-partitioned on the ordering columns and written to the
shared checkpoint folder with their partition id and position, because range
boundaries are sampled and would move if the plan were recomputed.  Each partition's row count (one small row per
partition) gives its offset, and a key is the offset plus the row's position
inside its sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import materialize


def _partition_count(df: DataFrame, wanted: int | None) -> int:
    if wanted:
        return wanted
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_dense_keys(df: DataFrame, order_by: Sequence[str | Column], key: str = "sk",
                      start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` must be a total order over the rows (duplicates would get
    distinct keys in an arbitrary order).  Work is spread over ``partitions``
    range partitions; only one count per partition reaches the driver.
    """
    spark: SparkSession = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = _partition_count(df, partitions)
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_dk_pid", F.spark_partition_id())
              .withColumn("_dk_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "dense-keys")
    # Position inside the partition: monotonically_increasing_id is (pid << 33) + index.
    ranged = ranged.withColumn("_dk_idx", F.col("_dk_mid") - F.shiftleft(F.col("_dk_pid").cast("bigint"), 33))
    counts = ranged.groupBy("_dk_pid").agg(F.count("*").alias("_dk_n"))
    rows = sorted((r["_dk_pid"], r["_dk_n"]) for r in counts.collect())
    offsets, acc = [], start
    for pid, cnt in rows:
        offsets.append((pid, acc))
        acc += cnt
    off = spark.createDataFrame(offsets or [(0, start)], "_dk_pid int, _dk_off long")
    out = ranged.join(F.broadcast(off), "_dk_pid")
    out = out.withColumn(key, (F.col("_dk_off") + F.col("_dk_idx")).cast("bigint"))
    return out.drop("_dk_pid", "_dk_mid", "_dk_idx", "_dk_off")


def max_key(df: DataFrame, key: str, default: int = 0) -> int:
    """The largest value of ``key`` (a single aggregate), or ``default`` on an empty table."""
    v = df.agg(F.max(key)).first()[0]
    return default if v is None else int(v)
