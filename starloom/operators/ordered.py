"""Running computations in file order without a single-task window.

Rows are range-partitioned on the order column and written to the shared
checkpoint folder with their partition id (range bounds are sampled, so
they must not move between stages).  Each partition
contributes one summary row; the prefix over earlier partitions is a small
table joined back by partition id, and the running value inside a
partition is a window over that partition alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize


def previous_max(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows with a smaller ``order`` (NULL for the first)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = materialize(df.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()), "ordered")
    per = ranged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    w_p = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the window over them is tiny.
    prefix = per.withColumn("_before", F.max("_pmax").over(w_p)).select("_pid", "_before")
    w = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("_inside", F.max(value).over(w))
    out_df = inner.join(F.broadcast(prefix), "_pid", "left")
    return out_df.withColumn(out, F.greatest(F.col("_inside"), F.col("_before"))).drop("_pid", "_inside",
                                                                                        "_before")


def previous_in_group(df: DataFrame, key: str, order: list[str], values: list[str], prefix: str = "previous_",
                      partitions: int | None = None) -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: the value on the row just before, within ``key``.

    Rows are range-partitioned on ``(key, *order)`` so a key holding a large
    share of all rows is spread over several partitions.  Inside a partition
    ``lag`` supplies the predecessor; the first row of a key in a partition
    takes it from the previous partition's last row (one row per partition,
    found by a partial ``max`` over a struct).  The key's first row gets NULL.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort_cols = [key, *order]
    ranged = materialize(df.repartitionByRange(n, *sort_cols).withColumn("_pid", F.spark_partition_id()), "ordered")
    w = Window.partitionBy("_pid", key).orderBy(*order)
    inner = ranged.select("*", F.row_number().over(w).alias("_rn"),
                          *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values])
    fields = sort_cols + [v for v in values if v not in sort_cols]
    last = ranged.groupBy("_pid").agg(F.max(F.struct(*fields)).alias("_last"))
    carry = last.select((F.col("_pid") + 1).alias("_pid"), F.col(f"_last.{key}").alias("_carry_key"),
                        *[F.col(f"_last.{v}").alias(f"_carry_{v}") for v in values])
    out = inner.join(F.broadcast(carry), "_pid", "left")
    from_before = (F.col("_rn") == 1) & (F.col("_carry_key") == F.col(key))
    for v in values:
        out = out.withColumn(prefix + v, F.when(from_before, F.col(f"_carry_{v}")).otherwise(F.col(f"_lag_{v}")))
    return out.drop("_pid", "_rn", "_carry_key", *[f"_lag_{v}" for v in values], *[f"_carry_{v}" for v in values])
