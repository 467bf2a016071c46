"""Declared constraints as operators that return their violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.relational import first_per_key


def duplicate_keys(df: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Keys on more than one row: ``(key, lines, identical)``.

    ``identical`` is true when all rows of the key agree on every column but
    ``ignore`` (NULL equal to NULL, 0.0 equal to -0.0).  Rows are compared by
    128 bits of hashes, so that only these travel with the key.
    """
    cols = [c for c in df.columns if c not in ignore and c != key]
    # A hash passes over NULLs, so each column also says whether it is one.
    values = [v for c in cols for v in (F.col(c).isNull(), F.col(c))]
    rows = df.select(key, *[F.xxhash64(F.lit(i), *values).alias(f"_h{i}") for i in range(2)])
    same = [F.min(f"_h{i}") == F.max(f"_h{i}") for i in range(2)]
    return rows.groupBy(key).agg(F.count("*").alias("lines"), (same[0] & same[1]).alias("identical")).where("lines > 1")


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: NULL in any key column, or on more than one row.

    Returns ``(*keys, rows, problem)`` with problem 'null_key' or 'duplicate_key'.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    per = df.groupBy(*keys).agg(F.count("*").alias("rows"))
    problem = F.when(has_null, F.lit("null_key")).when(F.col("rows") > 1, F.lit("duplicate_key"))
    return per.withColumn("problem", problem).where(F.col("problem").isNotNull())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for each column, zeros included, in one aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return agg.select(F.explode(pairs).alias("p")).select("p.column_name", "p.null_rows")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent (a left anti-join)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    c = child.where(F.col(child_key).isNotNull())
    return c.join(keys, c[child_key] == keys["_pk"], "left_anti")


def count_primary_key_violations(df: DataFrame, column: str) -> DataFrame:
    """One row ``(rows, violating_rows)``: a row violates if its key is NULL or stands on another row too."""
    per = df.groupBy(column).agg(F.count("*").alias("_n"))
    return _violations(per, F.col(column).isNull() | (F.col("_n") > 1))


def count_foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row ``(rows, violating_rows)``: a row violates if its key is not NULL and no parent has it.

    Keys are whole numbers in the parent; the child's may be of any numeric
    type and compare by value.  Equal keys meet the parent once.
    """
    per = child.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_n"))
    whole = F.col("_value").try_cast("bigint")
    per = per.withColumn("_key", F.when(whole == F.col("_value"), whole))
    keys = parent.select(F.col(parent_key).cast("bigint").alias("_key"), F.lit(True).alias("_known")).distinct()
    return _violations(per.join(keys, "_key", "left"), F.col("_value").isNotNull() & F.col("_known").isNull())


def _violations(per: DataFrame, violates: Column) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return per.agg(F.coalesce(F.sum("_n"), zero).alias("rows"),
                   F.coalesce(F.sum(F.when(violates, F.col("_n"))), zero).alias("violating_rows"))


def orphan_order_customers(order_lines: DataFrame) -> DataFrame:
    orders = first_per_key(order_lines.select("src_row", "order_id", "order_customer_id"), ["order_id"])
    return orphans(orders, order_lines, "order_customer_id", "customer_id").select("order_id", "order_customer_id")
