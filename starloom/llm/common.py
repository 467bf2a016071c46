"""Helpers shared by the text operators: batch mapping, words, tree sums and spread numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from starloom.session import materialize

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text (bigint); a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def text_of(raw: bytes | None) -> str:
    """The characters of a text that travels as UTF-8 bytes; NULL is the empty text."""
    return "" if raw is None else raw.decode("utf-8", "replace")


def map_batches(df: DataFrame, step: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]],
                schema: str) -> DataFrame:
    """Run ``step`` once per partition over batches given as ``{column: values}``.

    Text columns arrive as UTF-8 bytes, so a malformed text cannot stop a
    job.  ``step`` yields dictionaries with the columns of ``schema``.
    """
    for name, kind in df.dtypes:
        if kind == "string":
            df = df.withColumn(name, F.col(name).cast("binary"))
    spark_schema = _parse_datatype_string(schema)
    assert isinstance(spark_schema, StructType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(spark_schema)
        for out in step(b.to_pydict() for b in batches):
            arrays = [pa.array(out[f.name], type=f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, spark_schema)


def append_columns(df: DataFrame, compute: Callable[[list[bytes | None]], dict[str, list]], schema: str,
                   text: str = "text") -> DataFrame:
    """``df`` with the columns of ``schema``, which ``compute`` works out from a list of texts as UTF-8 bytes."""
    added = _parse_datatype_string(schema)
    assert isinstance(added, StructType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = list(to_arrow_schema(added))
        for b in batches:
            values = compute(b.column(b.schema.get_field_index("_text")).to_pylist())
            own = [i for i, name in enumerate(b.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(i) for i in own), *(pa.array(values[f.name], type=f.type) for f in fields)],
                schema=pa.schema([*(b.schema.field(i) for i in own), *fields]))

    return df.withColumn("_text", F.col(text).cast("binary")).mapInArrow(
        run, StructType([*df.schema.fields, *added.fields]))


def tree_sum(parts: DataFrame, add: Callable[[bytes | None, bytes], bytes], column: str = "part",
             fan_in: int = 8) -> bytes | None:
    """Fold one binary value per row into a single value, about ``fan_in`` rows in a task at a time.

    Partial results meet in ever fewer tasks, so the driver receives one
    value however many partitions there were.  None if there is no row.
    """

    def fold(batches):
        total = None
        for b in batches:
            for value in b[column]:
                total = add(total, bytes(value))
        if total is not None:
            yield {column: [total]}

    parts = parts.select(column)
    n = parts.rdd.getNumPartitions()
    while n > 1:
        n = -(-n // fan_in)
        parts = map_batches(parts.repartition(n), fold, f"{column} binary")
    rows = map_batches(parts, fold, f"{column} binary").collect()
    return bytes(rows[0][column]) if rows else None


#: The range of an ordering hash is cut into so many slices.
SLICES = 256


def _slice(order: str) -> Column:
    return F.floor(F.col(order) / F.lit(float(2**64 // SLICES))).cast("int")


def slice_totals(rows: DataFrame, groups: list[str], order: str, amount: str) -> DataFrame:
    """Rows and amount that stand before each slice of each group, for :func:`spread_positions`.

    The result is written first, so that Spark knows its size when it plans
    the join and does not shuffle the rows a second time for a small table.
    """
    totals = rows.withColumn("_s", _slice(order)).groupBy(*groups, "_s").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
    earlier = W.partitionBy(*groups).orderBy("_s").rowsBetween(W.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    return materialize(totals.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_s",
                                     F.coalesce(F.sum("_n").over(earlier), zero).alias("_rows_before"),
                                     F.coalesce(F.sum("_sum").over(earlier), zero).alias("_sum_before")), "slice-totals")


def spread_positions(rows: DataFrame, groups: list[str], order: str, amount: str, totals: DataFrame) -> DataFrame:
    """Number the rows of each group from 0 and give the running total before each row.

    ``order`` names an evenly spread bigint (a hash); rows follow its value.
    Only rows of one slice are sorted together and ``totals``, made by
    :func:`slice_totals`, tells what stands before it, so a group that holds
    most rows is still numbered by many tasks.  Adds ``position`` and
    ``before``.  Groups may be NULL.
    """
    rows = rows.withColumn("_slice", _slice(order))
    same = F.col("_slice") == F.col("_s")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = W.partitionBy(*groups, "_slice").orderBy(order)
    out = (rows.withColumn("_rank", F.row_number().over(inside) - 1)
           .withColumn("_upto", F.sum(amount).over(inside.rowsBetween(W.unboundedPreceding, 0)))
           .join(totals, same)
           .withColumn("position", F.col("_rows_before") + F.col("_rank"))
           .withColumn("before", F.col("_sum_before") + F.col("_upto") - F.col(amount)))
    return out.drop("_slice", "_s", "_rank", "_upto", "_rows_before", "_sum_before",
                    *[f"_g{i}" for i in range(len(groups))])
