"""Place documents into shards by rendezvous hashing.

Every shard draws a number from the record's key and the shard's own
number; the shard with the best draw gets the record.  A new shard can only
win records for itself, so growing from ``n`` to ``n + 1`` shards moves
about one record in ``n + 1`` and none between old shards.  A shard of
weight ``w`` gets a share in proportion to ``w``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import slice_totals, spread_positions
from starloom.session import materialize


def _draw(key: Column, shard: int, weight: float) -> Column:
    """Minus weight over log(u), for u uniform in (0, 1): the largest draw wins in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    u = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))
    return -F.lit(float(weight)) / F.log(u)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (int, from 0) that ``key`` belongs to; a NULL key counts as the text ``''``."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.coalesce(key.cast("string"), F.lit(""))
    best = F.greatest(*[F.struct(_draw(key, i, w).alias("draw"), F.lit(i).alias("shard"))
                        for i, w in enumerate(weights)]) if len(weights) > 1 else F.struct(F.lit(0).alias("shard"))
    return best["shard"].cast("int")


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  weights: Sequence[float] = (1.0,) * 8, new_weight: float = 1.0) -> DataFrame:
    """One row per document: its key, size in bytes plus one, text checksum, shard, slot and the shard after growth.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard``
    is the shard once one more shard of ``new_weight`` exists.  A NULL text
    counts as empty and a NULL key as the empty text.  Rows that repeat a key
    share its shard and get slots of their own.  Other columns are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("_key"), (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), shard_of(F.col(key), weights).alias("shard"),
        shard_of(F.col(key), [*weights, new_weight]).alias("grown_shard"))
    rows = rows.withColumn("_order", F.xxhash64(F.lit("slot"), "_key", "text_crc32", "size"))
    rows = materialize(rows, "shards")
    rows = spread_positions(rows, ["shard"], "_order", "size", slice_totals(rows, ["shard"], "_order", "size"))
    return rows.select(F.col("_key").alias(key), "size", "text_crc32", "shard", F.col("position").alias("slot"),
                       "grown_shard")


def with_shards(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """``docs`` with the ``shard`` of every row, ready to be written by shard."""
    return docs.withColumn("shard", shard_of(F.col(key), weights))
