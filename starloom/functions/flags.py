"""Derived flags and hash-based stratified selection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip

LATE_STATUS = "Late delivery"


def late_flag(status: Column) -> Column:
    """1 for a late delivery, 0 for any other status, NULL when the status is NULL."""
    return F.when(status.isNull(), F.lit(None)).when(status == LATE_STATUS, 1).otherwise(0).cast("smallint")


def hash_fraction_below(key: Column, seed: int, rate: float) -> Column:
    """True when the first 32 bits of ``md5(f"{seed}:{key}")`` fall below ``rate * 2**32``.

    A repeatable stand-in for drawing a uniform random number per key: the
    outcome depends only on the seed and the key, never on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return h.cast("double") < F.lit(rate * 2.0 ** 32)


# Segments always selected for email generation, and the sampled one with its rate.
ALWAYS_SELECTED = ("Corporate", "Home Office")
SAMPLED_SEGMENT = "Consumer"
SAMPLED_RATE = 0.40
SELECTION_SEED = 42


def segment_gate(key: Column, segment: Column, always=ALWAYS_SELECTED,
                 sampled: str = SAMPLED_SEGMENT, rate: float = SAMPLED_RATE,
                 seed: int = SELECTION_SEED) -> Column:
    """Stratified selection by stripped segment: some always, one sampled by hash, others never."""
    seg = strip(segment)
    return (
        F.when(seg.isin(*always), F.lit(True))
        .when(seg == sampled, hash_fraction_below(key, seed, rate))
        .otherwise(F.lit(False))
    )
