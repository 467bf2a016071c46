"""Event rates of ever finer groups, where small groups lean on the larger ones around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def backed_off_rate(seen: DataFrame, event: Column, ask: DataFrame, levels: Sequence[str],
                    weight: float = 200.0) -> DataFrame:
    """``ask`` with ``rate``: how likely ``event`` is in each row's group, learned from ``seen``.

    Groups follow ``levels``: all rows, then those with equal first column,
    then also with equal second column, and so on.  The rate of a group is
    that of its rows and of ``weight`` rows more that behave like the next
    larger group.  A group never seen has the rate of the larger one.  NULL is
    a value.  Only counts are exact sums, so equal input gives equal rates.
    """
    counts = seen.groupBy(*levels).agg(F.count("*").alias("_n"), F.count_if(event).alias("_e"))
    total = counts.agg(F.sum("_n"), F.sum("_e")).first()
    out = ask.withColumn("rate", F.lit((total[1] or 0) / total[0] if total[0] else 0.5))
    for depth in range(1, len(levels) + 1):
        by = levels[:depth]
        group = counts.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(
            F.sum("_n").alias("_n"), F.sum("_e").alias("_e"))
        same = F.lit(True)
        for c in by:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        rows, events = F.coalesce("_n", F.lit(0)), F.coalesce("_e", F.lit(0))
        out = (out.join(group, same, "left")
               .withColumn("rate", (events + weight * F.col("rate")) / (rows + weight))
               .drop("_n", "_e", *[f"_{c}" for c in by]))
    return out
