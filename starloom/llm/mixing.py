"""Mix document sources to target weights, down to the word, and deal the mix to output shards.

Each source gets a target number of words.  Its documents are put in a
random but repeatable order; whole passes over the source are taken first,
then documents from the front of the order until the target is met, the last
of them in part.  Every taken document is one block.

The blocks of all sources are dealt to output shards by a splitting tree:
at each node the exact number of blocks per source is divided between two
halves of the shards by a multivariate hypergeometric draw, as if all blocks
had been shuffled together.  A leaf holds one shard's quota for each source.
A shard then takes its quota as a run of the source's order, disjoint from
every other shard's, and shuffles only what it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from starloom.llm.common import WORD, slice_totals, spread_positions, word_count
from starloom.session import materialize

#: Up to this many blocks of a source, a draw follows each block; beyond it, the matching normal quantile.
EXACT_DRAWS = 512


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Words to take from each source, for rows ``(source, source_size)``, one per source.

    Sources in code point order, NULL last, weigh ``weights``, repeating, and
    share the total of all sizes.  No target exceeds ``most`` times its
    source's size; what stands above is shared anew by weight among the rest
    until no target is too large.  The sources with the smallest limit per
    weight fill up first, so one ordered pass finds the common level.
    """
    first = W.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(first) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("_fill", F.col("limit") / F.col("weight")))
    by_fill = W.orderBy("_fill", F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, W.unboundedFollowing))
    rows = rows.withColumn("_level", left / weight_left)
    level = F.max(F.when(F.col("_level") <= F.col("_fill"), F.col("_level"))).over(whole)
    target = F.when(level.isNull(), F.col("limit")).otherwise(F.least("limit", level * F.col("weight")))
    return rows.select("source", "source_size", target.alias("target"))


def _uniform(*parts: Column) -> Column:
    """A repeatable number in (0, 1) from the given values."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def _draw(good: Column, total: Column, taken: Column, seed: Column) -> Column:
    """How many of ``good`` blocks are among ``taken`` drawn from ``total`` without replacement."""
    one_by_one = F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), F.greatest(F.least(good, F.lit(EXACT_DRAWS)), F.lit(1)).cast("bigint")),
        F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("seen")),
        lambda s, i: F.struct(
            (s["hit"] + F.when((i <= good) & (_uniform(seed, i) * (total - s["seen"]) < taken - s["hit"]), 1)
             .otherwise(0)).cast("bigint").alias("hit"), (s["seen"] + 1).cast("bigint").alias("seen")),
        lambda s: s["hit"])
    share = good / total
    spread = F.sqrt(F.greatest(taken * share * (1 - share) * (total - taken) / F.greatest(total - 1, F.lit(1)),
                               F.lit(0.0)))
    normal = F.sqrt(-2 * F.log(_uniform(seed, F.lit("r")))) * F.cos(2 * F.pi() * _uniform(seed, F.lit("a")))
    zero = F.lit(0).cast("bigint")
    near = F.round(taken * share + spread * normal).cast("bigint")
    low, high = F.greatest(zero, taken - (total - good)), F.least(good, taken)
    drawn = F.when(good <= F.lit(EXACT_DRAWS), one_by_one).otherwise(near)
    return F.when(total <= 0, zero).otherwise(F.greatest(low, F.least(high, drawn)))


def shard_quotas(blocks: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Where each shard's run of blocks starts in every source, from rows ``(source, blocks)``.

    ``shards`` is a power of two.  Returns ``(source, starts)``, where
    ``starts`` is an array of ``shards`` positions.  A source's quotas add up
    to its blocks, and a shard's to its share of all blocks.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("the number of shards is a power of two")
    zero = F.lit(0).cast("bigint")
    nodes = (blocks.agg(F.array_sort(F.collect_list(F.struct("source", "blocks"))).alias("quotas"))
             .withColumn("node", F.lit(0)))
    for level in range(shards.bit_length() - 1):
        total = F.aggregate("quotas", zero, lambda a, q: a + q["blocks"])
        half = F.aggregate(
            "quotas",
            F.struct(F.shiftright(F.col("_total") + F.col("node") % 2, 1).alias("need"), F.col("_total").alias("rest"),
                     F.array().cast("array<bigint>").alias("left")),
            lambda s, q: F.transform(
                F.array(_draw(q["blocks"], s["rest"], s["need"],
                              F.xxhash64(F.lit(seed), F.lit(level), F.col("node"), q["source"]))),
                lambda n: F.struct((s["need"] - n).alias("need"), (s["rest"] - q["blocks"]).alias("rest"),
                                   F.concat(s["left"], F.array(n)).alias("left")))[0],
            lambda s: s["left"])
        nodes = nodes.withColumn("_total", total).withColumn("_left", half)
        left = F.zip_with("quotas", "_left", lambda q, n: F.struct(q["source"], n.alias("blocks")))
        right = F.zip_with("quotas", "_left", lambda q, n: F.struct(q["source"], (q["blocks"] - n).alias("blocks")))
        nodes = nodes.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), left.alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")))).alias("n")).select("n.*")
    leaves = nodes.select("node", F.explode("quotas").alias("q")).select("node", "q.source", "q.blocks")
    start = F.coalesce(F.sum("blocks").over(W.partitionBy("source").orderBy("node")
                                            .rowsBetween(W.unboundedPreceding, -1)), zero)
    return (leaves.withColumn("start", start).groupBy("source")
            .agg(F.array_sort(F.collect_list(F.struct("node", "start"))).alias("s"))
            .select("source", F.transform("s", lambda x: x["start"]).alias("starts")))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, shards: int = 8,
             seed: int = 0) -> DataFrame:
    """All rows of ``docs`` with what the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target``, ``taken`` (words,
    repeats counted), ``passes`` (times taken whole), ``part`` (words of a
    further, cut copy) and ``in_shards`` (the output shard of every copy).
    NULL or empty texts have size 0 and are never taken; a NULL source is a
    source of its own; repeated rows are documents of their own.  Columns of
    ``docs`` with one of these names are replaced.
    """
    added = ["size", "source_size", "target", "taken", "passes", "part", "in_shards"]
    # The caller's other columns travel as one, so that their names cannot meet those used here.
    others = [c for c in docs.columns if c not in ("doc_id", "source", "text", *added)]
    packed = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)
    rows = (docs.select("doc_id", "source", "text", packed.alias("_others")).withColumn("size", word_count(F.col("text")))
            .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "text")).withColumn("_full", F.col("size") > 0))
    groups = ["source", "_full"]
    slim = materialize(rows.select(*groups, "size", "_order"), "mix-sizes")

    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.count(F.when(F.col("_full"), 1)).alias("_texts"))
    targets = source_targets(sizes.select("source", "source_size"), weights, most)
    words = F.round("target").cast("bigint")
    plan = (targets.join(sizes.select(F.col("source").alias("_s"), "_texts"), F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size")))
                        .otherwise(0).cast("bigint"))
            .withColumn("_rest", words - F.col("passes") * F.col("source_size"))
            .select(F.col("source").alias("_source"), "source_size", "target", "passes", "_rest", "_texts"))
    plan = materialize(plan, "mix-plan")

    totals = slice_totals(slim, groups, "_order", "size")

    def place(some: DataFrame) -> DataFrame:
        placed = spread_positions(some, groups, "_order", "size", totals)
        placed = placed.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        return placed.withColumn("part", F.greatest(F.lit(0).cast("bigint"),
                                                    F.least("size", F.col("_rest") - F.col("before"))))

    # Blocks are numbered pass by pass, so copies of one document lie far apart.
    cut = place(slim).groupBy("source").agg(F.count(F.when(F.col("part") > 0, 1)).alias("_parts"))
    blocks = (plan.join(cut, F.col("_source").eqNullSafe(F.col("source")))
              .select("source", (F.col("passes") * F.col("_texts") + F.col("_parts")).alias("blocks")))
    starts = materialize(shard_quotas(blocks, shards, seed), "mix-quotas").withColumnRenamed("source", "_source")
    copies = F.col("passes") + (F.col("part") > 0).cast("bigint")
    numbers = F.transform(F.sequence(F.lit(0).cast("bigint"), copies - 1),
                          lambda p: p * F.col("_texts") + F.col("position"))
    shard = F.transform(numbers, lambda n: (F.size(F.filter("starts", lambda s: s <= n)) - 1).cast("int"))
    return (place(rows).withColumn("passes", F.when(F.col("_full"), F.col("passes")).otherwise(0).cast("bigint"))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", F.col("passes") * F.col("size") + F.col("part"))
            .withColumn("in_shards", F.when(copies > 0, shard).otherwise(F.array().cast("array<int>")))
            .select(*[F.col("_others")[c].alias(c) if c in others else F.col(c)
                      for c in docs.columns if c not in added], *added))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, shards: int = 8,
                    seed: int = 0) -> DataFrame:
    """The mix itself: one row per taken copy with the columns of ``docs`` and its ``mix_shard``.

    At most one document of a source is cut, after the word that meets the
    target.  Every task shuffles what it holds of a shard, in a random but
    repeatable order, so written files mix the sources.  NULL and empty texts
    are never taken, and a ``mix_shard`` in ``docs`` is replaced.
    """
    # The text travels once, beside the other columns.
    others = [c for c in docs.columns if c not in ("text", "mix_shard")]
    rows = docs.select("doc_id", "source", "text", F.struct(*others).alias("document"))
    copies = plan_mix(rows, weights, most, shards, seed).select("*", F.posexplode("in_shards").alias("copy", "mix_shard"))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("part").cast("int"))
    is_cut = (F.col("copy") == F.col("passes")) & (F.col("part") < F.col("size"))
    text = F.when(is_cut, F.array_join(words, " ")).otherwise(F.col("text"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "doc_id", "text", "copy")
    copies = copies.sortWithinPartitions("mix_shard", order)
    return copies.select(*[(text if c == "text" else F.col("document")[c]).alias(c)
                           for c in docs.columns if c != "mix_shard"], "mix_shard")
