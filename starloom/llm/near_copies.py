"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  A run puts every set into a bucket by a
token sampled from it: the token with the smallest value under the run's
hash function, which two sets share with a probability equal to their
similarity.  Buckets that are still large are split again by further sampled
tokens; small ones are compared by brute force, on the whole sets.  Every
split makes it likelier that a pair is parted, so sets with a bucket that was
split take part in :data:`MOST_RUNS` runs, until a pair at the threshold is
missed with a chance of about ``0.2 ** RUNS`` whatever the size of its
buckets.  Many near copies of one text stay together whatever token is
sampled.  A bucket that a further token would hardly part is therefore left
whole, which saves its sets the further runs, and is compared in blocks by
several tasks, so nothing is left out.

Equal sets are joined first and travel as one.  Pairs are counted where
they are found and never listed: a task reports, for each text, its number
of partners and the smallest text it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import map_batches
from starloom.llm.components import connected_components
from starloom.session import materialize

WORDS = 5
#: Runs of every set.
RUNS = 8
LEVELS = 4
#: Runs that find a pair as surely when it must share a token at every level.
MOST_RUNS = math.ceil(RUNS * math.log(0.2) / math.log(1 - 0.8 ** LEVELS))
#: A bucket is compared at once up to this many sets and this many shingles.
SETS, SHINGLES = 1024, 4_000_000
#: A bucket is split only if that leaves less than this share of its pairs together.
TOGETHER = 0.5
REMEMBERED = 400_000

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(1, 2**63, MOST_RUNS * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = h
        return h


def shingles(raw: bytes | None, hashes: dict[bytes, int] | None = None) -> np.ndarray:
    """Sorted 32-bit hashes of the text's five-word runs; a shorter text is one run, an empty one has none."""
    hashes = _Hashes() if hashes is None else hashes
    words = (raw or b"").split()
    if not words:
        return np.empty(0, np.uint32)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - WORDS + 1)
    total = np.zeros(n, np.uint64)
    for place, factor in enumerate(_PLACES[:len(h)]):
        total += h[place:place + n] * factor
    total ^= total >> np.uint64(29)
    return np.unique((total * _MIX >> np.uint64(32)).astype(np.uint32))


def paths(values: np.ndarray, first: int = 0, runs: int = RUNS) -> np.ndarray:
    """For ``runs`` runs from ``first`` on, the keys of the buckets that the set enters: (runs, LEVELS) bigints."""
    factors = _FACTORS[first * LEVELS:(first + runs) * LEVELS]
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 4096):
        x = values[at:at + 4096].astype(np.uint64) + np.uint64(1)
        x = x * _MIX
        x ^= x >> np.uint64(31)
        least = np.minimum(least, (x[:, None] * factors).min(axis=0))
    tokens = least.reshape(runs, LEVELS)
    key = np.arange(first + 1, first + runs + 1, dtype=np.uint64) * _MIX
    out = np.empty((runs, LEVELS), np.uint64)
    for level in range(LEVELS):
        key = (key ^ tokens[:, level]) * _MIX
        key ^= key >> np.uint64(32)
        out[:, level] = key
    return out.view(np.int64)


def _shingle_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every row with a number of its own, its set, a digest of the set and its paths."""
    kind = dict(docs.dtypes)[key]

    def run(batches):
        hashes = _Hashes()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch["_key"]), 512):
                sets = [shingles(raw, hashes) for raw in batch["_text"][at:at + 512]]
                keys = [paths(s) if len(s) else None for s in sets]
                yield {"_key": batch["_key"][at:at + 512], "row": list(range(row, row + len(sets))),
                       "n": [len(s) for s in sets], "digest": [xxhash.xxh128_digest(s.tobytes()) for s in sets],
                       "set": [s.tobytes() for s in sets],
                       **{f"k{i}": [None if k is None else k[:, i].tolist() for k in keys] for i in range(LEVELS)}}
                row += len(sets)

    schema = (f"_key {kind}, row bigint, n bigint, digest binary, `set` binary, "
              + ", ".join(f"k{i} array<bigint>" for i in range(LEVELS)))
    return map_batches(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), run, schema)


def _last_buckets(texts: DataFrame, first: int = 0) -> tuple[DataFrame, DataFrame | None]:
    """The last bucket of every text in every run, if others share it, and the texts with a bucket that was split.

    The paths in ``texts`` belong to the runs from ``first`` on.  ``parts`` is
    the number of blocks that a bucket is compared in.
    """
    levels = [f"k{i}" for i in range(LEVELS)]
    todo = texts.select("row", "n", F.posexplode(F.arrays_zip(*levels)).alias("run", "k")).select(
        "row", "n", (F.col("run") + first).alias("run"), *[f"k.{k}" for k in levels])
    found = split = None
    for level, below in zip(levels, [*levels[1:], levels[-1]]):
        # Counted by the next token too, to know what a split would leave together.
        next_ = todo.groupBy(F.col(level).alias("bucket"), F.col(below).alias("_below")).agg(
            F.count(F.lit(1)).cast("double").alias("_sets"), F.sum("n").alias("_shingles"))
        shared = next_.groupBy("bucket").agg(
            F.sum("_sets").alias("_sets"), F.sum("_shingles").alias("_shingles"),
            F.sum(F.col("_sets") * F.col("_sets")).alias("_pairs")).where("_sets > 1")
        parts = F.greatest(F.ceil(F.col("_sets") / SETS), F.ceil(F.col("_shingles") / SHINGLES)).cast("int")
        whole = (parts == 1) | (F.col("_pairs") >= TOGETHER * F.col("_sets") * F.col("_sets"))
        todo = materialize(todo.join(shared.select("bucket", parts.alias("parts"), whole.alias("whole")),
                                     todo[level] == F.col("bucket")), "paths")
        last = level == levels[-1]
        done = (todo if last else todo.where("whole")).select("row", "run", "bucket", "parts")
        found = done if found is None else found.union(done)
        todo = todo.where("NOT whole").drop("bucket", "parts", "whole")
        if last or not todo.limit(1).count():
            break
        if split is None:
            split = todo.select("row").distinct()
    return found, split


def _more_paths(texts: DataFrame) -> DataFrame:
    """Paths for the runs after the first :data:`RUNS`."""

    def run(batches):
        for b in batches:
            keys = [paths(np.frombuffer(s, np.uint32), RUNS, MOST_RUNS - RUNS) for s in b["set"]]
            yield {"row": b["row"], "n": b["n"], **{f"k{i}": [k[:, i].tolist() for k in keys] for i in range(LEVELS)}}

    return map_batches(texts.select("row", "n", "set"), run,
                       "row bigint, n bigint, " + ", ".join(f"k{i} array<bigint>" for i in range(LEVELS)))


def _buckets(texts: DataFrame) -> DataFrame:
    """The buckets that every text is compared in: ``(row, run, bucket, parts, is_new)``.

    A bucket with the same members as one of an earlier run is not new, and
    comparing it again would find nothing more.
    """
    found, split = _last_buckets(texts.drop("set"))
    if split is not None:
        more = materialize(_more_paths(texts.join(split, "row", "left_semi")), "more-paths")
        found = found.union(_last_buckets(more, RUNS)[0])
    members = found.groupBy("run", "bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row")).alias("a"),
                                                 F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b"))
    new = members.groupBy("n", "a", "b").agg(F.min(F.struct("run", "bucket")).alias("first")).select("first.*")
    return found.join(new.withColumn("_new", F.lit(True)), ["run", "bucket"], "left").select(
        "row", "run", "bucket", "parts", F.col("_new").isNotNull().alias("is_new"))


def compare_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets have a similarity of 0.8 or more: a symmetric matrix without its diagonal."""
    sizes = np.array([len(s) for s in sets], np.int64)
    n = len(sets)
    if n == 2:
        both = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        both[1] = both[1][::-1]
    else:
        values = np.concatenate(sets)
        owner = np.repeat(np.arange(n), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        first = np.r_[True, values[1:] != values[:-1]]
        number = np.cumsum(first) - 1
        shared = np.bincount(number)[number] > 1
        owner, number = owner[shared], np.cumsum(first[shared]) - 1
        both = np.zeros((n, n), np.float32)
        width = 4096
        for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
            start, end = np.searchsorted(number, (low, low + width))
            held = np.zeros((n, width), np.float32)
            held[owner[start:end], number[start:end] - low] = 1
            both += held @ held.T
    alike = 9 * both >= 4 * (sizes[:, None] + sizes)
    np.fill_diagonal(alike, False)
    return alike


def _report(group: list[tuple], run: int, first: int, second: int) -> dict[str, list]:
    """Partners not met in an earlier run, and the smallest connected text, for each text of a bucket."""
    rows = np.array([g[0] for g in group])
    copies = np.array([g[1] for g in group])
    side = np.array([g[2] for g in group])
    earlier = np.array([g[3] for g in group], np.int64)[:, :run]
    a, b = np.nonzero(np.triu(compare_sets([np.frombuffer(g[4], np.uint32) for g in group])))
    if first != second:
        across = side[a] != side[b]
        a, b = a[across], b[across]
    new = ~((earlier[a] == earlier[b]) & (earlier[a] != 0)).any(axis=1)
    links = np.bincount(a[new], copies[b[new]], len(rows)) + np.bincount(b[new], copies[a[new]], len(rows))
    root = rows.copy()
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (before == root).all():
            break
    touched = np.unique(np.concatenate([a, b]))
    return {"row": rows[touched].tolist(), "root": root[touched].tolist(),
            "links": links[touched].astype(np.int64).tolist()}


def _compare_buckets(members: DataFrame) -> DataFrame:
    """Brute force within each bucket; the rows of a bucket arrive together."""
    keys = ["run", "bucket", "first", "second"]

    def run(batches) -> Iterator[dict[str, list]]:
        group: list[tuple] = []
        current = None
        for b in batches:
            for key, member in zip(zip(*(b[k] for k in keys)),
                                   zip(b["row"], b["copies"], b["part"], b["buckets"], b["set"])):
                if key != current:
                    if len(group) > 1:
                        yield _report(group, current[0], *current[2:])
                    group, current = [], key
                group.append(member)
        if len(group) > 1:
            yield _report(group, current[0], *current[2:])

    together = members.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    return map_batches(together, run, "row bigint, root bigint, links bigint")


def join_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its class and its number of links.

    ``class_id`` is the smallest key among the documents that links connect;
    ``n_links`` counts the other documents that are similar, copies
    included; ``is_kept`` marks one document of each class.  Texts of one to four words are
    similar only if equal.  NULL and empty texts are similar to nothing.  A
    class whose keys are all NULL gets a negative number.  Other columns are
    left out.
    """
    table = materialize(_shingle_table(docs, key, text), "shingles")
    some = table.where("n > 0")
    texts = some.groupBy("digest").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"))
    texts = materialize(texts, "texts")
    distinct = table.join(texts.select("row"), "row", "left_semi")
    buckets = _buckets(distinct.select("row", "n", "set", *[f"k{i}" for i in range(LEVELS)]))

    by_run = F.map_from_entries(F.collect_list(F.struct("run", F.struct("bucket", "parts", "is_new"))))
    members = (buckets.groupBy("row").agg(by_run.alias("found")).join(texts.select("row", "copies"), "row")
               .join(table.select("row", "set"), "row"))
    bucket_of = F.transform(F.sequence(F.lit(0), F.lit(MOST_RUNS - 1)),
                            lambda r: F.coalesce(F.try_element_at("found", r)["bucket"], F.lit(0)))
    members = (members.withColumn("buckets", bucket_of).select("*", F.explode("found").alias("run", "b")).where("b.is_new")
               .withColumn("part", F.pmod(F.xxhash64("row"), F.col("b.parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("b.parts") - 1)))
               .select("run", "b.bucket", F.least("part", "other").alias("first"),
                       F.greatest("part", "other").alias("second"), "row", "copies", "part", "buckets", "set"))
    links = materialize(_compare_buckets(members), "links")

    roots = connected_components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("row").agg(F.sum("links").alias("links"))
    classes = (texts.join(counted, "row", "left").join(roots, texts["row"] == roots["node"], "left")
               .select("digest", F.coalesce("root", "row").alias("root"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    rows = materialize(table.select("_key", "row", F.when(F.col("n") > 0, F.col("digest")).alias("digest"))
                       .join(classes, "digest", "left")
                       .select("_key", "row", F.coalesce("root", "row").alias("root"),
                               F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")), "classes")
    first = F.min(F.struct(F.col("_key").isNull(), F.col("_key").alias("key"), "row"))
    heads = rows.groupBy("root").agg(first.alias("first"))
    class_id = F.coalesce(F.col("first.key"), (-1 - F.col("root")).cast(dict(docs.dtypes)[key]))
    return (rows.join(heads, "root")
            .select(F.col("_key").alias(key), class_id.alias("class_id"), "n_links",
                    (F.col("row") == F.col("first.row")).alias("is_kept")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, without near copies: one document of every class stays."""
    name = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    rows = docs.select(name.alias("_name"), "text", F.struct(*docs.columns).alias("document"))
    kept = join_near_copies(rows, "_name").where("is_kept").select("_name")
    return (rows.select("_name", "document").join(kept, "_name", "left_semi").dropDuplicates(["_name"])
            .select("document.*"))
