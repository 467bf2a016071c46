"""Strength of all single-column functional dependencies of a table, exactly.

The strength of ``A -> B`` is the share of rows that stay when every value of
A keeps only its commonest B.  There are as many candidates as pairs of
columns, so most of the work is to rule pairs out before any row moves:

* A's value counts and B's commonest value bound what can stay at most.
* Violations inside parts of the table add up to no more than those of the
  whole, so one pass without a shuffle rules out most other pairs.

For the pairs left, the rows of a value of A must meet.  Values that stand on
one row cannot be violated and stay where they are if they are the rule in
their column.  Values with very many rows are reduced to pair counts first,
so none of them fills a task.  All others travel in blocks of column hashes,
where rows of a part that are equal in the columns in question travel once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

#: Rows that are looked at together; a table of no more rows is settled at once.
PART = 50_000
#: Rows of one column that meet in a task, about.
BLOCK = 200_000
#: A value on more rows than this, and than this share of the table, is counted where its rows are.
HEAVY_ROWS, HEAVY_SHARE = 50_000, 1e-5
#: If no more than so many values of a column repeat, only their rows travel.
LISTED = 20_000

#: Odd factors that mix the hashes of a row into one; a table has no more columns than a workbook.
MIXERS = np.random.default_rng(0).integers(0, 2**63, 16_384, np.uint64) * np.uint64(2) + np.uint64(1)

Pairs = dict[int, list[int]]


def _id(column: str) -> Column:
    """A value as a 64-bit hash; NULL is a value of its own."""
    return F.xxhash64(F.col(column).isNull(), F.col(column))


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[np.ndarray]:
    """Matrices with one line per column and at least ``rows`` columns, but for the last."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for b in batches:
        waiting.append(b)
        held += b.num_rows
        if held >= rows:
            yield np.stack([c.to_numpy() for c in pa.Table.from_batches(waiting).columns])
            waiting, held = [], 0
    if held:
        yield np.stack([c.to_numpy() for c in pa.Table.from_batches(waiting).columns])


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, int]:
    codes, values = pd.factorize(ids)
    return codes.astype(np.int64), len(values)


def _pair_counts(pairs: np.ndarray, possible: int, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``pairs`` in ascending order, all below ``possible``, and the rows of each."""
    if possible <= 4 * len(pairs):
        rows = np.bincount(pairs, times, possible)
        found = np.flatnonzero(rows)
        return found, rows[found].astype(np.int64)
    if times is None:
        pairs = np.sort(pairs)
    else:
        order = np.argsort(pairs)
        pairs, times = pairs[order], times[order]
    start = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    return pairs[start], np.diff(np.r_[start, len(pairs)]) if times is None else np.add.reduceat(times, start)


def kept_rows(a: np.ndarray, b: np.ndarray, values_of_b: int, times: np.ndarray | None = None) -> int:
    """The sum, over the values of ``a``, of the rows with its commonest ``b``; both are numbered from 0.

    Every position stands for as many rows as ``times`` says, else for one.
    """
    pairs, possible = a * values_of_b + b, (int(a.max()) + 1) * values_of_b
    if possible <= len(pairs):
        return int(np.bincount(pairs, times, possible).reshape(-1, values_of_b).max(axis=1).sum())
    pairs, rows = _pair_counts(pairs, possible, times)
    owner = pairs // values_of_b
    return int(np.maximum.reduceat(rows, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])).sum())


def _distinct_rows(block: np.ndarray) -> np.ndarray:
    """The distinct columns of a matrix of hashes, with their numbers as one more line."""
    mixed = MIXERS[:len(block)] @ block.view(np.uint64)
    codes, values = pd.factorize(mixed)
    first = np.empty(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return np.vstack([block[:, first], np.bincount(codes, minlength=len(values))])


def distinct_bounds(df: DataFrame, columns: Sequence[str], at_most: int | None = None) -> dict[str, int]:
    """At least as many as each column has distinct values, NULL included, without a shuffle.

    The distinct values of parts of the table are added up; with ``at_most``
    the largest part counts instead, which bounds from below.
    """
    columns = list(columns)
    if not columns:
        return {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, PART):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(part)), pa.int32()),
                                              "n": [len(pd.unique(ids)) for ids in part]})

    counted = df.select(*[_id(c).alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(run, "i int, n bigint")
    total = F.sum("n") if at_most is None else F.max("n")
    found = {r["i"]: r["n"] for r in counted.groupBy("i").agg(total.alias("n")).collect()}
    return {c: found.get(i, 0) for i, c in enumerate(columns)}


def _violations_by_part(ids: DataFrame, pairs: Pairs, threshold: float) -> dict[tuple[int, int], int]:
    """Violating rows of each pair inside parts of the table, added up.

    The first part of a task is counted for every pair.  A pair that has broken
    twice the share of the task's rows that ``threshold`` allows is as good as
    ruled out; it rests until later rows have made up for it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {(a, b): 0 for a, bs in pairs.items() for b in bs}
        seen = 0
        for part in _parts(batches, PART):
            counted = [pair for pair, n in total.items() if n <= 2 * (1 - threshold) * seen]
            seen += part.shape[1]
            codes = {c: _numbered(part[c]) for c in {c for pair in counted for c in pair}}
            for a, b in counted:
                total[a, b] += part.shape[1] - kept_rows(codes[a][0], *codes[b])
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in total], pa.int32()),
                                          "b": pa.array([b for _, b in total], pa.int32()),
                                          "n": pa.array(total.values(), pa.int64())})

    found = ids.mapInArrow(run, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return {(r["a"], r["b"]): r["n"] for r in found.collect()}


def _possible(counts: DataFrame, columns: int, rows: int, threshold: float) -> Pairs:
    """The pairs that value counts alone do not rule out.

    No value of A can keep more rows than it has, nor more than B's commonest
    value has.
    """
    most = {r["i"]: r["m"] for r in counts.groupBy("i").agg(F.max("n").alias("m")).collect()}
    kept = counts.groupBy("i").agg(*[F.sum(F.least("n", F.lit(most[b]))).alias(f"k{b}") for b in range(columns)])
    return {r["i"]: [b for b in range(columns) if b != r["i"] and r[f"k{b}"] >= threshold * rows]
            for r in kept.collect()}


def _values(counts: DataFrame, wanted: Column) -> dict[int, np.ndarray]:
    found = counts.where(wanted).select("i", "v").toPandas()
    return {int(i): np.sort(v.to_numpy()) for i, v in found.groupby("i")["v"]}


def _kept_of_heavy(ids: DataFrame, pairs: Pairs, heavy: dict[int, np.ndarray]) -> DataFrame:
    """``(a, b, kept)`` over the rows of heavy values, from counts of value pairs."""

    needed = sorted({c for a in pairs.keys() & heavy.keys() for c in [a, *pairs[a]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, PART):
            codes = {c: pd.factorize(part[c]) for c in needed}
            found = []
            for a in pairs.keys() & heavy.keys():
                rows = np.isin(codes[a][1], heavy[a])[codes[a][0]]
                if not rows.any():
                    continue
                for b in pairs[a]:
                    width = len(codes[b][1])
                    both, n = _pair_counts(codes[a][0][rows] * width + codes[b][0][rows], len(codes[a][1]) * width)
                    found.append((np.full(len(n), a), np.full(len(n), b), codes[a][1][both // width],
                                  codes[b][1][both % width], n))
            if found:
                a, b, va, vb, n = (np.concatenate(column) for column in zip(*found))
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()),
                                                  "va": va, "vb": vb, "n": n})

    counted = ids.mapInArrow(run, "a int, b int, va bigint, vb bigint, n bigint")
    return (counted.groupBy("a", "b", "va", "vb").agg(F.sum("n").alias("n"))
            .groupBy("a", "b", "va").agg(F.max("n").alias("n")).groupBy("a", "b").agg(F.sum("n").alias("kept")))


def _kept_of_others(ids: DataFrame, pairs: Pairs, heavy: dict[int, np.ndarray], listed: dict[int, np.ndarray],
                    rows: int) -> DataFrame:
    """``(a, b, kept)`` over the rows of all values that are not heavy (and, in listed columns, repeat)."""
    buckets = -(-rows // BLOCK)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, PART):
            for a, bs in pairs.items():
                mine = np.isin(part[a], listed[a]) if a in listed else np.ones(part.shape[1], bool)
                if a in heavy:
                    mine &= ~np.isin(part[a], heavy[a])
                if not mine.any():
                    continue
                block = _distinct_rows(part[[a, *bs]][:, mine])
                bucket = block[0].view(np.uint64) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                found, start = np.unique(bucket[order], return_index=True)
                pieces = np.split(block[:, order], start[1:], axis=1)
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array([a] * len(found), pa.int32()), "bucket": found.astype(np.int64),
                    "block": pa.array([np.ascontiguousarray(p).tobytes() for p in pieces], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(a: int, blocks: list[bytes]) -> pa.RecordBatch:
            bs = pairs[a]
            whole = np.concatenate([np.frombuffer(x, np.int64).reshape(2 + len(bs), -1) for x in blocks], axis=1)
            owner = _numbered(whole[0])[0]
            return pa.RecordBatch.from_pydict({
                "a": pa.array([a] * len(bs), pa.int32()), "b": pa.array(bs, pa.int32()),
                "kept": pa.array([kept_rows(owner, *_numbered(column), whole[-1]) for column in whole[1:-1]], pa.int64())})

        key, blocks = None, []
        for b in batches:
            for a, bucket, block in zip(*(c.to_pylist() for c in b.columns)):
                if (a, bucket) != key and blocks:
                    yield result(key[0], blocks)
                    blocks = []
                key = (a, bucket)
                blocks.append(block)
        if blocks:
            yield result(key[0], blocks)

    blocks = ids.mapInArrow(spread, "a int, bucket bigint, block binary")
    return (blocks.repartition("a", "bucket").sortWithinPartitions("a", "bucket").mapInArrow(
        count, "a int, b int, kept bigint").groupBy("a", "b").agg(F.sum("kept").alias("kept")))


def functional_dependencies(df: DataFrame, columns: Sequence[str] | None = None,
                            threshold: float = 0.95) -> DataFrame:
    """Every single-column dependency ``A -> B`` with a strength of at least ``threshold``.

    NULL is a value and equals NULL.  ``violating_rows`` is rows minus the sum,
    over the values of A, of the count of its commonest B; ``strength`` is the
    share of the other rows.
    """
    cols = list(columns or df.columns)
    rows = df.count()
    everything = {a: [b for b in range(len(cols)) if b != a] for a in range(len(cols))}
    ids = df.select(*[_id(c).alias(f"c{i}") for i, c in enumerate(cols)])
    if len(cols) < 2 or not rows:
        found = {}
    elif rows <= PART:
        found = _violations_by_part(ids.coalesce(1), everything, threshold)
    else:
        found = _dependencies_of_many_rows(materialize(ids, "profile-ids"), rows, threshold)
    strong = [(cols[a], cols[b], 1.0 - n / rows, n) for (a, b), n in found.items() if rows - n >= threshold * rows]
    return df.sparkSession.createDataFrame(
        strong, "determinant string, dependent string, strength double, violating_rows bigint")


def _dependencies_of_many_rows(ids: DataFrame, rows: int, threshold: float) -> dict[tuple[int, int], int]:
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("v")) for i, c in enumerate(ids.columns)]))
    counts = materialize(ids.select(each.alias("p")).groupBy("p.i", "p.v").agg(F.count("*").alias("n")), "value-counts")
    pairs = _possible(counts, len(ids.columns), rows, threshold)
    at_least = _violations_by_part(ids, pairs, threshold)
    pairs = {a: [b for b in bs if rows - at_least[a, b] >= threshold * rows] for a, bs in pairs.items()}
    pairs = {a: bs for a, bs in pairs.items() if bs}
    if not pairs:
        return {}
    shape = {r["i"]: (r["single"], r["repeated"]) for r in counts.groupBy("i").agg(
        F.count_if(F.col("n") == 1).alias("single"), F.count_if(F.col("n") > 1).alias("repeated")).collect()}
    heavy = _values(counts, F.col("n") > max(HEAVY_ROWS, int(HEAVY_SHARE * rows)))
    short = [a for a in pairs if shape[a][1] <= LISTED]
    listed = _values(counts, (F.col("n") > 1) & F.col("i").isin(short))
    # A column without a repeated value has nothing to send.
    listed |= {a: np.empty(0, np.int64) for a in short if a not in listed}
    kept = _kept_of_others(ids, pairs, heavy, listed, rows)
    if heavy:
        kept = kept.unionByName(_kept_of_heavy(ids, pairs, heavy)).groupBy("a", "b").agg(F.sum("kept").alias("kept"))
    stays = {(r["a"], r["b"]): r["kept"] for r in kept.collect()}
    return {(a, b): rows - stays.get((a, b), 0) - (shape[a][0] if a in listed else 0)
            for a, bs in pairs.items() for b in bs}
