"""K-means with bounds against computing every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from starloom.llm.clustering import Bounds, Centroids, cluster_vectors, reassign


def plain(vectors, k, rounds, dims):
    """``vec_id`` to (cluster, distance, cluster inertia, inertia, digest), with all distances computed."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    x = np.array([v for _, v in kept], dtype=object)
    at = x[:k].copy()

    def nearest():
        d = np.array([((x - c) ** 2).sum(axis=1) for c in at]).T
        near = [min(range(len(at)), key=lambda j: (row[j], j)) for row in d]
        return near, [row[j] for row, j in zip(d, near)]

    for _ in range(rounds):
        near, _ = nearest()
        for j in range(len(at)):
            mine = [v for v, c in zip(x, near) if c == j]
            if mine:
                at[j] = [sum(col) // len(mine) for col in zip(*mine)]
    near, distance = nearest()
    return {i: (c, d, sum(e for e, o in zip(distance, near) if o == c), sum(distance),
                hashlib.sha256(",".join(map(str, at[c])).encode()).hexdigest())
            for (i, _), c, d in zip(kept, near, distance)}


def test_bounds_never_change_a_result():
    rng = np.random.default_rng(3)
    for k in (1, 2, 3, 17):
        x = rng.integers(-4, 5, (500, 3))
        at = x[:k].copy()
        known, computed = Bounds.unknown(len(x), k), 0
        moved = np.zeros(k)
        for _ in range(12):
            computed += reassign(x, known, Centroids(at, moved))
            d = ((x[:, None, :] - at[None]) ** 2).sum(axis=2)
            assert (known.near == d.argmin(axis=1)).all()
            new = at + rng.integers(-1, 2, at.shape) * (rng.random((k, 1)) < 0.3)
            moved, at = np.sqrt(((new - at) ** 2).sum(axis=1)), new


def test_well_parted_vectors_need_few_distances():
    rng = np.random.default_rng(4)
    middles = rng.integers(-1000, 1000, (30, 8))
    x = np.repeat(middles, 100, axis=0) + rng.integers(-9, 10, (3000, 8))
    known = Bounds.unknown(len(x), 30)
    first = reassign(x, known, Centroids(middles, np.zeros(30)))
    assert first < 30 * len(x)
    assert reassign(x, known, Centroids(middles + 1, np.full(30, np.sqrt(8)))) == 0


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), (rng.integers(-6, 7, 4) / 16).tolist()) for i in range(300)]
    rows += [(1000, None), (1001, []), (1002, [0.1] * 5), (1003, [0.1, None, 0.1, 0.1]), (1004, [float("nan")] * 4),
             (1005, [float("inf"), 0.0, 0.0, 0.0]), (-7, [-0.001, 0.0, 0.5, -3.0])]
    table = spark.createDataFrame([(i, v, 9) for i, v in rows], "vec_id bigint, embedding array<float>, cluster int")
    exact = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    for k, rounds in ((12, 5), (1, 2), (400, 1)):
        got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table.repartition(5), k, rounds, 4).collect()}
        assert got == plain(exact, k, rounds, 4)


def test_equals_plain_k_means_on_stored_vectors(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table).collect()}
    assert got == plain([(r.vec_id, r.embedding) for r in table.collect()], 40, 5, 64)


def test_nothing_to_cluster_and_repeated_ids(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0
    rows = [(None, [0.0, 1.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [5.0, 0.0])]
    got = cluster_vectors(spark.createDataFrame(rows, schema), 3, 5, 2).collect()
    assert len(got) == 4 and sum(r.distance for r in got) == got[0].inertia
