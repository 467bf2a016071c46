"""Exact k-means over integer vectors that skips distances by bounds kept with every vector.

Every vector remembers its centroid, the second-nearest one, an upper bound of
the distance to the first and a lower bound of the distance to all others.
After the centroids moved, the bounds move along, and a vector whose bounds
still part is left alone.  Otherwise the search starts from the closer of the
two remembered centroids and visits that centroid's neighbours in order of
distance.  It ends where no further one can beat the second best found, so the
ball that is searched shrinks with every better find.  Bounds only decide what
may be skipped; candidates are compared by exact integer distances.

Vectors never meet: each round is one pass that rewrites them with their
bounds, and tasks send home only sums per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from starloom.llm.common import tree_sum
from starloom.session import materialize

#: Components are floor(SCALE * x).
SCALE = 256
#: Larger components could overflow a squared distance in 64 bits.
LARGEST = 2**27
#: Bounds are real numbers; they must part by more than their rounding errors to count.
SLACK = 1e-6


def integers(values: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of every component."""
    scaled = np.floor(values.astype(np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    return scaled.astype(np.int64)


def squared(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` to ``c``, one centroid or one for each row."""
    gap = x - c
    return np.einsum("ij,ij->i", gap, gap)


@dataclass
class Centroids:
    """Centroids with their neighbours in order of distance, and how far each has moved."""

    at: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        k = len(self.at)
        self.gap = np.sqrt(np.stack([squared(self.at, c) for c in self.at]).astype(np.float64))
        self.neighbours = [[j for j in np.argsort(self.gap[i], kind="stable").tolist() if j != i] for i in range(k)]
        self.half = np.array([self.gap[i, n[0]] / 2 if n else np.inf for i, n in enumerate(self.neighbours)])
        #: The farthest move among all other centroids.
        self.others_moved = np.array([max(np.delete(self.moved, i), default=0.0) for i in range(k)])


@dataclass
class Bounds:
    """What a batch of vectors remembers."""

    near: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n: int, k: int) -> Bounds:
        return cls(np.zeros(n, np.int32), np.full(n, min(1, k - 1), np.int32), np.full(n, np.inf), np.zeros(n))


def reassign(x: np.ndarray, known: Bounds, centroids: Centroids) -> int:
    """Bring ``known`` up to date with ``centroids``; returns how many distances were computed.

    Afterwards ``known.near`` is the nearest centroid of every row of ``x``,
    the one with the smaller number where two are equally near.
    """
    at = centroids.at
    known.upper += centroids.moved[known.near]
    known.lower -= centroids.others_moved[known.near]

    def unsure(rows: np.ndarray) -> np.ndarray:
        apart = np.maximum(known.lower[rows], centroids.half[known.near[rows]])
        return rows[~(known.upper[rows] * (1 + SLACK) + SLACK < apart)]

    rows = unsure(np.arange(len(x)))
    d_near = squared(x[rows], at[known.near[rows]])
    known.upper[rows] = np.sqrt(d_near)
    left = unsure(rows)
    computed = len(rows) + len(left)
    d_near = d_near[np.searchsorted(rows, left)]
    d_second = squared(x[left], at[known.second[left]])
    near, second = known.near[left], known.second[left]
    closer = (d_second < d_near) | ((d_second == d_near) & (second < near))
    near, second = np.where(closer, second, near), np.where(closer, near, second)
    d_near, d_second = np.where(closer, d_second, d_near), np.where(closer, d_near, d_second)
    start, d_start = near.copy(), np.sqrt(d_near)

    for c in np.unique(start):
        rows = np.flatnonzero(start == c)
        for j in centroids.neighbours[c]:
            ball = (d_start[rows] + np.sqrt(d_second[rows])) * (1 + SLACK) + SLACK
            rows = rows[centroids.gap[c, j] <= ball]
            if not len(rows):
                break
            fresh = rows[(near[rows] != j) & (second[rows] != j)]
            d = squared(x[left[fresh]], at[j])
            computed += len(fresh)
            first = (d < d_near[fresh]) | ((d == d_near[fresh]) & (j < near[fresh]))
            up, d_up = fresh[first], d[first]
            second[up], d_second[up] = near[up], d_near[up]
            near[up], d_near[up] = j, d_up
            next_ = ~first & (d < d_second[fresh])
            second[fresh[next_]], d_second[fresh[next_]] = j, d[next_]
    known.near[left], known.second[left] = near, second
    known.upper[left] = np.sqrt(d_near)
    known.lower[left] = np.sqrt(d_second) if len(at) > 1 else np.inf
    return computed


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dims).astype(np.int64)


def _pack(x: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(x, np.int32)
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _one_round(vectors: DataFrame, centroids: Centroids, first: bool, last: bool) -> DataFrame:
    """Assign every vector and add one row per task with sums per centroid.

    The ``part`` of such a row holds, for every centroid, the sum of each
    component, the number of vectors and the sum of their squared distances.
    """
    k, dims = centroids.at.shape
    key = vectors.schema["vec_id"]
    more = "cluster int, distance bigint" if last else "v binary, near int, second int, upper double, lower double"
    rest = _parse_datatype_string(f"{more}, part binary")
    assert isinstance(rest, StructType)
    schema = StructType([key, *rest.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        total = np.zeros((k, dims + 2), np.int64)
        for b in batches:
            n = b.num_rows
            if not n:
                continue
            if first:
                x = integers(b.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(n, dims))
                known = Bounds.unknown(n, k)
            else:
                x = _matrix(b.column("v"), dims)
                known = Bounds(*(b.column(c).to_numpy(zero_copy_only=False).copy()
                                 for c in ("near", "second", "upper", "lower")))
            reassign(x, known, centroids)
            distance = squared(x, centroids.at[known.near]) if last else None
            for c in np.unique(known.near):
                mine = known.near == c
                total[c, :dims] += x[mine].sum(axis=0)
                total[c, dims] += mine.sum()
                if distance is not None:
                    total[c, dims + 1] += distance[mine].sum()
            values = [known.near, distance] if last else [_pack(x), known.near, known.second, known.upper, known.lower]
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id").cast(arrow[0].type), *(pa.array(v, type=f.type) for v, f in zip(values, list(arrow)[1:])),
                 pa.nulls(n, pa.binary())], schema=arrow)
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(1, f.type) for f in list(arrow)[:-1]), pa.array([total.tobytes()], pa.binary())], schema=arrow)

    return vectors.mapInArrow(run, schema)


def _add(total: bytes | None, part: bytes) -> bytes:
    if total is None:
        return part
    return (np.frombuffer(total, np.int64) + np.frombuffer(part, np.int64)).tobytes()


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``k`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors without exactly ``dims`` finite components are left out.  The
    centroids start as the ``k`` vectors whose ids hash lowest with ``seed``,
    or as all of them if there are fewer; vectors with equal ids follow their
    components, and NULL ids come last.  Every centroid then becomes the
    rounded-down mean of its vectors, and stays where it is if it has none.
    A vector as near to two centroids belongs to the one with the smaller
    number.  Repeated vectors each count.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, its sums
    ``cluster_inertia`` and ``inertia``, and ``centroid_sha256``, a digest of
    the centroid's components.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", "embedding").filter((F.size("embedding") == dims) & ~odd)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = kept.orderBy(lot.asc_nulls_last(), "embedding").limit(k).collect()
    if not chosen:
        return kept.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia",
                               "'' AS centroid_sha256")
    at = integers(np.array([r.embedding for r in chosen]))
    centroids = Centroids(at, np.zeros(len(at)))
    state = kept
    for i in range(rounds + 1):
        state = materialize(_one_round(state, centroids, i == 0, i == rounds), "assigned-vectors")
        sums = np.frombuffer(tree_sum(state.filter("part IS NOT NULL"), _add), np.int64).reshape(len(at), dims + 2)
        state = state.filter("part IS NULL").drop("part")
        if i < rounds:
            count = sums[:, dims:dims + 1]
            at = np.where(count > 0, sums[:, :dims] // np.maximum(count, 1), centroids.at)
            centroids = Centroids(at, np.sqrt(squared(at, centroids.at).astype(np.float64)))
    facts = [(c, int(sums[c, -1]), int(sums[:, -1].sum()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
             for c, row in enumerate(centroids.at.tolist())]
    about = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return state.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
