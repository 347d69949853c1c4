"""Cluster vectors around centroids, in whole numbers, with a pivot table to leave out distances.

The vectors that the centroids start from also serve as pivots. Every vector's distances to them are computed
once and stored beside it. In each round, a centroid's distances to the pivots are set against a vector's: by the
triangle inequality, the largest difference is a lower bound of the distance between the two. Only centroids whose
bound does not exceed the distance to the most promising one get an exact distance. Centroids stay near the
vectors they started from, so few do.

Rounds hand on one sum per centroid and component, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.session import land
from ingestflow.sources.tables import read_table

LIMIT = 1 << 27  # components below it have squared distances that fit a long
_ROWS = 2048


def _whole(limit: int) -> Column:
    """Components as whole 256ths, rounded down; null if one is null, not finite or out of range."""
    scaled = F.transform("embedding", lambda x: F.floor(F.coalesce(x.cast("double"), F.lit(float("nan"))) * 256))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * 256 < limit, F.lit(False)))
    return F.when(fits, scaled)


def _matrix(lists: pa.Array, dtype: type) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(lists), -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _pivot_distances(pivots: np.ndarray) -> Callable:
    def run(vectors: pa.Array) -> pa.Array:
        whole = _matrix(vectors, np.int64)
        away = np.stack([np.sqrt(_squared(whole, p)) for p in pivots], axis=1).astype(np.float32)
        edges = pa.array(np.arange(len(whole) + 1, dtype=np.int32) * len(pivots))
        return pa.ListArray.from_arrays(edges, pa.array(away.reshape(-1)))

    return run


def nearest_centroids(vectors: np.ndarray, away: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties: the smaller number), their squared distance, and how many
    distances had to be computed. ``away`` holds the vectors' distances to ``pivots``."""
    from_pivots = np.sqrt(_squared(centroids[:, None], pivots[None]))
    bounds = np.stack([np.abs(away - f.astype(np.float32)).max(axis=1) for f in from_pivots], axis=1)
    bounds -= 1e-6 * (away.max(axis=1, keepdims=True) + from_pivots.max()) + 1e-3  # room for rounding
    rows, guess = np.arange(len(vectors)), bounds.argmin(axis=1)
    exact = np.full(bounds.shape, np.iinfo(np.int64).max)
    exact[rows, guess] = _squared(vectors, centroids[guess])
    left = bounds <= np.sqrt(exact[rows, guess])[:, None]
    left[rows, guess] = False
    row, number = np.nonzero(left)
    exact[row, number] = _squared(vectors[row], centroids[number])
    cluster = exact.argmin(axis=1)
    return cluster, exact[rows, cluster], len(rows) + len(row)


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            some = batch.slice(at, _ROWS)
            vectors = _matrix(some.column("vector"), np.int64)
            cluster, distance, _ = nearest_centroids(vectors, _matrix(some.column("away"), np.float32), centroids, pivots)
            yield some, vectors, cluster, distance


def _sums(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    """Task giving, per centroid with vectors, their number and the sum of each component."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, pivots):
            np.add.at(total, cluster, vectors)
            count += np.bincount(cluster, minlength=len(count))
        for c in np.flatnonzero(count):
            yield pa.RecordBatch.from_pydict({"cluster": np.full(total.shape[1], c), "place": np.arange(total.shape[1]),
                                              "total": total[c], "n": np.full(total.shape[1], count[c])})

    return run


def _labels(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _, cluster, distance in _assigned(batches, centroids, pivots):
            yield pa.RecordBatch.from_arrays([some.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dim: int = 64) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for each vector.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of float). Components count as whole 256ths, rounded
    down. The centroids start as the ``k`` vectors whose ``seed:vec_id`` has the smallest SHA-256 (all vectors, if
    there are fewer) and move ``rounds`` times to the rounded-down mean of the vectors nearest to them; one
    without vectors stays. Distances are squared; ties go to the smaller cluster number. Inertia is the sum
    of distances, over a cluster and over all.

    Vectors that are null, not ``dim`` long, or hold a null, non-finite or huge component (2**19 or more) are left
    out. A row without ``vec_id`` is assigned but starts no centroid; repeated rows count each. Other columns are ignored.
    """
    fit = vectors.select("vec_id", "embedding").filter(F.size("embedding") == dim).select(
        F.col("vec_id").cast("long"), _whole(LIMIT).cast("array<int>").alias("vector")).filter("vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = fit.filter("vec_id is not null").orderBy(order, "vector").limit(k).collect()
    pivots = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, dim)
    if not len(pivots):
        return fit.sparkSession.createDataFrame([], RESULT)
    table = land(fit.withColumn("away", F.arrow_udf(_pivot_distances(pivots), "array<float>")("vector")), "centroids")

    centroids = pivots
    for _ in range(rounds):
        moved = centroids.copy()
        sums = table.mapInArrow(_sums(centroids, pivots), "cluster long, place long, total long, n long").groupBy(
            "cluster", "place").agg(F.sum("total"), F.sum("n"))
        for cluster, place, total, n in sums.collect():  # k times dim rows
            moved[cluster, place] = total // n
        centroids = moved

    labelled = land(table.mapInArrow(_labels(centroids, pivots), "vec_id long, cluster int, distance long"), "centroids")
    inertia = {r.cluster: r.total for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    known = [(c, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, total in inertia.items()]
    about = fit.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(about), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])


RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of the ``embeddings`` table in 40 clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
