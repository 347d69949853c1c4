"""Exact top-k search by inner product, with a pivot table to leave out candidates.

Some hundred of the vectors serve as pivots, and candidates are grouped by their nearest one. For a query and a group, the
gap between the query's distance to a pivot and the group's range of distances to it is a lower bound of their own
distance, and so gives an upper bound of their inner products. Pivots near the query tell most, so each query asks its
nearest ones. Groups whose bound is below k scores that a query has already found are left out. The others are scored in
rounded numbers first, and the candidates that may be among the k best then in whole numbers, so the result is exact.

Candidates are dealt into cells of bounded size, one for each task. Small blocks of queries visit every cell one after the
other, so a task's memory doesn't grow with their number; each visit yields k rows per query, of which the best k remain.
Only the vectors travel: a cell works out its distances to the pivots when its first query arrives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.sources.tables import read_table

PIVOTS, _ASKED_PIVOTS = 256, 16
_BLOCK, _LEAST_CELL_ROWS, _CELL_ROWS = 1024, 16_384, 131_072
_FIRST, _STEP, _CAPS = 64, 4096, 2 ** 24
_BLOCKS = "dim int, width int, ids binary, vectors binary"


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and the vectors in whole 256ths of a batch, one pair for each length of vectors."""
    vectors, ids = batch.column("embedding"), batch.column("vec_id").to_numpy()
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy()
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
    row = pc.list_parent_indices(vectors).to_numpy()
    broken = np.bincount(row[~np.isfinite(values)], minlength=len(ids)) > 0
    for dim in np.unique(sizes[(sizes > 0) & ~broken]):
        own = (sizes == dim) & ~broken
        yield ids[own].astype(np.int64), np.floor(values[own[row]] * 256).astype(np.int64).reshape(-1, dim)


def pivots_of(rows: DataFrame) -> dict[int, np.ndarray]:
    """Up to ``PIVOTS`` of the vectors, picked by a hash of their ids, by length."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    return {points.shape[1]: points for batch in picked.combine_chunks().to_batches() for _, points in whole_vectors(batch)}


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One row per pivot. Whole numbers of this size are added and multiplied without rounding."""
    a, b = vectors.astype(float), pivots.astype(float)
    squares = (b ** 2).sum(axis=1)[:, None] + (a ** 2).sum(axis=1) - 2 * b @ a.T
    return np.sqrt(np.maximum(squares, 0)).astype(np.float32)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length, packed in the narrowest whole numbers that hold them."""
    for ids, whole in (found for batch in batches for found in whole_vectors(batch)):
        for at in range(0, len(whole), _BLOCK):
            some = whole[at:at + _BLOCK]
            width = next((w for w in (2, 4) if -2 ** (8 * w - 1) <= some.min() and some.max() < 2 ** (8 * w - 1)), 8)
            yield pa.RecordBatch.from_pydict(
                {"dim": pa.array([whole.shape[1]], pa.int32()), "width": pa.array([width], pa.int32()),
                 "ids": [ids[at:at + _BLOCK].tobytes()], "vectors": [some.astype(f"i{width}").tobytes()]})


def score_bounds(away: np.ndarray, q_away: np.ndarray, squares: np.ndarray, q_square: float) -> np.ndarray:
    """The greatest inner product each candidate may have with a query, by their distances to the pivots."""
    apart = np.abs(away - q_away[:, None]).max(axis=0, initial=0).astype(float)
    both = squares + q_square
    apart = np.maximum(apart - 1e-6 * np.sqrt(both) - 1e-6 * away.max(axis=0, initial=0), 0)  # room for rounding
    return (both - apart ** 2) / 2 + 1e-9 * both + 1e-6


def best_of_block(query: np.ndarray, query_id: int, vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates, ties to the smaller id; ``bounds`` cap the scores, and
    candidates whose bound is below the ``k``-th best score are not looked at."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    split = len(bounds) - min(_FIRST, len(bounds))
    order = np.argpartition(bounds, split) if split else np.arange(len(bounds))
    some, rest = order[split:], order[:split]
    while len(some):
        some = some[ids[some] != query_id]
        scores = vectors[some] @ query
        if len(best) == k:
            some, scores = some[scores >= best[-1]], scores[scores >= best[-1]]
        all_ids, scores = np.append(best_ids, ids[some]), np.append(best, scores)
        top = np.lexsort((all_ids, -scores))[:k]
        best_ids, best = all_ids[top], scores[top]
        if len(best) == k:
            rest = rest[bounds[rest] >= best[-1]]
        some, rest = rest[:_STEP], rest[_STEP:]
    return best_ids, best


class Cell:
    """Candidates of one length that are searched together, grouped by their nearest pivot."""

    def __init__(self, blocks: list[tuple[np.ndarray, np.ndarray]], pivots: np.ndarray):
        ids, whole = (np.concatenate(parts) for parts in zip(*blocks))
        nearest = np.zeros(len(ids), int)
        if len(pivots):
            nearest = np.concatenate([pivot_distances(v, pivots).argmin(axis=0) for _, v in blocks])
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        self.ids, self.whole, self.pivots = ids[order], whole[order], pivots
        self.rounded = self.whole.astype(np.float32)
        self.groups = [slice(*ends) for ends in zip(starts, np.append(starts[1:], len(ids)))]
        ranges = []
        for group in self.groups:  # all distances at once would take more memory than the vectors
            away = pivot_distances(self.whole[group], pivots)
            squares = (self.whole[group].astype(float) ** 2).sum(axis=1)
            ranges.append((away.min(axis=1), away.max(axis=1), squares.max()))
        self.least, self.most, self.squares = (np.stack(ends, axis=-1) for ends in zip(*ranges))

    def score_caps(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For every query and candidate, a number that their score doesn't exceed: minus infinity where the pivots
        rule the candidate out of the ``k`` best, else the score with room for rounding."""
        squares, away = (queries.astype(float) ** 2).sum(axis=1), pivot_distances(queries, self.pivots)
        bounds = np.empty((len(queries), len(self.groups)))
        for i, near in enumerate(np.argsort(away, axis=0)[:_ASKED_PIVOTS].T):
            # the distance in a group's range that is nearest to the query's own
            closest = np.clip(away[near, i, None], self.least[near], self.most[near])
            bounds[i] = score_bounds(closest, away[near, i], self.squares, squares[i])
        room = ((queries.shape[1] + 4) * 2.0 ** -23 * np.sqrt(squares * self.squares.max()) + 1e-6).astype(np.float32)[:, None]
        rounded, caps = queries.astype(np.float32), np.full((len(queries), len(self.ids)), -np.inf, np.float32)
        first, reached = bounds.argmax(axis=1), np.full(len(queries), -np.inf)
        for g, group in enumerate(self.groups):
            asking = np.flatnonzero(first == g)
            if len(asking) and group.stop - group.start > k:  # one of them may be the query itself
                caps[asking, group] = rounded[asking] @ self.rounded[group].T + room[asking]
                reached[asking] = np.partition(caps[asking, group], -k - 1, axis=1)[:, -k - 1] - 2.0 * room[asking, 0]
        for g, group in enumerate(self.groups):
            asking = np.flatnonzero(bounds[:, g] >= reached)
            caps[asking, group] = rounded[asking] @ self.rounded[group].T + room[asking]
        return caps

    def best(self, q_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
        """The ``k`` best candidates of every query."""
        found, some = [], max(_CAPS // len(self.ids), 1)
        for at in range(0, len(queries), some):
            caps = self.score_caps(queries[at:at + some], k)
            for q_id, query, own in zip(q_ids[at:at + some], queries[at:at + some].astype(np.int64), caps):
                ids, scores = best_of_block(query, q_id, self.whole, self.ids, own, k)
                found.append((np.full(len(ids), q_id), ids, scores))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                          names=["query_id", "vec_id", "score"])


def _search(pivots: dict[int, np.ndarray], k: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, cells = defaultdict(list), {}
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            dim, ids = row["dim"], np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"], f"i{row['width']}").reshape(-1, dim)
            if not row["is_query"]:  # these come first
                waiting[dim].append((ids, vectors))
                continue
            if dim in waiting:
                cells[dim] = Cell(waiting.pop(dim), pivots.get(dim, vectors[:0]))
            if dim in cells:
                yield cells[dim].best(ids, vectors, k)

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query``, the ``k`` best of all other rows.

    ``vectors`` has ``vec_id`` (long, unique) and ``embedding`` (array of float). Components count as whole
    256ths, rounded down; the score is their inner product, which must fit a long, and ties go to the smaller
    ``vec_id``. Vectors that are null or empty or hold a null or non-finite component, and those without a ``vec_id``,
    take no part, and vectors of different lengths do not meet.
    """
    rows = vectors.select("vec_id", "embedding").filter("vec_id is not null")
    queries, n_rows = rows.filter(is_query), rows.count()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_cells = max(-(-n_rows // _CELL_ROWS), min(tasks, n_rows // _LEAST_CELL_ROWS), 1)
    blocks = rows.mapInArrow(_blocks, _BLOCKS).select(
        "*", F.pmod(F.xxhash64("ids"), F.lit(n_cells)).cast("int").alias("cell"), F.lit(False).alias("is_query"))
    visits = queries.repartition(-(-queries.count() // (4 * _BLOCK)) or 1).mapInArrow(_blocks, _BLOCKS).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1))).alias("cell"), F.lit(True).alias("is_query"))
    found = blocks.unionByName(visits).repartitionById(n_cells, F.col("cell")).sortWithinPartitions("is_query").mapInArrow(
        _search(pivots_of(rows), k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the ``embeddings`` table among all others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
