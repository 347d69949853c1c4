"""Document quality by regularised quadratic discriminant analysis over text statistics.

Each text is described by transformed statistics (log ratios of character classes, word lengths, repetition,
line shape). Each class of labelled documents is a Gaussian over them; its covariance is shrunk towards a
diagonal, so rare patterns cannot dominate. A text's score is the probability of the good class, from the
difference of the two log densities: half the difference of squared Mahalanobis distances, computed with
cached Cholesky factors, plus the log determinants.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.rows import only_ids
from ingestflow.llm.words import byte_view, inside, mix, slices, window_hashes, word_hashes
from ingestflow.session import land
from ingestflow.sources.tables import read_table

#: Byte classes, with the share of a text that each usually takes.
_CLASSES = {
    "upper": (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.02), "digits": (b"0123456789", 0.002),
    "symbols": (b"#*$%&<>@^~=+_\\{}[]", 0.0), "stops": (b".,;:", 0.02), "marks": (b"!?", 0.0),
    "bars": (b"|/", 0.0), "beyond_ascii": (bytes(range(0xC3, 0xF5)), 0.02)}
STATISTICS = (*_CLASSES, "word_length", "line_length", "echoes", "new_words", "new_triples")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text: logarithms of shares, each bounded from below.

    Every text is measured as if some typical text stood in front of it, so short and empty texts come out
    near the middle and not at an extreme.
    """
    data, offsets = byte_view(texts)
    words, bounds = word_hashes(texts, lower=True)
    n, n_bytes, n_words = len(texts), np.diff(offsets), np.diff(bounds)

    def count(marked: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked, dtype=np.int64))[edges])

    def share_new(size: int) -> np.ndarray:
        at = inside(bounds, size)
        row, hashes = np.searchsorted(bounds, at, side="right") - 1, window_hashes(words, size)[at]
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[:len(row)]
        return np.log((np.bincount(row[new], minlength=n) + 10) / (np.bincount(row, minlength=n) + 10))

    columns = []
    for members, usual in _CLASSES.values():
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        columns.append(np.log(0.003 + (count(table[data], offsets) + 60 * usual) / (n_bytes + 60)))
    columns.append(np.log((n_bytes + 60) / (n_words + 10)))
    columns.append(np.log((n_words + 40) / (count(data == 10, offsets) + 1)).clip(max=5))
    same = np.append(False, words[1:] == words[:-1])[:len(words)]
    same[bounds[:-1][bounds[:-1] < bounds[1:]]] = False
    columns.append(np.log(0.01 + count(same, bounds) / (n_words + 10)))
    return np.column_stack([*columns, share_new(1), share_new(3)])


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussians over text statistics; without two labelled documents of each class, a constant score."""

    share_good: float
    means: tuple[np.ndarray, ...] = ()
    factors: tuple[np.ndarray, ...] = ()

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        if not self.factors:
            return np.full(len(statistics), self.share_good)
        bad, good = (
            -0.5 * (np.linalg.solve(factor, (statistics - mean).T) ** 2).sum(axis=0) - np.log(np.diag(factor)).sum()
            for mean, factor in zip(self.means, self.factors))
        odds = good - bad + np.log(self.share_good / (1 - self.share_good))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values = text_statistics(batch.column("text"))
        edges = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(edges, pa.array(values.reshape(-1)))],
            names=["doc_id", "statistics"])


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` of whole texts, written once so that fitting and scoring share the pass."""
    return land(docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, statistics array<double>"), "quality")


def _moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = len(STATISTICS) + 1
    sums = np.zeros((2, width, width))
    for batch in batches:
        values = batch.column("statistics").flatten().to_numpy().reshape(-1, width - 1)
        values = np.column_stack([np.ones(len(values)), values])
        quality = batch.column("quality").to_numpy()
        for k in (0, 1):
            sums[k] += values[quality == k].T @ values[quality == k]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.reshape(-1))], names=["cell", "sum"])


def fit_quality(statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on every row of ``labels`` (``doc_id``, ``quality`` 0 or 1) that has statistics.

    Tasks sum products of statistics; only the two matrices of sums reach the driver. Each class covariance is
    mixed with the overall variances by ``shrinkage``.
    """
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    cells = statistics.join(known, "doc_id").select("statistics", "quality").mapInArrow(
        _moments, "cell long, sum double").groupBy("cell").agg(F.sum("sum").alias("sum")).collect()
    width = len(STATISTICS) + 1
    sums = np.zeros(2 * width * width)
    for row in cells:
        sums[row["cell"]] = row["sum"]
    sums = sums.reshape(2, width, width)
    n = sums[:, 0, 0]
    if min(n) < 2:
        return QualityModel(float(n[1] / n.sum()) if n.sum() else 0.5)

    def gaussian(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = total[0, 1:] / total[0, 0]
        return mean, total[1:, 1:] / total[0, 0] - np.outer(mean, mean)

    spread = np.diag(np.diag(gaussian(sums.sum(axis=0))[1]) + 1e-6)
    fitted = [gaussian(total) for total in sums]
    return QualityModel(float(n[1] / n.sum()), tuple(mean for mean, _ in fitted), tuple(
        np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * spread) for _, cov in fitted))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: the probability, from 0 to 1, that a document is good."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(values))],
                                             names=["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def held_out() -> Column:
    """A fifth of all documents, chosen by their id, that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, keep_from: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs``; ``predicted`` is 1 from ``keep_from`` up.

    The model learns from labelled documents outside the held-out fifth, and sees texts alone. Null texts
    count as empty, and empty texts score as a short ordinary text does.
    """
    statistics = measured(docs)
    scored = score_quality(statistics, fit_quality(statistics, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= keep_from).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, keep_from: float = 0.3) -> DataFrame:
    """``docs`` without the documents that :func:`quality_scores` predicts to be bad; those without an id all stay."""
    kept = quality_scores(docs, labels, keep_from).filter("predicted = 1").select("doc_id")
    return only_ids(docs, kept)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every text of the ``documents`` table, learned from the ``labels`` table."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
