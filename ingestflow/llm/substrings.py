"""Remove passages that an earlier document already holds, by level-wise doubling of repeated word windows.

A window is a run of consecutive words of one document. Shuffling every window of every document would move
many times the corpus, so repeats are looked for at a short length first; only where a short window repeats
across documents is the text looked at again at up to twice the length, until the wanted length is reached
or nothing repeats any more. Longer repeats are unions of repeated windows of the wanted length.

At the short lengths, the smallest hash among the short windows inside a longer one stands for it (its
anchor). Equal long windows have equal anchors, so an anchor that one document alone holds rules out all
long windows that share it: no repeat is lost, and about a quarter of the windows are shuffled.

A passage copied into very many documents does not gather in one task: each task compares the documents it
reads among themselves and hands on one document per window and slice of text for the comparison across
tasks. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestflow.llm.rows import unused_name
from ingestflow.llm.words import byte_view, inside, mix, slices, window_hashes, word_hashes, word_starts

_SLICE_BYTES = 16 << 20
Level = tuple[int, int]


def window_lengths(window: int, shortest: int = 7) -> list[int]:
    """Ascending window lengths up to ``window``, each at most twice the one before; the first is short."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _anchors(words: np.ndarray, at: np.ndarray, level: Level) -> np.ndarray:
    """The smallest hash of the short windows inside each long window that starts at ``at``."""
    short, long = level
    hashes = window_hashes(words, short)
    low = hashes[at]
    for k in range(1, long - short + 1):
        np.minimum(low, hashes[at + k], out=low)
    return low


def _candidates(batch: pa.RecordBatch, size: int, found: Level | None) -> tuple[np.ndarray, ...]:
    """All word hashes, the windows of ``size`` words that may repeat, their rows and places in the row.

    ``found`` is the level whose repeated anchors are in the column ``keys``; without it all may repeat.
    """
    words, bounds = word_hashes(batch.column("text"))
    at = inside(bounds, size)
    row = np.searchsorted(bounds, at, side="right") - 1
    if found is not None and len(at):
        keys = batch.column("keys")
        owner = mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64))
        held = pc.list_flatten(keys).to_numpy(zero_copy_only=False).view(np.uint64)
        keep = np.isin(_anchors(words, at, found) ^ owner[row],
                       held ^ owner[pc.list_parent_indices(keys).to_numpy(zero_copy_only=False)])
        at, row = at[keep], row[keep]
    return words, at, row, at - bounds[row]


def _compared(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ordered by key and document, with the smallest and the largest document of each row's key."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(begins, append=len(keys))
    return order, np.repeat(docs[begins], sizes), np.repeat(docs[begins + sizes - 1], sizes)


def _anchor_rows(level: Level, found: Level | None) -> Callable:
    """Task giving each document's anchors once. ``shared``: another document of the slice has it too;
    ``settled``: the slice's smallest document with the anchor speaks for this one in later comparisons."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE_BYTES):
            words, at, row, _ = _candidates(batch, level[1], found)
            if not len(at):
                continue
            keys, docs = _anchors(words, at, level), batch.column("doc_id").to_numpy()[row]
            order, first, last = _compared(keys, docs)
            keys, docs = keys[order], docs[order]
            once = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[once].view(np.int64)), pa.array(docs[once]), pa.array((first != last)[once]),
                 pa.array((docs != first)[once])], names=["key", "doc_id", "shared", "settled"])

    return run


def _window_rows(size: int, found: Level | None) -> Callable:
    """Task giving every window that may repeat, once per document: its first ``place`` and, where it recurs there,
    the places ``again``. ``settled``: a smaller document of the slice holds the window too, so this one is known
    to repeat it; a document's settled windows need no comparison and share one row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE_BYTES):
            words, at, row, place = _candidates(batch, size, found)
            if not len(at):
                continue
            keys, docs = window_hashes(words, size)[at], batch.column("doc_id").to_numpy()[row]
            order, first, _ = _compared(keys, docs)
            known = docs[order] != first
            settled = np.arange(len(order)) >= len(order) - known.sum()
            order = np.concatenate([order[~known], np.sort(order[known])])
            keys, docs, place = np.where(settled, np.uint64(0), keys[order]), docs[order], place[order].astype(np.int32)
            new = np.ones(len(order), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]) | (settled[1:] != settled[:-1])
            more = np.diff(np.flatnonzero(new), append=len(order)) - 1
            again = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(more)).astype(np.int32)), pa.array(place[~new]), mask=pa.array(more == 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new].view(np.int64)), pa.array(docs[new]), pa.array(place[new]), again,
                 pa.array(settled[new])], names=["key", "doc_id", "place", "again", "settled"])

    return run


def _by_key() -> Window:
    """Rows still to be compared, by key; settled rows are spread by their document."""
    return Window.partitionBy("key", F.when(F.col("settled"), F.col("doc_id")))


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """``(doc_id, places)``: where windows start that a document with a smaller ``doc_id`` holds as well.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``. Documents without such windows have no row.
    Rows without a ``doc_id`` are not compared.
    """
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    lengths = window_lengths(window)
    found: Level | None = None
    for level in zip(lengths, lengths[1:]):
        anchors = texts.mapInArrow(_anchor_rows(level, found),
                                   "key long, doc_id long, shared boolean, settled boolean")
        across = F.min("doc_id").over(_by_key()) != F.max("doc_id").over(_by_key())
        keys = (anchors.withColumn("across", across).filter("shared or across")
                .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))
        texts, found = texts.select("doc_id", "text").join(keys, "doc_id"), level
    windows = texts.mapInArrow(_window_rows(window, found), "key long, doc_id long, place int, again array<int>, settled boolean")
    return (windows.withColumn("first", F.min("doc_id").over(_by_key()))
            .filter("settled or first < doc_id")
            .groupBy("doc_id").agg(F.concat(F.collect_list("place"), F.flatten(F.collect_list("again"))).alias("places")))


def _cut(window: int) -> Callable:
    """Removes the words of the given windows, each with the white space after it, and counts words."""

    def run(texts: pa.Array, places: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        starts = word_starts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        covered = np.zeros(len(starts) + window + 1, dtype=np.int32)
        begin = (pc.list_flatten(places).to_numpy(zero_copy_only=False).astype(np.int64)
                 + bounds[pc.list_parent_indices(places).to_numpy(zero_copy_only=False)])
        np.add.at(covered, begin, 1)
        np.add.at(covered, begin + window, -1)
        gone = np.cumsum(covered)[:len(starts)] > 0
        # A word owns the bytes up to the next word, but never those of the next text.
        ends = np.minimum(np.append(starts[1:], len(data)), offsets[np.searchsorted(offsets, starts, side="right")])
        edge = np.zeros(len(data) + 1, dtype=np.int8)
        np.add.at(edge, starts[gone], 1)
        np.add.at(edge, ends[gone], -1)
        keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        kept = np.append(0, np.cumsum(keep, dtype=np.int64))[offsets]
        text = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())
        removed = np.append(0, np.cumsum(gone))[bounds]
        return pa.StructArray.from_arrays(
            [pc.if_else(pc.is_valid(texts), text, pa.scalar(None, pa.string())),
             pa.array(np.diff(bounds)), pa.array(np.diff(removed))], names=["text", "n_words", "n_removed"])

    return run


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus ``n_words`` (before) and ``n_removed``.

    A word goes when a window of ``window`` words that covers it also occurs in a document with a smaller
    ``doc_id``; the first document keeps the passage, and repeats inside one document stay. Windows are judged
    on the input. A word takes the white space after it along; other text is unchanged. Null texts stay null
    and count no words; texts shorter than the window and rows without a ``doc_id`` never change. Other columns pass through, whatever
    their names (only ``n_words`` and ``n_removed`` are replaced).
    """
    cut = F.arrow_udf(_cut(window), "text string, n_words long, n_removed long")
    others = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    owner, places, parts = (unused_name(docs, c) for c in ("owner", "places", "parts"))
    found = repeated_windows(docs, window).select(F.col("doc_id").alias(owner), F.col("places").alias(places))
    # Like the joins before, this one reads the documents that have an id, so Spark shuffles the texts once.
    named, nameless = docs.select(*others).filter("doc_id is not null"), docs.select(*others).filter("doc_id is null")
    joined = named.join(found, F.col("doc_id") == F.col(owner), "left").unionByName(
        nameless.withColumns({owner: F.lit(None).cast("long"), places: F.lit(None).cast("array<int>")}))
    done = joined.withColumn(parts, cut("text", places))
    return done.select(*[F.col(f"{parts}.text").alias("text") if c == "text" else F.col(c) for c in others],
                       f"{parts}.n_words", f"{parts}.n_removed")


def passage_removal_report(spark, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: words before, words removed as repeated passages, and the
    SHA-256 of what is left (kept words joined by single spaces)."""
    from ingestflow.sources.tables import read_table

    done = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
