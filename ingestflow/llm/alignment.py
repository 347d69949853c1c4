"""Align the tokens of two tokenizers over a corpus, by the byte offsets at which both end a token.

Each text is encoded by a byte-level vocabulary (A) and by a word-piece vocabulary (B). Both token sequences spell
the same bytes, so running sums of token lengths give every token's end, and a hash join of the ends finds the
places where an A and a B token end together (a link). These places cut both sequences into groups.

How often two ids are linked is counted in three steps: a task counts the pairs of each slice of texts, Spark adds
the slices' counts, and every slice gets the sums of its own pairs back. So what is shuffled for a pair that
occurs in every text is one row for each slice.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ingestflow.llm.tokens import encoder, tokenizer_config
from ingestflow.llm.words import slices
from ingestflow.session import land
from ingestflow.sources.tables import read_table

_SLICE_BYTES = 4 << 20
_SEPARATORS = ",|;"
_ROWS = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<int>, "
         "times array<int>, counts array<struct<a: int, b: int, n: long>>")


def plain_config(config: str) -> str:
    """A tokenizer's JSON file without its special tokens: their strings in a text are then ordinary text."""
    return json.dumps(json.loads(config) | {"added_tokens": []})


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters stand for
    themselves, the other bytes take the letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabularies:
    """Both tokenizers with the bytes and the decimal spelling of every id."""

    def __init__(self, config: str, model: bytes):
        self.a, self.b = encoder(config), SentencePieceProcessor(model_proto=model)
        letters, vocabulary = byte_letters(), self.a.tokenizer.get_vocab()
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = range(self.b.get_piece_size())
        self.bytes_a = pa.array(spelled, pa.binary())
        self.bytes_b = pa.array([bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i)
                                 else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces], pa.binary())
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.decimals = pa.array([f"{i}{s}" for s in _SEPARATORS for i in range(self.ids)], pa.large_string())

    def encode(self, texts: pa.Array, spaced: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The A ids of ``spaced`` and the B ids of ``texts``, one list for each."""
        ids, bounds = self.a.encode(spaced)
        b = self.b.encode(texts.to_pylist(), num_threads=1)
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))), pa.array(b, pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def vocabularies(config: str, model: bytes) -> Vocabularies:
    """The worker's tokenizers; they outlive tasks."""
    return Vocabularies(config, model)


def _spells(ids: pa.Array, spelled: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Which lists of ids spell exactly the bytes of their text."""
    joined = spelled.take(pc.list_flatten(ids)).cast(pa.large_binary())
    ends = np.frombuffer(joined.buffers()[1], np.int64)[np.append(0, np.cumsum(pc.list_value_length(ids)))]
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return np.array([data[i:j] == text for i, j, text in zip(ends[:-1], ends[1:], texts)], dtype=bool)


def _ends(ids: pa.Array, spelled: pa.Array, starts: pa.Array) -> pa.Table:
    """Each token with its text's row, its place among all tokens and the byte at which it ends, where texts
    begin at ``starts``."""
    token, row = pc.list_flatten(ids), pc.list_parent_indices(ids)
    ends = pc.cumulative_sum(pc.binary_length(spelled).take(token).cast(pa.int64()))
    before = np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(ids)))[:-1]]
    return pa.table({"end": pc.add(ends, pc.subtract(starts, pa.array(before)).take(row)), "row": row, "token": token,
                     "at": np.arange(len(token))})


def _group_texts(a: pa.Table, b: pa.Table, links: pa.Table, known: Vocabularies, texts: int) -> list[str]:
    """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
    ends, last_a, last_b = (links.column(c).to_numpy() for c in ("end", "at", "at_b"))
    group_a, group_b = (np.searchsorted(ends, t.column("end").to_numpy()) for t in (a, b))
    # An A token stands behind the B tokens of all groups before its own, a B token also behind its group's A tokens.
    place_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
    place_b = np.arange(len(b)) + (last_a + 1)[group_b]
    written, row = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.int64)
    written[place_a], written[place_b] = a.column("token").to_numpy(), b.column("token").to_numpy()
    row[place_a], row[place_b] = a.column("row").to_numpy(), b.column("row").to_numpy()
    written[place_a[last_a]] += known.ids * _SEPARATORS.index("|")
    written[place_b[last_b]] += known.ids * _SEPARATORS.index(";")
    spelled = known.decimals.take(pa.array(written))
    edges = np.frombuffer(spelled.buffers()[1], np.int64)[np.searchsorted(row, np.arange(texts + 1))]
    data = memoryview(spelled.buffers()[2])
    return [hashlib.sha256(data[i:j - 1]).hexdigest() for i, j in zip(edges[:-1], edges[1:])]


def align(texts: pa.Array, known: Vocabularies) -> tuple[np.ndarray, pa.Table, pa.Table]:
    """Align non-null texts. Returns the rows that both vocabularies spell exactly, a table with a row for each
    of these (``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``), and how often each links an A and a B id
    (``row``, ``a``, ``b``, ``n``)."""
    spaced = pc.binary_join_element_wise(pa.scalar(""), texts, pa.scalar(" "))
    ids_a, ids_b = known.encode(texts, spaced)
    raw = spaced.cast(pa.binary()).to_pylist()
    good = np.flatnonzero(_spells(ids_a, known.bytes_a, raw) & _spells(ids_b, known.bytes_b, raw))
    ids_a, ids_b = ids_a.take(pa.array(good)), ids_b.take(pa.array(good))
    size = np.array([len(raw[i]) for i in good], dtype=np.int64)
    starts = pa.array(np.cumsum(size) - size)
    a, b = _ends(ids_a, known.bytes_a, starts), _ends(ids_b, known.bytes_b, starts)
    links = a.join(b.rename_columns(["end", "row_b", "token_b", "at_b"]), "end", join_type="inner",
                   use_threads=False).sort_by("end").combine_chunks()
    times = links.group_by(["row", "token", "token_b"], use_threads=False).aggregate([([], "count_all")])
    times = times.select(["row", "token", "token_b", "count_all"]).rename_columns(["row", "a", "b", "n"])
    about = pa.table({"n_a": pc.list_value_length(ids_a), "n_b": pc.list_value_length(ids_b),
                      "n_groups": np.bincount(links.column("row").to_numpy(), minlength=len(good)),
                      "groups_sha256": pa.array(_group_texts(a, b, links, known, len(good)) if len(good) else [], pa.string())})
    return good, about, times


def _align_slices(config: str, model: bytes) -> Callable:
    """Task giving one row per text; ``pairs`` are places in the list ``counts``, which the first row of a slice has."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(config, model)
        for number, batch in enumerate(slices(batches, limit=_SLICE_BYTES)):
            text, n = batch.column("text"), batch.num_rows
            some = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(text), 0), False).to_numpy(zero_copy_only=False))
            good, about, times = align(text.take(pa.array(some)), known)
            good = some[good]
            count = times.group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).select(["a", "b", "n_sum"])
            key_of = lambda t: t.column("a").to_numpy().astype(np.int64) << 32 | t.column("b").to_numpy()
            order = np.argsort(key_of(count))
            count, times = count.take(order), times.take(np.argsort(times.column("row").to_numpy(), kind="stable"))
            place = np.searchsorted(key_of(count), key_of(times)).astype(np.int32)
            edges = np.searchsorted(good[times.column("row").to_numpy()] if len(times) else good[:0], np.arange(n + 1)).astype(np.int32)
            whole = np.full(n, -1)
            whole[good] = np.arange(len(good))
            rows = about.take(pa.array(whole, mask=whole < 0))
            counts = pa.StructArray.from_arrays([c.combine_chunks().cast(t) for c, t in zip(
                count.columns, (pa.int32(), pa.int32(), pa.int64()))], names=["a", "b", "n"])
            first = pa.ListArray.from_arrays(pa.array([0] + [len(counts)] * n, pa.int32()), counts,
                                             mask=pa.array(np.arange(n) > 0))
            block = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_pydict({
                "block": np.full(n, block), "doc_id": batch.column("doc_id"),
                **{c: pc.fill_null(rows.column(c).combine_chunks().cast(pa.int64()), 0) for c in ("n_a", "n_b", "n_groups")},
                "groups_sha256": pc.fill_null(rows.column("groups_sha256").combine_chunks(), ""),
                "pairs": pa.ListArray.from_arrays(edges, pa.array(place)),
                "times": pa.ListArray.from_arrays(edges, times.column("n").combine_chunks().cast(pa.int32())), "counts": first})

    return run


def _look_up(texts: pa.Table, sums: pa.Table) -> pa.Table:
    """Fill in what the whole corpus says about the pairs of one slice's texts."""
    count, best = np.zeros((2, len(sums)), dtype=np.int64)
    count[sums.column("place")], best[sums.column("place")] = sums.column("count"), sums.column("best")
    pairs = texts.column("pairs").combine_chunks()
    place, row = pc.list_flatten(pairs).to_numpy(), pc.list_parent_indices(pairs).to_numpy()
    times, found = pc.list_flatten(texts.column("times").combine_chunks()).to_numpy(), np.zeros((2, len(texts)), dtype=np.int64)
    np.add.at(found[0], row, times * best[place])
    np.add.at(found[1], row, times * count[place])
    out = texts.select(["doc_id", "n_a", "n_b", "n_groups"])
    return out.append_column("n_links", out.column("n_groups")).append_column("n_best", pa.array(found[0])).append_column(
        "count_sum", pa.array(found[1])).append_column("groups_sha256", texts.column("groups_sha256"))


def align_tokenizers(docs: DataFrame, config: str, model: bytes) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for each row of ``docs``.

    ``config`` is the JSON file of a byte-level tokenizer (A), ``model`` a sentencepiece model (B), which puts a
    space before a text; A gets it too. ``n_a`` and ``n_b`` count tokens. Each of the ``n_groups`` groups ends with
    one link, so ``n_links`` is as large. A pair of ids counts as often as the corpus links it: ``count_sum`` adds
    this up over the text's links, and ``n_best`` is the number of links whose pair is the most frequent of its B
    id, ties included. ``groups_sha256`` is the digest of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a vocabulary does not spell byte for byte, have zeros and an empty
    digest. Strings of special tokens are plain text. Rows that repeat a ``doc_id``, or have none, count each.
    Other columns are ignored.
    """
    rows = land(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _align_slices(plain_config(config), model), _ROWS), "alignment")
    counts = rows.filter("counts is not null").select("block", F.posexplode("counts").alias("place", "pair")).select(
        "block", "place", "pair.*")
    sums = land(counts.groupBy("a", "b").agg(F.sum("n").alias("count")), "alignment")
    most = sums.groupBy("b").agg(F.max("count").alias("most"))
    judged = sums.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    back = counts.join(judged, ["a", "b"]).select(
        F.col("block").alias("slice"), "place", "count", "best")
    return rows.drop("counts").groupBy("block").cogroup(back.groupBy("slice")).applyInArrow(
        _look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table aligned between the vocabularies ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, from
    the folder ``tokenizers`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokenizers(read_table(spark, folder, "documents"), tokenizer_config("byte_bpe_50k.json", tokenizers), model)
