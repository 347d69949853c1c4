"""Near-duplicate documents by b-bit MinHash: banded candidates, bit-count estimates, exact confirmation.

A document is the set of its distinct shingles (runs of five words, A-Z lower-cased). Two documents are linked
when the intersection of their sets is at least ``percent`` percent of the union, and groups are the connected
components of the links.

1. One pass over the texts gives each document its set's size and 128-bit content hash, and 130 minima. They are
   folded into 26 band keys of five minima each, and the low four bits of 128 of them are packed into a b-bit
   sketch. Documents with equal sets are one class from here on, spoken for by their smallest id. Two classes are
   candidates when they share a band; a link at 85 % similarity shares none with a probability of about 2 in
   10 million.
2. Every candidate pair is first judged by counting equal bits of its sketches. It goes on only if the estimate,
   corrected for chance agreement, lies within six standard deviations of a link.
3. Each class is compared with the most central class of the buckets it is in (the one whose buckets are the
   fullest). This joins most groups at a cost in proportion to their size.
4. Only buckets that still span several groups are looked at pair by pair, in blocks, with sketches of 1,024 minima.
   Of buckets with the same members, one is.
5. Every link is confirmed on the full shingle sets of both texts. Inside a block, only links that join two
   components are returned, so a large group gives links in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.rows import only_ids
from ingestflow.llm.words import inside, mix, slices, window_hashes, word_hashes
from ingestflow.operators.graph import connected_components
from ingestflow.session import land
from ingestflow.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 26, 5
SKETCH, BITS = 1024, 4
_PACKED = BANDS * ROWS * BITS // 64  # 64-bit words of the sketch that the first pass makes
_BLOCK, _CARRIED = 1024, 2048  # rows compared at once; longest shingle set that travels with its sketch

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_TIMES, _PLUS = _SEEDS[:BANDS * ROWS] | np.uint64(1), _SEEDS[BANDS * ROWS:]


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every text's distinct shingles, ordered by row and hash.

    A text with fewer than five words is one shingle, its whole word sequence; one without words has none.
    """
    words, bounds = word_hashes(texts, lower=True)
    counts = np.diff(bounds)
    at = inside(bounds, SHINGLE)
    rows, hashes = [np.searchsorted(bounds, at, side="right") - 1], [window_hashes(words, SHINGLE)[at]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            rows.append(short)
            hashes.append(window_hashes(words, size)[bounds[short]] ^ np.uint64(size))
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.append(True, (row[1:] != row[:-1]) | (value[1:] != value[:-1]))[:len(row)]
    return row[new], value[new]


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n = batch.num_rows
        row, value = shingle_sets(batch.column("text"))
        sizes = np.bincount(row, minlength=n)
        some = np.flatnonzero(sizes)
        content = np.zeros((2, n), dtype=np.uint64)
        minima = np.zeros((BANDS * ROWS, n), dtype=np.uint64)
        if len(some):
            first = (np.cumsum(sizes) - sizes)[some]
            for k, salt in enumerate(_SEEDS[:2]):
                content[k, some] = np.add.reduceat(mix(value ^ salt), first)
            hashed = np.empty_like(value)
            for k in range(BANDS * ROWS):
                np.multiply(value, _TIMES[k], out=hashed)
                np.add(hashed, _PLUS[k], out=hashed)
                minima[k, some] = np.minimum.reduceat(hashed, first)
        keys = np.empty((n, BANDS), dtype=np.uint64)
        for band in range(BANDS):
            key = np.full(n, band + 1, dtype=np.uint64)
            for k in range(band * ROWS, (band + 1) * ROWS):
                key = mix(key ^ minima[k])
            keys[:, band] = key
        edges = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS)
        packed = np.zeros((n, _PACKED), dtype=np.uint64)
        for k in range(_PACKED * 64 // BITS):
            word, place = divmod(k * BITS, 64)
            packed[:, word] |= (minima[k] & np.uint64(2 ** BITS - 1)) << np.uint64(place)
        listed = pa.ListArray.from_arrays(edges, pa.array(keys.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(content[0].view(np.int64)),
             pa.array(content[1].view(np.int64)), listed, pa.array([x.tobytes() for x in packed], pa.binary())],
            names=["doc_id", "n_shingles", "content_a", "content_b", "bands", "packed"])


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The low bits of ``SKETCH`` minima of each text's shingles, packed into 64-bit words, and the shingles
    themselves, in order, unless there are more than ``_CARRIED``."""
    each = 64 // BITS
    times = mix(np.arange(1, SKETCH + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
    for batch in slices(batches, limit=1 << 20):
        row, value = shingle_sets(batch.column("text"))
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        packed = np.zeros((len(first), SKETCH // each), dtype=np.uint64)
        for k in range(SKETCH):
            low = np.minimum.reduceat(mix(value * times[k]) if k % each == 0 else value * times[k], first)
            packed[:, k // each] |= (low & np.uint64(2 ** BITS - 1)) << np.uint64(BITS * (k % each))
        sets = [x.tobytes() if len(x) <= _CARRIED else b"" for x in np.split(value, first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row[first])), pa.array([x.tobytes() for x in packed], pa.binary()),
             pa.array(sets, pa.binary())], names=["doc_id", "sketch", "shingles"])


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of packed sketches ``b`` allow a similarity of ``percent`` to ``a``, one sketch or as many.

    Six standard deviations are granted. Different minima agree in their low bits by chance once in ``2 ** BITS``; the bound includes that.
    """
    z = a ^ b
    z |= z >> np.uint64(2)
    z |= z >> np.uint64(1)
    different = np.bitwise_count(z & np.uint64(int("1" * (64 // BITS), 16))).sum(axis=1, dtype=np.int64)
    size = b.shape[1] * 64 // BITS
    agree = percent / 100 * (1 - 2.0 ** -BITS) + 2.0 ** -BITS
    return size - different >= size * agree - 6 * (size * agree * (1 - agree)) ** 0.5


def _estimate(percent: int):
    """:func:`may_be_similar` for two columns of first-pass sketches."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(-1, _PACKED) for x in (a, b))
        return pa.array(may_be_similar(left, right, percent))

    return run


def _new_links(percent: int):
    """Task over rows ordered by ``key``: links between a key's rows that join components still apart.

    ``inner`` keys hold one block of a bucket, the others two, of which only pairs across count. A row is compared
    with all rows after it, by sketch and then by full set; each link joins two components, so a key gives fewer
    links than it has rows. Pairs with a set too long to carry along are returned as not ``sure``.
    """

    def links_of(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, doc, component, size, block = (
            rows.column(c).to_numpy() for c in ("key", "doc_id", "component", "n_shingles", "block"))
        component, inner = component.copy(), rows.column("inner").to_numpy()
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(key), -1)
        sets = rows.column("shingles")
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        found: list[tuple[int, int, bool]] = []
        for start, end in zip(starts, np.append(starts[1:], len(key))):
            known = [np.frombuffer(x, np.uint64) for x in sets.slice(start, end - start).to_pylist()]
            for i in range(start, end - 1):
                j = np.arange(i + 1, end)
                j = j[(component[j] != component[i]) & (inner[i] | (block[j] != block[i]))
                      & (100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j]))]
                for words in (8, sketch.shape[1]):
                    j = j[may_be_similar(sketch[i, :words], sketch[j, :words], percent)]
                carried = (size[j] <= _CARRIED) & (size[i] <= _CARRIED)
                found.extend((i, other, False) for other in j[~carried])
                j = j[carried]
                if len(j) == 0:
                    continue
                own, others = known[i - start], np.concatenate([known[k - start] for k in j])
                hit = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
                both = np.add.reduceat(hit, np.cumsum(size[j]) - size[j], dtype=np.int64)
                j = j[100 * both >= percent * (size[i] + size[j] - both)]
                joined, first = np.unique(component[j], return_index=True)
                found.extend((i, other, True) for other in j[first])
                here = component[start:end]
                here[np.isin(here, joined)] = component[i]
        if found:
            i, j, sure = (np.array(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(doc[i]), pa.array(doc[j]), pa.array(sure)], names=["a", "b", "sure"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the last key, which may go on in the next batch
        for batch in batches:
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if cut or (held and len(key) and held[-1].column("key")[0].as_py() != key[0]):
                ready = pa.Table.from_batches([*held, batch.slice(0, cut)])
                if len(ready):
                    yield from links_of(ready.combine_chunks())
                held = []
            held.append(batch.slice(cut))
        if held and sum(map(len, held)):
            yield from links_of(pa.Table.from_batches(held).combine_chunks())

    return run


def _share(percent: int):
    """Task keeping the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="text_a"):
            n = batch.num_rows
            left, right = shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))
            row, value = (np.concatenate(x) for x in zip(left, right))
            order = np.lexsort((value, row))
            row, value = row[order], value[order]
            both = np.bincount(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])], minlength=n)
            union = np.bincount(row, minlength=n) - both
            yield batch.select(["a", "b"]).filter(pa.array((100 * both >= percent * union) & (union > 0)))

    return run


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of document ids whose texts have similar enough shingle sets.

    Texts are always joined by a shuffle, never by sending the pairs to all tasks: their number has no bound.
    """
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).hint("merge")
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).hint("merge")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _share(percent), "a long, b long")


def _apart(entries: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that span several groups, with their group and the bucket's size.

    Two near copies share many buckets, often with nobody else: buckets with equal members are one.
    """
    group = connected_components(links, "a", "b").select(F.col("node").alias("doc_id"), "component")
    placed = entries.join(group, "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    spans = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                       F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    spans = spans.filter("least < most").groupBy("n", "members").agg(F.min("band").alias("band"))
    return placed.join(spans.select("band", "n"), "band")


def _in_blocks(apart: DataFrame) -> DataFrame:
    """Bucket members, once for each pair of blocks of the bucket that they are compared in."""
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("doc_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    return apart.select("*", own.alias("block")).select("*", other.alias("with")).select(
        F.xxhash64("band", F.least("block", "with"), F.greatest("block", "with")).alias("key"), "doc_id", "component",
        "block", (F.col("block") == F.col("with")).alias("inner"))


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs`` (``doc_id`` long, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included, and
    ``kept`` marks that document. Null or wordless texts have no shingles and are linked with nothing.
    Rows that repeat a ``doc_id`` with the same text give the same result each. A row without a ``doc_id`` is in
    the group of documents with an equal set, if there are any, and else in none; its ``kept`` is null.
    """
    texts = docs.select("doc_id", "text")
    signed = land(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, content_a long, content_b long, bands array<long>, packed binary"),
        "near-duplicates")
    content = ["content_a", "content_b", "n_shingles"]
    copies = land(signed.filter("n_shingles > 0").groupBy(*content).agg(
        F.min("doc_id").alias("class"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "near-duplicates")
    members = signed.join(copies, content, "left").withColumn("class", F.coalesce("class", "doc_id"))
    classes = members.filter("class = doc_id and n_shingles > 0").dropDuplicates(["doc_id"])

    entries = classes.select("doc_id", F.explode("bands").alias("band"))
    filled = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    entries = land(entries.join(filled, "band"), "near-duplicates")
    weight = entries.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    entries = land(entries.drop("n").join(weight, "doc_id"), "near-duplicates")
    central = entries.groupBy("band").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("head"))
    shared = texts.join(entries.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    shared = land(shared, "near-duplicates")

    heads = entries.join(central, "band").filter("head != doc_id").groupBy("doc_id", "head").count().groupBy("doc_id").agg(
        F.max_by("head", F.struct("count", -F.col("head"))).alias("b"))
    left = classes.select(F.col("doc_id").alias("a"), F.col("packed").alias("packed_a"))
    right = classes.select(F.col("doc_id").alias("b"), F.col("packed").alias("packed_b"))
    near = F.arrow_udf(_estimate(percent), "boolean")("packed_a", "packed_b")
    heads = heads.withColumnRenamed("doc_id", "a").join(left, "a").join(right, "b").filter(near).select("a", "b")
    links = land(confirmed(heads, shared, percent), "near-duplicates")
    apart = land(_apart(entries, links), "near-duplicates")
    sketched = shared.join(apart.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        _sketches, "doc_id long, sketch binary, shingles binary")
    known = land(classes.select("doc_id", "n_shingles").join(sketched, "doc_id"), "near-duplicates")
    found = land(_in_blocks(apart).join(known, "doc_id").repartition("key").sortWithinPartitions("key").mapInArrow(
        _new_links(percent), "a long, b long, sure boolean").distinct(), "near-duplicates")
    long = land(confirmed(found.filter("not sure").select("a", "b"), shared, percent), "near-duplicates")
    links = links.unionByName(found.filter("sure").select("a", "b")).unionByName(long)
    group = connected_components(links, "a", "b").withColumnRenamed("node", "class")

    return members.join(group, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and ``text``, one is kept. Other rows without a ``doc_id`` all stay.
    """
    kept = near_duplicate_groups(docs, percent).filter("kept").select("doc_id").distinct()
    return only_ids(docs, kept).dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table, at 85 % similarity."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
