"""Token-id files compressed with a static range asymmetric numeral system (rANS).

A file holds segments: some millions of consecutive ids of whole documents, in ascending order of ``doc_id``.
Each segment stores one frequency table and independent blocks coded with it. A block interleaves 2,048 rANS
states, so each decoding step is one vector operation over all of them; it carries the states from which
decoding starts (its checkpoint) and a CRC-32 of its ids. Any block can be decoded alone.

Segments are the rows of Parquet files, so Spark splits, commits, retries and finds them on any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.llm.tokens import encoder, tokenizer_config
from ingestflow.llm.words import slices
from ingestflow.session import new_job_dir
from ingestflow.sources.tables import read_table

LANES, BLOCK = 2048, 1 << 19
_SEGMENT_BYTES = 8 << 20
#: States stay below 2 ** 52, so dividing them as doubles is exact, and give out 32 bits at a time.
_LOW_BITS, _WORD_BITS = 20, 32

SEGMENTS = ("part long, ids_before long, n_ids long, doc_ids array<long>, doc_sizes array<long>, bits int, "
            "symbols binary, frequencies binary, "
            "blocks array<struct<n: int, crc32: long, checkpoint: binary, words: binary>>")


def frequencies(counts: np.ndarray) -> tuple[int, np.ndarray]:
    """``(bits, table)``: shares of ``2 ** bits`` in proportion to positive ``counts``, each at least 1."""
    bits = max(16, int(len(counts)).bit_length() + 1)
    spare = (1 << bits) - len(counts)
    table = counts * spare // counts.sum() + 1
    table[np.argmax(counts)] += (1 << bits) - table.sum()
    return bits, table.astype(np.uint32)


def encode_block(symbols: np.ndarray, table: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(checkpoint, words)`` of a block; ``symbols`` index the frequency ``table`` of ``bits`` <= 20 bits."""
    share = table.astype(np.int64)
    start = np.cumsum(share) - share
    states, out = np.full(LANES, 1 << _LOW_BITS, dtype=np.int64), []
    for at in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
        now = symbols[at:at + LANES]
        x, own = states[:len(now)], share[now]
        full = np.flatnonzero(x >= own << (_LOW_BITS + _WORD_BITS - bits))
        out.append(x[full].astype(np.uint32))
        x[full] >>= _WORD_BITS
        times = (x / own).astype(np.int64)
        states[:len(now)] = (times << bits) + (x - times * own) + start[now]
    return states, np.concatenate(out[::-1])


def decode_block(n: int, checkpoint: np.ndarray, words: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """The symbols of a block, from its checkpoint on."""
    share = table.astype(np.int64)
    start = np.cumsum(share) - share
    symbol_at = np.repeat(np.arange(len(table)), table)
    share_at, ahead_at = share[symbol_at], np.arange(1 << bits) - start[symbol_at]
    states, slots, read = checkpoint.copy(), np.empty(n, dtype=np.int64), 0
    for at in range(0, n, LANES):
        x = states[:min(LANES, n - at)]
        slot = x & ((1 << bits) - 1)
        x = share_at[slot] * (x >> bits) + ahead_at[slot]
        low = np.flatnonzero(x < 1 << _LOW_BITS)
        x[low] = (x[low] << _WORD_BITS) | words[read:read + len(low)]
        read += len(low)
        states[:len(x)] = x
        slots[at:at + LANES] = slot
    return symbol_at[slots]


def _encode(config: str, end_id: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = None, 0
        for batch in slices(batches, limit=_SEGMENT_BYTES):
            ids, bounds = encoder(config).encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            sizes = np.diff(bounds) + 1
            if part is None:  # partitions are told apart and ordered by their first id; rows without one come last
                part = batch.column("doc_id")[0].as_py()
                part = np.iinfo(np.int64).max if part is None else part
            counts = np.bincount(ids)
            symbols = np.flatnonzero(counts)
            bits, table = frequencies(counts[symbols])
            index = np.zeros(len(counts), dtype=np.uint32)
            index[symbols] = np.arange(len(symbols))
            blocks = []
            for at in range(0, len(ids), BLOCK):
                own = ids[at:at + BLOCK]
                checkpoint, words = encode_block(index[own], table, bits)
                blocks.append({"n": len(own), "crc32": zlib.crc32(own.astype("<u4")),
                               "checkpoint": checkpoint.tobytes(), "words": words.tobytes()})
            yield pa.RecordBatch.from_pylist([{
                "part": part, "ids_before": before, "n_ids": len(ids), "doc_ids": batch.column("doc_id").to_pylist(),
                "doc_sizes": sizes.tolist(), "bits": bits, "symbols": symbols.astype("<u4").tobytes(),
                "frequencies": table.astype("<u4").tobytes(), "blocks": blocks}], schema=_SCHEMA)
            before += len(ids)

    return run


_SCHEMA = pa.schema([
    ("part", pa.int64()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_sizes", pa.list_(pa.int64())), ("bits", pa.int32()), ("symbols", pa.binary()), ("frequencies", pa.binary()),
    ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("checkpoint", pa.binary()),
                                   ("words", pa.binary())])))])


def segment_ids(segment: dict) -> np.ndarray:
    """All ids of a segment; raises ValueError when a block does not match its checksum."""
    symbols = np.frombuffer(segment["symbols"], "<u4")
    table = np.frombuffer(segment["frequencies"], "<u4")
    out = []
    for block in segment["blocks"]:
        ids = symbols[decode_block(block["n"], np.frombuffer(block["checkpoint"], np.int64),
                                   np.frombuffer(block["words"], np.uint32), table, segment["bits"])]
        if zlib.crc32(ids.astype("<u4")) != block["crc32"]:
            raise ValueError(f"token block of documents from {segment['doc_ids'][0]} on is damaged")
        out.append(ids)
    return np.concatenate(out)


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            segment = batch.slice(i, 1).to_pylist()[0]
            ids, sizes = segment_ids(segment).astype("<u4"), np.array(segment["doc_sizes"])
            edges = np.append(0, np.cumsum(sizes))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment["doc_ids"], pa.int64()), pa.array(np.full(n, segment["part"])),
                 pa.array(edges[:-1] + segment["ids_before"]), pa.array(sizes),
                 pa.Array.from_buffers(pa.large_binary(), n, [
                     None, pa.py_buffer(edges * 4), pa.py_buffer(ids)]).cast(pa.binary())],
                names=["doc_id", "part", "place", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the content of a tokenizers JSON file. A null or empty text is its end id alone; rows that
    repeat a ``doc_id`` follow each other, and those without one come last. Ids must be below 2 ** 32.
    """
    place = F.col("doc_id").asc_nulls_last()
    ordered = docs.select("doc_id", "text").repartitionByRange(place).sortWithinPartitions(place, "text")
    ordered.mapInArrow(_encode(tokenizer, end_id), SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from token files: ``start`` counts the ids of all documents before.

    ``ids`` are little-endian unsigned 32-bit integers. Blocks are decoded in parallel and checked.
    """
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row of 16 bytes per written partition: small enough to sum up in one task and to send to all.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    docs = stored.mapInArrow(_decode, "doc_id long, part long, place long, n_tokens long, ids binary")
    return docs.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def stored_token_report(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and report each document as read back from them: where its
    ids start, how many they are, and their CRC-32."""
    path = new_job_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path,
                      tokenizer_config("word_bpe_49k.json", tokenizer_folder))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
