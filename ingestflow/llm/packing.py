"""Pack documents into training sequences by length combinations, chosen by non-negative least squares.

Every document becomes its token ids and an end id. Runs of a full window are sequences of their own; what is
left is a tail shorter than the window. Tails are counted by length, in steps of a 128th of the window. The
combinations of one to three lengths that fill a window are enumerated, and non-negative least squares finds
how often to repeat each so that together they use up the histogram. Rounded down, these repeats are filled
with whole tails. The few tails left over are laid end to end and cut at window boundaries, and the last,
partly filled window is cut at powers of two, which need no padding.

All this happens within groups of documents of a bounded size, in the task that reads them: nothing is
shuffled, every group is packed alike, and a lost executor repeats its own groups only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.tokens import encoder, tokenizer_config
from ingestflow.llm.words import slices
from ingestflow.sources.tables import read_table

STEPS = 128
_GROUP_BYTES = 8 << 20
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


@lru_cache(maxsize=1)
def combinations() -> np.ndarray:
    """All ways to fill ``STEPS`` with one to three parts, largest first, unused parts 0."""
    return np.array([(a, b, STEPS - a - b) for a in range(STEPS, 0, -1)
                     for b in range(min(a, STEPS - a), -1, -1) if STEPS - a - b <= b])


def repeats(histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each combination so that none needs more tails than ``histogram`` counts.

    Solves ``min |A x - h|`` for ``x >= 0`` by accelerated projected gradients, then rounds down.
    """
    combos = combinations()
    use = np.zeros((STEPS + 1, len(combos)))
    for part in combos.T:
        np.add.at(use, (part, np.arange(len(combos))), 1.0)
    use[0] = 0
    step = 1.0 / np.linalg.norm(use @ use.T, 2)
    x = np.zeros(len(combos))
    y, t = x, 1.0
    for _ in range(rounds):
        new = np.maximum(y - step * (use.T @ (use @ y - histogram)), 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        y, x = new + (before - 1) / t * (new - x), new
    whole = np.floor(x + 1e-6).astype(np.int64)
    left = histogram.astype(np.int64).copy()
    for i in np.flatnonzero(whole):
        parts, times = np.unique(combos[i][combos[i] > 0], return_counts=True)
        whole[i] = min(whole[i], int((left[parts] // times).min()))
        left[parts] -= whole[i] * times
    return whole


def pack_lengths(sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``(document, start, length, sequence, offset)`` of the pieces that ``sizes`` are cut into.

    The pieces of a document cover it once; those of a sequence follow each other from offset 0.
    """
    full, tail = sizes // window, sizes % window
    doc = np.repeat(np.arange(len(sizes)), full)
    within = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    out = [(doc, within * window, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    sequence = len(doc)

    step = -(-tail * STEPS // window)
    order = np.argsort(step, kind="stable")
    histogram = np.bincount(step, minlength=STEPS + 1)
    histogram[0] = 0
    taken = np.cumsum(np.bincount(step, minlength=STEPS + 1)) - np.bincount(step, minlength=STEPS + 1)
    used = step == 0
    counts = repeats(histogram)
    for i in np.flatnonzero(counts):
        n = int(counts[i])
        offset = np.zeros(n, dtype=np.int64)
        for part in combinations()[i]:
            if part:
                doc = order[taken[part]:taken[part] + n]
                taken[part] += n
                used[doc] = True
                out.append((doc, full[doc] * window, tail[doc], sequence + np.arange(n), offset))
                offset = offset + tail[doc]
        sequence += n

    rest = np.flatnonzero(~used)
    if len(rest):
        ends = np.cumsum(tail[rest])
        total = int(ends[-1])
        cuts = list(range(0, total - total % window + 1, window))
        for bit in range(int(window).bit_length(), -1, -1):
            if total % window >> bit & 1:
                cuts.append(cuts[-1] + (1 << bit))
        begins = np.unique(np.concatenate([ends - tail[rest], np.array(cuts)]))[:-1]
        length = np.diff(begins, append=total)
        of, where = np.searchsorted(ends, begins, side="right"), np.searchsorted(cuts, begins, side="right") - 1
        doc = rest[of]
        out.append((doc, full[doc] * window + begins - (ends - tail[rest])[of], length, sequence + where,
                    begins - np.array(cuts)[where]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _pack(config: str, end_id: int, window: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 40
        for batch in slices(batches, limit=_GROUP_BYTES):
            ids, bounds = encoder(config).encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            bounds = bounds + np.arange(len(bounds))
            doc, start, length, sequence, offset = pack_lengths(np.diff(bounds), window)
            order = np.lexsort((start, doc))
            doc, start, length = doc[order], start[order], length[order]
            # In this order the pieces are the ids from first to last.
            edges = pa.array(np.append(0, np.cumsum(length)).astype(np.int32) * 4).buffers()[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                 pa.array(np.diff(bounds)[doc]), pa.array(sequence[order] + sequences), pa.array(offset[order]),
                 pa.Array.from_buffers(pa.binary(), len(doc), [None, edges, pa.py_buffer(ids.astype("<u4"))])],
                names=[c.split()[0] for c in PIECES.split(", ")])
            sequences += int(sequence.max()) + 1

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Pieces of documents packed into sequences of at most ``window`` ids (a power of two).

    ``tokenizer`` is the content of a tokenizers JSON file. One row per piece: the document, where the piece
    starts in it, its length, the document's ids in all, the sequence, the piece's place there and its ids
    (little-endian unsigned 32-bit). A null or empty text is its end id alone. A document given several times
    is packed as often. Sequence ids are unique and the same in every run over the same files; other columns
    are dropped.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, end_id, window), PIECES)


def packed_pieces(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 ids, with a CRC-32 of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"),
                            tokenizer_config("byte_bpe_50k.json", tokenizer_folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
