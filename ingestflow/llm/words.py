"""Word and word-window hashes of whole Arrow text columns, computed on the raw UTF-8 bytes.

A word is a maximal run of characters other than the six ASCII white-space characters (space, tab, line
feed, vertical tab, form feed, carriage return). All texts of a batch are hashed together with a few NumPy
passes, without a Python loop over words, so the cost is a few nanoseconds per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_CHUNK = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF93)
_WINDOW_STEP = np.uint64(0xF1357AEA2E62A9C5)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EVERY_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
_WORD_BYTES = {False: np.where(_SPACE, np.uint64(0), _EVERY_BYTE)}
_WORD_BYTES[True] = _WORD_BYTES[False].copy()
_WORD_BYTES[True][65:91] = _WORD_BYTES[True][97:123]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column back to back, and where each text starts (one more entry than rows)."""
    column = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where words begin; a text's first character never continues the text before it."""
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = ~space[firsts]
    return np.flatnonzero(begins)


def spaced_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where words begin when each owns the white space before it; texts start afresh."""
    space = _SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


def segment_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of the byte segments that begin at ``starts``, each reaching to the next.

    ``values`` gives each byte's weight; bytes of weight 0 at a segment's end do not count. Long columns are
    hashed in chunks cut between segments.
    """
    values = _EVERY_BYTE if values is None else values
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _CHUNK)))
        begin, end = int(starts[i]), int(starts[j]) if j < len(starts) else len(data)
        own = starts[i:j] - begin
        lengths = np.diff(own, append=end - begin)
        place = np.arange(end - begin) - np.repeat(own, lengths)
        powers = np.full(int(lengths.max()), _STEP, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        out[i:j] = np.add.reduceat(values[data[begin:end]] * powers[place], own)
        i = j
    return mix(out)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: 64-bit hashes of all words in order; text ``i`` owns ``hashes[bounds[i]:bounds[i+1]]``.

    With ``lower``, the letters A-Z count as a-z.
    """
    data, offsets = byte_view(texts)
    starts = word_starts(data, offsets)
    return segment_hashes(data, starts, _WORD_BYTES[lower]), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Hash of ``size`` consecutive words at each position that has so many after it, texts ignored."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n] + np.uint64(salt)
    for k in range(1, size):
        total = total * _WINDOW_STEP + words[k:k + n]
    return mix(total)


def inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words lies within one text, ascending."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    first = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(bounds[:-1] - first, counts)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every text's distinct runs of ``size`` words (A-Z lower-cased), by row and hash.

    A text with fewer words is one run, its whole word sequence; one without words has none.
    """
    words, bounds = word_hashes(texts, lower=True)
    at = inside(bounds, size)
    rows, hashes = [np.searchsorted(bounds, at, side="right") - 1], [window_hashes(words, size)[at]]
    for fewer in range(1, size):
        short = np.flatnonzero(np.diff(bounds) == fewer)
        rows.append(short)
        hashes.append(window_hashes(words, fewer, salt=fewer)[bounds[short]] if len(short) else hashes[0][:0])
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text (one longer text stands alone)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = byte_view(batch.column(batch.schema.get_field_index(text)))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j
