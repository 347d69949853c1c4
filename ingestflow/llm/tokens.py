"""Token ids of whole texts, by the tokenizers library, at a fraction of its cost per text.

A byte-pair vocabulary splits a text into pieces (words, numbers, punctuation) before it merges characters,
and no piece reaches over the start of a run of white space. So the ids of a text are the ids of its spaced
words (a word with the white space before it) one after another. Each Python worker remembers the ids of the
spaced words it has met, looks whole batches up at once by hash, and lets the library merge new pieces only.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from ingestflow.llm.words import byte_view, segment_hashes, spaced_word_starts

_REMEMBERED = 3_000_000
#: The split pattern that byte-level tokenizers apply when their file names none.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Latin letters in composed form, which lower-case one by one, punctuation and plain white space.
_PLAIN = regex.compile(r"[\t\n\r\x20-\x7e\xa1-\u012f\u0132-\u017f\u2010-\u2027\u20a0-\u20bf]*+")
#: White space other than the six ASCII characters, and separators that libraries disagree about.
_OTHER_SPACE = "[\x1c-\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


class WordEncoder:
    """Encodes texts with the tokenizer described by ``config`` (the content of its JSON file).

    The strings of the file's added tokens become those tokens' ids wherever a text holds them, as in the
    library; such texts are encoded whole. No tokens are added around a text.
    """

    def __init__(self, config: str):
        self.tokenizer = Tokenizer.from_str(config)
        rules = json.loads(config)
        # Whatever the case, since some tokens are looked for after lower-casing: encoding a text whole is always right.
        added = [f"(?i:{regex.escape(t['content'], special_only=True)})" for t in rules.get("added_tokens") or []]
        self.whole = "|".join([_OTHER_SPACE, *added])
        self.holds_added = regex.compile("|".join(added) or r"(?!)").search
        split = rules["pre_tokenizer"]
        self.lower = "Lowercase" in [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        pattern = _BYTE_LEVEL_SPLIT if split["type"] == "ByteLevel" else split["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern).findall
        # The vocabulary spells each byte as one printable letter.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {byte: letter for code in range(0x800)
                         for byte, letter in zip(chr(code).encode(), spell(chr(code))[0][0])}
        self.spelling |= {byte: spell(chr((byte - 0xE0) << 12 | 0x800))[0][0][0] for byte in range(0xE0, 0xED)}
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _merge(self, words: list[str]) -> list[list[int]]:
        merge, spelling, merged, out = self.tokenizer.model.tokenize, self.spelling, {}, []
        for word in words:
            if not _PLAIN.fullmatch(word) or self.holds_added(word):
                out.append(self.tokenizer.encode(word, add_special_tokens=False).ids)
                continue
            ids: list[int] = []
            for piece in self.pieces(word.lower() if self.lower else word):
                own = merged.get(piece)
                if own is None:
                    own = merged[piece] = [t.id for t in merge(piece.encode().decode("latin-1").translate(spelling))]
                ids += own
            out.append(ids)
        return out

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        lists = self._merge(words)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter((i for own in lists for i in own), np.uint32, int(sizes.sum()))
        first = np.cumsum(sizes) - sizes + len(self.ids)
        order = np.argsort(np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes = np.concatenate([self.hashes, hashes])[order]
        self.first = np.concatenate([self.first, first])[order]
        self.size = np.concatenate([self.size, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: all ids in order; text ``i`` owns ``ids[bounds[i]:bounds[i+1]]``. Null is empty."""
        data, offsets = byte_view(texts)
        starts = spaced_word_starts(data, offsets)
        odd = np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), self.whole).to_numpy(zero_copy_only=False))
        if len(odd):  # such a text is looked up as one long word
            text_of = np.searchsorted(offsets, starts, side="right") - 1
            starts = starts[~np.isin(text_of, odd) | (starts == offsets[text_of])]
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes, where, which = np.unique(segment_hashes(data, starts), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > _REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            ends = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(
                starts[where[new]].tolist(), ends[where[new]].tolist())])
        entry = np.searchsorted(self.hashes, hashes)[which]
        sizes = self.size[entry]
        after = np.cumsum(sizes)
        ids = self.ids[np.arange(after[-1]) + np.repeat(self.first[entry] - after + sizes, sizes)]
        return ids, np.append(0, after)[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(config: str) -> WordEncoder:
    """The worker's encoder for a tokenizer; it outlives tasks, and so do the words it remembers."""
    return WordEncoder(config)


def tokenizer_config(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, from ``folder`` or else the folder that TOKENIZER_DIR names.

    It is read once where the job is planned and sent to the tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
