"""N-gram joins, centroid clusters and tokenizer alignment against brute-force versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ingestflow.llm import alignment, centroids, ngram_join
from ingestflow.llm.tokens import tokenizer_config

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, region long, n long, component string"


def runs_of_words(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def components(sets, percent):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in sets}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["The", "the", "été", "x|"]
    base = [pick.choices(words, k=n) for n in (8, 12, 30, 60, 120, 400, 400, 1500)]
    out = [" ".join(b) for b in base]
    for b in base:  # near copies: some words changed, cut off or added
        for n in range(12):
            copy = list(b)
            for _ in range(pick.randrange(0, 1 + len(b) // 25)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(9)}"
            out.append(" ".join(copy[pick.randrange(3):] + ["end"] * pick.randrange(3)))
    line = " ".join(pick.choices(words, k=25))
    out += [" ".join(pick.choices(words, k=60)) + " " + line for _ in range(40)]
    return out + [None, "", " \n", "one", "ONE", "one two", "One  two", "a b c", "a b c a b c", "a " * 300, out[3], out[3].upper()]


@pytest.mark.parametrize("few, block", [(32, 1 << 19), (2, 500)])
def test_ngram_join_equals_all_pairs(spark, texts, monkeypatch, few, block):
    monkeypatch.setattr(ngram_join, "FEW", few)
    monkeypatch.setattr(ngram_join, "_BLOCK", block)
    docs = spark.createDataFrame([(3 * i, t, 1, 2, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    sets = {3 * i: runs_of_words(t, 3) for i, t in enumerate(texts)}
    want = components(sets, 90)
    assert len({c for i, c in want.items() if c != i}) > 5
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_ngram_join_of_odd_tables(spark):
    odd = spark.createDataFrame([(None, "a b c d"), (None, None), (7, "a b c d"), (7, "a b c d"), (7, "other"), (9, "A b C d")],
                                "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.similar_documents(odd).collect()), key=str)
    assert got == sorted([(None, 2, 7), (None, 0, None), (7, 2, 7), (7, 2, 7), (7, 1, 7), (9, 2, 7)], key=str)
    assert ngram_join.similar_documents(odd.limit(0)).count() == 0


def clustered(good, k, rounds):
    """Rows of the clustering, by comparing every vector with every centroid."""
    order = sorted(good, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    middle = [list(good[i]) for i in order]

    def nearest(v):
        return min((sum((int(a) - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))

    for _ in range(rounds):
        own = defaultdict(list)
        for v in good.values():
            own[nearest(v)[1]].append(v)
        for n, some in own.items():
            middle[n] = [sum(int(v[d]) for v in some) // len(some) for d in range(len(some[0]))]
    at = {i: nearest(v) for i, v in good.items()}
    inertia = Counter()
    for distance, n in at.values():
        inertia[n] += distance
    return {(i, n, d, inertia[n], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[n])).encode()).hexdigest())
            for i, (d, n) in at.items()}


def test_clusters_equal_all_distances(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=8) / 6], 0) for i in range(600)]
    rows += [(i, rows[5][1], 0) for i in range(600, 630)]
    odd = [(700, None, 0), (701, [1.0] * 7 + [math.nan], 0), (702, [None] + [1.0] * 7, 0), (703, [1.0], 0), (704, [], 0),
           (705, [1.0] * 7 + [-math.inf], 0), (706, [1e30] * 8, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int").repartition(3)
    good = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v, _ in rows}
    for k in (20, 1000):
        got = {tuple(r) for r in centroids.cluster_vectors(frame, k=k, rounds=3, dim=8).collect()}
        assert got == clustered(good, k, 3)
    assert centroids.cluster_vectors(frame.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, [0.5] * 8), (1, [0.25] * 8)], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.cluster, r.distance) for r in centroids.cluster_vectors(nameless, rounds=0, dim=8).collect()} == {
        (None, 0, 8 * 64 ** 2), (1, 0, 0)}


def test_pivots_leave_out_most_distances():
    rng = np.random.default_rng(6)
    centres = rng.integers(-300, 300, size=(40, 64))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-20, 20, size=(2000, 64))
    pivots, middle = vectors[::50], centres
    away = np.sqrt(((vectors[:, None] - pivots) ** 2).sum(axis=2)).astype(np.float32)
    cluster, distance, computed = centroids.nearest_centroids(vectors, away, middle, pivots)
    exact = ((vectors[:, None] - middle) ** 2).sum(axis=2)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert computed < exact.size / 10


def test_alignment_equals_a_token_by_token_version(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "_SLICE_BYTES", 20_000)
    texts = texts[::3] + ["", None, " ", "two  spaces\n\nand\r\n\tlines ", "日本語 été — naïve 👩‍👩‍👧", "made up: <|endoftext|><s> </s>x",
                          "holds ▁ itself", "\x00\x01", "ﬁn", "é", "a" * 3000]
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    config, folder = tokenizer_config("byte_bpe_50k.json"), os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_str(config)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, spelled = alignment.byte_letters(), {i: t for t, i in first.get_vocab().items()}

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def ends(ids, spell):
        out, at = [], 0
        for i in ids:
            at += len(spell(i))
            out.append(at)
        return out

    linked, about = {}, {}
    for n, text in enumerate(texts):
        linked[n], about[n] = [], (0, 0, 0, "")
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spell = lambda i: bytes(letters[c] for c in spelled[i])
        if not text or b"".join(map(spell, a)) != (" " + text).encode() or b"".join(map(piece, b)) != (" " + text).encode():
            continue
        ends_a, ends_b = ends(a, spell), ends(b, piece)
        common = sorted(set(ends_a) & set(ends_b))
        linked[n] = [(a[ends_a.index(e)], b[ends_b.index(e)]) for e in common]
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, es) if low < e <= high) for ids, es in ((a, ends_a), (b, ends_b)))
                  for low, high in zip([0, *common], common)]
        about[n] = len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()
    count = Counter(pair for pairs in linked.values() for pair in pairs)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = {(n, *about[n][:3], len(pairs), sum(count[p] == most[p[1]] for p in pairs), sum(count[p] for p in pairs), about[n][3])
            for n, pairs in linked.items()}
    model = second.serialized_model_proto()
    got = {tuple(r) for r in alignment.align_tokenizers(docs, config, model).collect()}
    assert got == want
    assert sum(1 for n, a in about.items() if a[0] == 0) >= 3
    nothing = docs.limit(0)
    assert alignment.align_tokenizers(nothing, config, model).count() == 0
