"""Text operators against plain-Python versions of their rules, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ingestflow.llm import mixing, near_duplicates, packing, quality, rules, substrings, token_files
from ingestflow.llm.tokens import tokenizer_config

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["The", "the", "été", "日本", "don't", "#x|"]
    base = [" ".join(pick.choices(words, k=pick.choice([3, 12, 60, 200]))) for _ in range(40)]
    near = [t.rsplit(" ", 1)[0] + f" other{i}" for i, t in enumerate(base[:15])]
    quoting = [f"start {t}\nin between\n\n{u}" for t, u in zip(base[20:30], base[30:])]
    odd = [None, "", "  ", "one", "ONE", "a b c d", "A b c D", "x " * 500, "\xa0  y", "a\r\nb  c\td", "long " * 3 + "w" * 5000,
           "made up: a  <|endoftext|> b<|endoftext|>\n<|startoftext|>c <|ENDOFTEXT|>"]
    return list(enumerate([*base, *near, *quoting, *odd, *base[:5], base[0].upper()]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, [None, "en", "xx"][i % 3], [None, "a", "b", "c"][i % 4], "taken") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bytes_at_once", [16 << 20, 300])
def test_repeated_passages(docs, texts, nothing, monkeypatch, bytes_at_once):
    monkeypatch.setattr(substrings, "_SLICE_BYTES", bytes_at_once)  # 300: most texts are longer than a slice
    words = {i * 3: WORD.findall(t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(docs).collect()}
    assert set(got) == set(words)
    for i, own in words.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(k, k + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert WORD.findall(got[i].text or "") == [w for j, w in enumerate(own) if j not in gone]
    assert got[3 * 55].text != texts[55][1] and got[0].text == texts[0][1]
    assert substrings.drop_repeated_passages(nothing).count() == 0


def similar_groups(texts):
    """Shingle sets by id, and each id's smallest reachable id, by comparing all pairs."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, t in texts:
        own = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return sets, group


def test_near_duplicate_groups(docs, texts, nothing):
    sets, group = similar_groups((i * 3, t) for i, t in texts)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_copies_that_drift_apart_are_grouped_by_every_link(spark):
    # Copies with changes at random places: many pairs lie just above or below the limit. Two lengths, one of
    # which is too long for its shingles to travel with the sketch.
    pick, texts = random.Random(8), []
    for length, copies in ((150, 90), (2600, 12)):
        base = [f"w{pick.randrange(5000)}" for _ in range(length)]
        for _ in range(copies):
            own = list(base)
            for _ in range(pick.randrange(length // 25)):
                own[pick.randrange(length)] = f"new{pick.randrange(10 ** 6)}"
            texts.append((len(texts), " ".join(own)))
    _, group = similar_groups(texts)
    assert 5 < len(set(group.values())) < 60
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_a_family_around_one_text_joins_over_it(spark):
    # Each copy has its own change: alike enough to the middle text, not to each other.
    middle = [f"m{i}" for i in range(300)]
    family = [" ".join(middle)] + [" ".join(w if k // 3 != 7 * i % 97 or k % 3 else f"c{i}" for k, w in enumerate(
        middle)) + " " + " ".join(f"t{i}x{j}" for j in range(25)) for i in range(60)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(enumerate(family), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_a_window_that_recurs_in_one_document_is_compared_once(spark):
    texts = [(1, "a b c d e f g h i j k l m " * 3000), (2, "x a b c d e f g h i j k l m " * 2)]
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(2, "doc_id")
    rows = frame.mapInArrow(substrings._window_rows(13, None), "key long, doc_id long, place int, again array<int>, settled boolean")
    assert rows.filter("doc_id = 1").count() == 13
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substrings.drop_repeated_passages(frame).collect()}
    assert got == {1: (39000, 0, texts[0][1]), 2: (28, 26, "x x ")}


def test_rows_without_an_id_and_columns_of_any_name(spark):
    long = " ".join(f"w{i}" for i in range(40))
    names = ["places", "owner", "parts", "taken_id", "share", "copy", "_places", "_rest"]
    rows = [(i, t, "a", *range(8)) for i, t in [(None, long), (None, "no id"), (None, "no id"), (1, long), (2, long), (3, None)]]
    frame = spark.createDataFrame(rows, f"doc_id long, text string, source string, {' int, '.join(names)} int")

    def left(result):
        assert set(result.columns) >= set(frame.columns)
        assert all([r[c] for c in names] == list(range(8)) for r in result.collect())
        return Counter((r.doc_id, r.text) for r in result.collect())

    every = Counter((r[0], r[1]) for r in rows)
    cut = left(substrings.drop_repeated_passages(frame))
    assert cut == every - Counter([(2, long)]) + Counter([(2, "")])
    assert left(near_duplicates.drop_near_duplicates(frame)) == Counter({k: 1 for k in every if k != (2, long)})
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert left(quality.drop_low_quality(frame, labels)) == every
    assert left(quality.drop_low_quality(frame, labels, keep_from=0.9)) == Counter({k: n for k, n in every.items() if k[0] is None})
    assert {i for i, _ in left(mixing.mixed_documents(frame, F.lit(1)))} == {1, 2}


def test_packing_covers_every_id_once(docs, texts, nothing):
    config = tokenizer_config("byte_bpe_50k.json")
    plain = Tokenizer.from_str(config)
    sequences, found = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, config, window=64).collect():
        found[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(piece for _, piece in sorted(found[i * 3])) == ids
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(nothing, config).count() == 0


def test_token_files_round_trip(spark, docs, texts, nothing, tmp_path):
    config = tokenizer_config("word_bpe_49k.json")
    plain = Tokenizer.from_str(config)
    token_files.write_token_files(docs, str(tmp_path / "ids"), config)
    before = 0
    for (i, t), r in zip(texts, token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (i * 3, before, len(ids), ids.tobytes())
        before += len(ids)
    nameless = docs.select("doc_id", "text").unionByName(docs.limit(2).selectExpr("cast(null as long) as doc_id", "'no id' as text"))
    token_files.write_token_files(nameless, str(tmp_path / "nameless"), config)
    back = token_files.read_token_files(spark, str(tmp_path / "nameless")).collect()
    assert len(back) == len(texts) + 2 and max(r.start for r in back if r.doc_id is not None) < min(r.start for r in back if r.doc_id is None)
    token_files.write_token_files(nothing, str(tmp_path / "none"), config)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_range_coder_and_checksum():
    symbols = np.random.default_rng(1).zipf(1.4, 70_001) % 900
    kinds, index, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    bits, table = token_files.frequencies(counts)
    assert table.sum() == 1 << bits and table.min() >= 1
    checkpoint, words = token_files.encode_block(index, table, bits)
    assert (token_files.decode_block(len(index), checkpoint, words, table, bits) == index).all()
    block = {"n": len(index), "checkpoint": checkpoint.tobytes(), "words": words.tobytes(), "crc32": zlib.crc32(b"?")}
    with pytest.raises(ValueError, match="damaged"):
        token_files.segment_ids({"symbols": kinds.astype("<u4").tobytes(), "frequencies": table.tobytes(), "bits": bits,
                                 "blocks": [block], "doc_ids": [1]})


def test_rule_counts(docs, texts, nothing):
    got = {r.doc_id: r for r in rules.judge_documents(docs).collect()}
    for i, t in texts:
        own = WORD.findall(t or "")
        windows = Counter(tuple(own[k:k + 5]) for k in range(len(own) - 4))
        again = {j for k in range(len(own) - 4) if windows[tuple(own[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = got[i * 3]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(own) < 10 or 100 * len(again) > 20 * len(own)) and not (r.base_failed and r.kept)
    assert rules.judge_documents(nothing).count() == 0


@pytest.mark.parametrize("lang", ["en", "a language of no list", None])
def test_texts_without_common_words_are_rejected(spark, lang):
    pick, common = random.Random(3), ["the", "of", "and", "to", "in", "a", "is", "that"]
    usual = [" ".join(pick.choice(common) if pick.random() < 0.15 else f"w{pick.randrange(9000)}" for _ in range(300))
             for _ in range(40)]
    strange = [" ".join(f"w{pick.randrange(9000)}" for _ in range(n)) for n in (49, 50, 300)]
    frame = spark.createDataFrame([(i, t, lang) for i, t in enumerate(usual + strange)], "doc_id long, text string, lang string")
    learned = rules.common_words(frame)
    (row,) = learned.collect()
    assert row.lang == lang and set(row.words[:8]) == set(common) and len(row.words) == 10
    for r in rules.text_counts(frame, learned).collect():
        own = Counter((usual + strange)[r.doc_id].split())
        assert r.common == [*(own[w] for w in row.words), sum(own.values()) - sum(own[w] for w in row.words)]
    got = {r.doc_id: r.kept for r in rules.judge_documents(frame).collect()}
    assert got == {i: i < 41 for i in range(43)}


def test_common_words_are_those_of_most_documents(docs, texts, nothing):
    for number in (1, 10, 1000):
        held = defaultdict(Counter)
        for i, t in texts:
            held[[None, "en", "xx"][i % 3]].update(set(WORD.findall(t or "")))
        want = {k: sorted(c, key=lambda w: (-c[w], w.encode()))[:number] for k, c in held.items()}
        assert {r.lang: r.words for r in rules.common_words(docs, number).collect()} == want
    assert rules.common_words(nothing).count() == 0


def test_mix_meets_its_targets(docs, texts, nothing):
    got = mixing.mix_sources(docs, mixing.rising_weights(), block=4).collect()
    assert len(got) == len(texts)
    taken, target = Counter(), {}
    for r in got:
        assert r.taken <= 3 * r.size == 3 * len(WORD.findall(texts[r.doc_id // 3][1] or ""))
        taken[r.doc_id // 3 % 4] += r.taken
        target[r.doc_id // 3 % 4] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken[s] - target[s]) <= 8 for s in target)
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5), mixing.rising_weights(), block=4).collect())
    assert mixing.mix_sources(nothing, mixing.rising_weights()).count() == 0


def test_a_long_document_of_a_light_source_is_taken_in_part(spark):
    rows = [(0, "\n ".join(f"w{i}" for i in range(6000)), "a")] + [(i, f"x{i} " * 100, "b") for i in range(1, 61)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weight = F.when(F.col("place") == 1, 1).otherwise(9)
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(frame, weight).collect()}
    words, got = Counter(), mixing.mixed_documents(frame, weight).collect()
    for r in got:
        words[r.doc_id] += len(r.text.split())
        assert rows[r.doc_id][1].startswith(r.text)
    assert words == {i: n for i, n in taken.items() if n} and abs(words[0] - 1200) <= 16


def test_quality_on_held_out_documents(spark, nothing):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality.document_quality(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.95
    assert quality.quality_scores(nothing, labels).count() == 0


def test_scores_without_labels_are_even(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {0.5}


def test_kept_text_digest_is_of_words_joined_by_spaces(spark, tmp_path):
    spark.createDataFrame([(1, " a\n b\t"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.kept_sha256 for r in substrings.passage_removal_report(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
