"""Chat texts, URL verdicts and vector search against plain-Python versions, on rows made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from ingestflow.llm import conversations, nearest, urls


def test_snapshots_collapse_to_the_longest(spark):
    # Made-up chat turns.
    long = [(t, "user" if t % 2 == 0 else "assistant", f"line {t}") for t in range(1200)]
    rows = [(1, *t) for t in long] + [(2, *t) for t in long[:700]] + [(3, *t) for t in long[:1]]
    rows += [(4, *t) for t in long] + [(5, 0, "user", "line 0"), (5, 1, "user", "else")]
    rows += [(6, None, None, None), (7, 0, "user", None), (7, 0, "user", None), (8, 0, "user", ""), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = conversations.render_conversations(turns).collect()
    assert {r.conv_id for r in got} == {1, 5, 6, 7, 8}
    assert len(got) == 5
    whole = next(r for r in got if r.conv_id == 1)
    assert (whole.n_turns, whole.text) == (1200, "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in long))
    assert next(r.text for r in got if r.conv_id == 5) == (
        "<|im_start|>user\nline 0<|im_end|>\n<|im_start|>user\nelse<|im_end|>\n")
    assert next(r.n_turns for r in got if r.conv_id == 7) == 1
    assert conversations.render_conversations(turns.limit(0)).count() == 0


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(500)]
    rows += [(i, rows[3][1]) for i in range(500, 520)]  # ties
    rows += [(600, None), (650, [1.0] * 7 + [math.nan]), (700, [None] + [1.0] * 7), (750, [1.0, 2.0]), (800, []), (None, [9.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    good = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in rows[:520]}
    want = {(q, n + 1, i, int(good[q] @ good[i])) for q in range(0, 520, 50) for n, i in enumerate(
        sorted((i for i in good if i != q), key=lambda i: (-int(good[q] @ good[i]), i))[:5])}
    assert {tuple(r) for r in nearest.nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()} == want
    assert nearest.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_pivots_rule_out_candidates():
    rng = np.random.default_rng(8)
    centres = rng.integers(-200, 200, size=(30, 64))
    vectors = np.repeat(centres, 100, axis=0) + rng.integers(-15, 15, size=(3000, 64))
    pivots, squares = vectors[rng.permutation(3000)[:256]], (vectors.astype(float) ** 2).sum(axis=1)
    away, ids = nearest.pivot_distances(vectors, pivots), np.arange(3000)
    looked_at = []

    class Counted(np.ndarray):
        def __getitem__(self, some):
            looked_at.append(len(some))
            return np.asarray(self)[some]

    for q in range(0, 3000, 150):
        bounds = nearest.score_bounds(away, away[:, q], squares, squares[q])
        scores = vectors @ vectors[q]
        assert (bounds >= scores).all()
        got, best = nearest.best_of_block(vectors[q], q, vectors.view(Counted), ids, bounds, 5)
        want = sorted((i for i in range(3000) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert got.tolist() == want and best.tolist() == scores[want].tolist()
    assert sum(looked_at) < 20 * 3000 / 2


def test_queries_visit_cells_one_block_after_the_other(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_CELL_ROWS", 500)
    rng = np.random.default_rng(4)
    whole = rng.integers(-300, 300, size=(3000, 16))
    rows = [(i, [x / 256 for x in v]) for i, v in enumerate(whole.tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_vectors(frame, F.lit(True), 3)
    scores = whole @ whole.T
    want = {(q, n + 1, i, int(scores[q, i])) for q in range(3000) for n, i in enumerate(
        [i for i in np.lexsort((np.arange(3000), -scores[q]))[:4].tolist() if i != q][:3])}
    assert {tuple(r) for r in found.collect()} == want
    # A join would hold all queries of a cell in memory at once.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_pivots_rule_out_groups():
    rng = np.random.default_rng(9)
    centres = rng.integers(-200, 200, size=(30, 64))
    vectors = np.repeat(centres, 100, axis=0) + rng.integers(-15, 15, size=(3000, 64))
    cell = nearest.Cell([(np.arange(3000), vectors)], vectors[::50])
    queries = vectors[::150]
    caps, scores = cell.score_caps(queries, 5), queries @ cell.whole.T
    assert (caps[np.isfinite(caps)] >= scores[np.isfinite(caps)]).all()
    assert (np.isfinite(caps) | (scores < np.sort(scores, axis=1)[:, -6:-5])).all()
    assert np.isinf(caps).mean() > 0.5


def test_longest_rule_wins_and_trees_judge_the_rest(spark):
    rows = [(1, "https://WWW.Example.com/en/1?x=1"), (2, "http://m.example.com/en/"), (3, "http://example.com/de/2#a"),
            (4, "http://notexample.com/en/"), (5, "http://a.net/es/3"), (6, "http://a.net/en/3"), (7, None), (8, "mailto:x"),
            (9, "http://com"), (10, "http://a.com?u=http://b.net/es/")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                                 urls.EXAMPLE_RULES).collect()}
    assert {i: r.rule for i, r in got.items()} == {
        1: "www.example.com/en/", 2: "example.com/en/", 3: "com/", 4: "com/", 5: "net/es/", 6: None, 7: None, 8: None,
        9: None, 10: None}
    assert (got[1].host, got[1].path, got[1].verdict, got[2].verdict) == ("www.example.com", "/en/1", "allow", "block")
    assert (got[7].host, got[7].path, got[10].host, got[10].path) == ("", "", "a.com", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_a_suffix_with_one_verdict_does_not_decide(spark):
    # Made-up URLs: tracking links are blocked on .net by a rule and allowed nowhere; articles are allowed on .com.
    rows = [(i, f"http://a{i}.net/es/t?id={i * 7919}&u={i}{i}&s={i % 7}") for i in range(300)]
    rows += [(1000 + i, f"http://site.com/news/story-about-things-{'abcdefgh'[i % 8]}") for i in range(300)]
    rows += [(2000 + i, f"http://example.com/en/p?id={i}") for i in range(20)]
    unseen = [(3000 + i, f"http://b{i}.net/go?id={i * 104729}&u={i}{i}&s={i % 5}") for i in range(50)]
    unseen += [(4000 + i, f"http://paper.net/news/story-about-{'klmnopqr'[i % 8]}-things") for i in range(50)]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows + unseen, "page_id long, url string"),
                                                 urls.EXAMPLE_RULES).collect()}
    assert all(got[i].rule is None for i, _ in unseen)
    assert sum(got[i].verdict == "block" for i, _ in unseen[:50]) >= 45
    assert sum(got[i].verdict == "allow" for i, _ in unseen[50:]) >= 45


def test_urls_without_labelled_ones_are_allowed(spark):
    frame = spark.createDataFrame([(1, "http://x.org/")], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(frame, urls.EXAMPLE_RULES).collect()] == ["allow"]
