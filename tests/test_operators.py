"""The skew-safe ordered scans, range assignment and connected components against naive versions, on
generated inputs where one key holds most of the rows."""

import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F
from ingestflow.operators.graph import connected_components
from ingestflow.operators.sequence import (assign_to_ranges, volume_blocks, with_max_before, with_next,
                                           with_position_and_next, with_previous, with_running_count)
from ingestflow.sources import http

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows_with_hot_key(seed, n):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(5)}"
        out.append((key, i, rnd.randrange(0, 50), rnd.choice(["a", "b", None])))
    return out


def naive_by_key(rows):
    g = defaultdict(list)
    for r in rows:
        g[r[0]].append(r)
    for v in g.values():
        v.sort(key=lambda r: r[1])
    return g


@SETTINGS
@given(seed=st.integers(0, 10_000), n=st.integers(1, 120), block=st.sampled_from([1, 3, 10, 1000]))
def test_scans_match_naive(spark, seed, n, block):
    rows = rows_with_hot_key(seed, n)
    df = spark.createDataFrame(rows, "k string, o long, t long, v string").selectExpr("*", f"o div {block} as b")
    prev = {(r.k, r.o): (r.prev_v, r.has_prev) for r in with_previous(df, ["k"], "b", ["o"], ["v"]).collect()}
    nxt = {(r.k, r.o): (r.next_v, r.has_next) for r in with_next(df, ["k"], "b", ["o"], ["v"]).collect()}
    pos = {(r.k, r.o): r.pos for r in with_running_count(df, ["k"], "b", ["o"], "pos").collect()}
    both = {(r.k, r.o): (r.pos, r.next_v, r.has_next)
            for r in with_position_and_next(df, ["k"], "b", ["o"], ["v"], out="pos").collect()}
    mx = {(r.k, r.o): r.m for r in with_max_before(df, ["k"], "b", ["o"], "t", "m").collect()}
    for k, rs in naive_by_key(rows).items():
        for i, r in enumerate(rs):
            key = (k, r[1])
            assert prev[key] == ((rs[i - 1][3], True) if i else (None, False))
            assert nxt[key] == ((rs[i + 1][3], True) if i + 1 < len(rs) else (None, False))
            assert pos[key] == i + 1
            assert both[key] == (i + 1, *nxt[key])
            assert mx[key] == (max(x[2] for x in rs[:i]) if i else None)


@SETTINGS
@given(seed=st.integers(0, 10_000), block=st.sampled_from([2, 7, 1 << 20]))
def test_assign_to_ranges_matches_naive(spark, seed, block):
    rnd = random.Random(seed)
    points = [("p0" if rnd.random() < 0.7 else "p1", o) for o in rnd.sample(range(200), 80)]
    ranges = []
    for part in ("p0", "p1"):
        cuts = sorted(rnd.sample(range(220), 6))
        for b, (s, e) in enumerate(zip(cuts, cuts[1:])):
            ranges.append((part, s, e, b))
    pdf = spark.createDataFrame(points, "part string, o long")
    rdf = spark.createDataFrame(ranges, "part string, s long, e long, batch long")
    got = {(r.part, r.o): r.batch for r in
           assign_to_ranges(pdf, rdf, ["part"], "o", "s", "e", ["batch"], block=block).collect()}
    for part, o in points:
        want = next((b for p, s, e, b in ranges if p == part and s <= o < e), None)
        assert got[(part, o)] == want


@SETTINGS
@given(seed=st.integers(0, 10_000), nodes=st.integers(2, 40), edges=st.integers(0, 50))
def test_connected_components_match_union_find(spark, seed, nodes, edges):
    rnd = random.Random(seed)
    pairs = [(f"n{rnd.randrange(nodes):02d}", f"n{rnd.randrange(nodes):02d}") for _ in range(edges)]
    pairs += [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(0, nodes - 1, 3)]  # some long chains
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert set(got) == linked
    groups = defaultdict(set)
    for x in linked:
        groups[find(x)].add(x)
    for members in groups.values():
        assert {got[x] for x in members} == {min(members)}


def test_fetch_json_never_stops_on_failure(spark):
    def replay_fetcher():
        # Made-up replies for the test: even ids answer with a small JSON body, odd ids time out.
        def fetch(url, timeout):
            rid = int(url.rsplit("=", 1)[1])
            if rid % 2:
                raise TimeoutError("timed out")
            if rid % 4 == 2:
                return 503, "<html>unavailable</html>"
            return 200, '{"results": [{"gender": "female"}]}'
        return fetch

    reqs = spark.createDataFrame([(i, f"https://api.example.test/?seed={i}") for i in range(20)],
                                 "request_id long, url string")
    got = {r.request_id: r for r in http.fetch_json(reqs, 4, 2.5, replay_fetcher).collect()}
    assert set(got) == set(range(20))
    assert all(r.requested_at is not None for r in got.values())
    for i, r in got.items():
        if i % 2:
            assert r.body is None and r.error.startswith("TimeoutError") and r.status_code is None
        elif i % 4 == 2:
            assert r.status_code == 503 and r.error is None and r.body.startswith("<html>")
        else:
            assert r.status_code == 200 and r.error is None and r.body.startswith('{"results"')


@pytest.mark.parametrize("n", [0, 1])
def test_scans_on_tiny_inputs(spark, n):
    df = spark.createDataFrame([("a", i, i, "x") for i in range(n)], "k string, o long, t long, v string")
    df = df.selectExpr("*", "o as b")
    assert with_previous(df, ["k"], "b", ["o"], ["v"]).count() == n


def test_blocks_follow_a_keys_volume(spark):
    # One key with nearly all rows in a short span, one with equal positions, one small key.
    rows = [("hot", 10 ** 9 + i) for i in range(5000)] + [("hot", i * 10 ** 6) for i in range(50)]
    rows += [("same", 7)] * 900 + [("few", i) for i in range(20)]
    frame = spark.createDataFrame(rows, "k string, t long")
    got = volume_blocks(frame, ["k"], "t", "b", rows=500)
    sizes = {(r.k, r.b): r["count"] for r in got.groupBy("k", "b").count().collect()}
    hot = [n for (k, _), n in sizes.items() if k == "hot"]
    assert sum(hot) == 5050 and len(hot) >= 10 and max(hot) <= 700
    assert [n for (k, _), n in sizes.items() if k == "few"] == [20]
    spans = got.groupBy("k", "b").agg(F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("k", "b").collect()
    assert all(x.hi < y.lo for x, y in zip(spans, spans[1:]) if x.k == y.k)
