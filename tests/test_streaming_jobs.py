"""Generic streaming jobs and the end-to-end transform."""

import os

import pytest
from pyspark.errors import StreamingQueryException

import bruteforce as B
from ingestflow.plans import profiles as P
from ingestflow.streaming import jobs, runner, seen
from ingestflow.sources.tables import stream_table


def test_profile_pipeline_matches_batch_rules(spark, folder):
    got = P.profile_pipeline(P.load(spark, folder, "profile_responses"))
    want = B.profile_batch_load(folder)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_incremental_load_then_rerun_adds_nothing(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    src = stream_table(spark, folder, "produce_attempts")
    def keep(df):
        return df.select("attempt_id", "profile_id")
    jobs.incremental_load(src, keep, runner.upsert_log(out), ck)
    first = spark.read.parquet(out).count()
    jobs.incremental_load(stream_table(spark, folder, "produce_attempts"), keep, runner.upsert_log(out), ck)
    assert spark.read.parquet(out).count() == first == spark.read.parquet(f"{folder}/produce_attempts.parquet").count()


def test_bounded_ingest_leaves_the_rest_to_the_next_run(spark, tmp_path):
    source, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    rows = spark.range(60).repartition(6)
    rows.write.parquet(str(source / "ids.parquet"))

    def run(clock):
        ids = stream_table(spark, str(source), "ids", max_files_per_trigger=1)
        return jobs.bounded_ingest(ids, runner.upsert_log(out), ck, seconds=10, clock=clock)

    times = iter([0, 6, 12])
    assert not run(lambda: next(times))
    taken = [r.id for r in runner.appended(spark, out, rows.schema).collect()]
    assert 0 < len(taken) < 60
    assert run(lambda: 0)
    assert sorted(r.id for r in runner.appended(spark, out, rows.schema).collect()) == list(range(60))
    with pytest.raises(StreamingQueryException, match="broken"):
        jobs.bounded_ingest(stream_table(spark, str(source), "ids"), broken, str(tmp_path / "other"), seconds=10)


def broken(batch, batch_id):
    raise ValueError("broken sink")


def test_each_offset_is_handed_on_once(spark, tmp_path):
    schema = "topic string, partition int, offset long, text string"
    batches = [
        [("a", 0, o) for o in (0, 1, 2, 2, 3, 7)] + [("a", 1, 5)],
        [("a", 0, o) for o in (3, 4, 5, 7, 8)] + [("b", 0, 3), ("a", 1, 5), ("b", 0, 3)],
        [("a", 0, o) for o in range(12)],
        [],
    ]
    got: dict[int, list[tuple]] = {}

    def keep(rows, batch_id):
        got[batch_id] = sorted(tuple(r)[:3] for r in rows.collect())

    hand_on = seen.once_per_offset(keep, str(tmp_path / "seen"))
    had: set[tuple] = set()
    for n, rows in enumerate(batches):
        frame = spark.createDataFrame([(*r, "made up") for r in rows], schema)
        for _ in range(2):  # the second time as after a failure: the same rows again
            hand_on(frame, n)
            assert got[n] == sorted(set(rows) - had)
        had |= set(rows)
    kept = spark.read.parquet(*runner.committed(spark, runner.batch_folder(str(tmp_path / "seen"), 3)))
    assert {tuple(r) for r in kept.collect()} == {("a", 0, 0, 12), ("a", 1, 5, 6), ("b", 0, 3, 4)}


def test_intervals_grow_with_gaps(spark):
    offsets = spark.range(5000).filter("id % 1000 <> 999").selectExpr("'a' topic", "0 partition", "id offset")
    runs = seen.merge_intervals(seen.offset_intervals(offsets, block=64))
    assert sorted((r.first, r.end) for r in runs.select("first", "end").collect()) == [
        (k * 1000, k * 1000 + 999) for k in range(5)]
