"""Ingest streams, fetches and repairs against brute-force versions of their rules, and what a second run does."""

import json
import os
from itertools import count

import pytest
from pyspark.sql import functions as F

import bruteforce as B
from ingestflow.plans import delivery, history, ingest, loader, privacy, producer
from ingestflow.sources import http
from ingestflow.sources.topic import kafka_starting_offsets
from ingestflow.streaming import runner
from test_queries import expect


def without(df, *columns):
    return df.drop(*columns)


def test_recorded_replies_answer_each_request_once(spark, folder):
    got = producer.fetch_profiles(spark, folder)
    assert got.columns == ["request_id", "body", "error"] and got.filter("error = ''").count() == 0
    expect(got.withColumn("error", F.col("error").isNotNull()), B.fetch_profiles(folder))


def test_live_fetches_ask_each_request_once_and_survive_failures(spark, folder, tmp_path):
    def make():
        def fetch(url, timeout):  # made-up service: one endpoint is too slow
            if url == slow:
                raise TimeoutError(f"no reply within {timeout} s")
            return 503, f"reply of {url}"
        return fetch

    asked = {r["request_id"]: r["url"] for r in B.responses(folder)}
    slow = sorted(set(asked.values()))[0]
    got = producer.fetch_profiles(spark, folder, make_fetcher=make, partitions=3, out_dir=str(tmp_path))
    want = [(i, *((None, "TimeoutError: no reply within 2.5 s") if u == slow else (f"reply of {u}", None))) for i, u in asked.items()]
    expect(got, want)


def test_a_reply_past_its_deadline_is_a_failure(tmp_path):
    page = tmp_path / "reply.json"
    page.write_text('{"results": []}')
    fetch = http.urllib_fetcher()
    assert fetch(page.as_uri(), 2.5)[1] == '{"results": []}'
    with pytest.raises(TimeoutError):
        fetch(page.as_uri(), -1)


def test_partitions_without_an_offset_start_at_their_earliest():
    assert kafka_starting_offsets("t", {1: 7}, range(3)) == '{"t": {"0": -2, "1": 7, "2": -2}}'


def test_user_table_is_loaded_once(spark, folder):
    name = f"twice_{os.path.basename(folder).replace('.', '_')}"
    want = [tuple(u[f] for f in B.STORED) for u in B.load(folder, "created_users")]
    for _ in range(2):
        expect(loader.ensure_user_table(spark, folder, table=name), want)
        assert spark.table(f"spark_streams.{name}").count() == len(want)


def test_batches_count_without_success_markers(spark, tmp_path):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        runner.write_batch(spark.range(100), str(tmp_path), 0)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert not any("_SUCCESS" in files for _, _, files in os.walk(tmp_path))
    assert runner.read_batches(spark, str(tmp_path), spark.range(1).schema).count() == 100


def table_rows(folder):
    """What the user table holds for each accepted request, without the random id."""
    return [(r[0], *[v for f, v in zip([f for f in B.RECORD if f != "id"], r[1:]) if f != "dob"]) for r in B.flatten_profiles(folder)]


def test_live_ingest_goes_on_after_a_stop_between_publishing_and_loading(spark, folder, tmp_path):
    out = str(tmp_path / "job")
    with pytest.raises(Exception, match="no_such_store"):
        ingest.live_ingest(spark, folder, out, store={"format": "no_such_store"})
    published = {r.id for r in runner.appended(spark, f"{out}/producer/outbox", producer.PUBLISH_SCHEMA).collect()}
    store = {"format": "parquet", "path": str(tmp_path / "store")}
    for _ in range(2):
        got = ingest.live_ingest(spark, folder, out, store=store)
        expect(without(got, "id", "partition", "offset"), table_rows(folder))
        assert {r.id for r in got.collect()} == published
        assert spark.read.parquet(f"{out}/producer/topic").count() == len(published)
        assert spark.read.parquet(store["path"]).count() == len(published)
    assert all(B.uuid_ok(i) and i[14] == "4" and i == i.lower() for i in published)


def test_an_interrupted_batch_sends_only_what_is_missing(spark, tmp_path):
    rows = [(i, f"{i:08d}-0000-4000-8000-000000000000", *["x"] * 11) for i in range(20)]
    records = spark.createDataFrame(rows, producer.PUBLISH_SCHEMA)
    topic, progress = str(tmp_path / "topic"), str(tmp_path / "progress")
    runner.mark(spark, f"{progress}/started")
    producer.publish_once(records.filter("request_id < 5"), str(tmp_path / "other"), topic)
    for _ in range(2):
        producer.publish_once(records, progress, topic)
        assert spark.read.parquet(topic).count() == 20


def test_bounded_runs_go_on_where_the_last_one_stopped(spark, folder, tmp_path):
    source = tmp_path / "tables"
    spark.read.parquet(f"{folder}/profile_responses.parquet").repartition(6).write.parquet(str(source / "profile_responses.parquet"))
    ticks = count()
    got = ingest.bounded_ingest_runs(spark, str(source), budget=2, out_dir=str(tmp_path / "job"), max_files=1, clock=lambda: next(ticks))
    want = [(r[0], *r[1:]) for r in B.flatten_profiles(folder)]
    expect(without(got, "run", "id"), want)
    assert {r.run for r in got.select("run").distinct().collect()} == {1, 2, 3}
    assert spark.read.parquet(str(tmp_path / "job" / "topic")).count() == len(want)
    whole = ingest.bounded_ingest_runs(spark, folder)
    expect(without(whole, "run", "id"), want)
    assert {r.run for r in whole.select("run").distinct().collect()} == {1}


def test_histories_do_not_depend_on_the_size_of_blocks(spark, folder):
    for job in (history.profile_versions, history.profile_changes_per_day):
        assert sorted(map(str, job(spark, folder, block_rows=5).collect())) == sorted(map(str, job(spark, folder).collect()))


def test_requests_are_traced_to_their_end(spark, folder):
    want = B.trace_requests(folder)
    assert len({r[2] for r in want}) >= 5
    expect(delivery.trace_requests(spark, folder), want)


def test_addresses_that_were_given_up_lead_nowhere(spark, folder, tmp_path):
    for _ in range(2):
        expect(ingest.users_by_email(spark, folder, str(tmp_path)), B.users_by_email(folder))


def test_erased_users_leave_no_trace(spark, folder, tmp_path):
    want = B.erase_users(folder)
    assert {s for s, _ in want} == set(privacy.STORES)
    expect(privacy.erase_users(spark, folder, out_dir=str(tmp_path / "first")), want)
    kept = str(tmp_path / "first")
    ids = [r for s, r in want if s == "created_users"] + [a["profile_id"].upper() for a in B.load(folder, "produce_attempts")
                                                          if a["profile_id"].startswith("0")]
    assert privacy.erase_users(spark, kept, ids, str(tmp_path / "second")).count() == 0
    for name in privacy.STORES:
        rows = [spark.read.parquet(f"{at}/{name}.parquet").count() for at in (folder, kept, str(tmp_path / "second"))]
        assert rows[0] > rows[1] == rows[2]


def test_ids_are_found_inside_any_bytes(spark):
    a, b = "01234567-89ab-4def-8123-456789abcdef", "89abcdef-1111-4222-8333-444455556666"
    # Made-up values: broken UTF-8, upper case, and an id that begins within another.
    rows = [(b"\xff\xc3" + a.upper().encode() + b"\xe2\x82",), (f"x{a}-1111-4222-8333-444455556666".encode(),), (a[:-1].encode(),), (None,)]
    got = spark.createDataFrame(rows, "v binary").select(privacy.ids_in_bytes(F.col("v")).alias("i")).collect()
    assert [r.i for r in got] == [[a], [a, b], [], []]


def test_stripped_responses_serve_the_producer_as_before(spark, folder, tmp_path):
    got = privacy.minimise_responses(spark, folder, str(tmp_path / "first"))
    assert got.columns == spark.read.parquet(f"{folder}/profile_responses.parquet").columns
    bodies = {r.request_id: r.body for r in got.collect()}
    assert len(bodies) == got.count()
    for r in B.responses(folder):
        body = bodies[r["request_id"]]
        assert (json.loads(body) if body else body) == B.minimised(r["body"])
    expect(producer.split_bad_responses(spark, str(tmp_path / "first")), B.split_bad_responses(folder))
    expect(producer.flatten_profiles(spark, str(tmp_path / "first")), B.flatten_profiles(folder))
    again = privacy.minimise_responses(spark, str(tmp_path / "first"), str(tmp_path / "second"))
    assert again.exceptAll(got).count() == 0
