"""Each job against a brute-force Python version of its rules, on a small folder and on the odd folder
(nulls, repeated rows, repeated keys)."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import bruteforce as B
from ingestflow.plans import delivery, history, loader, producer, topic_health, user_stats


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def expect(got_df, want):
    got = rows(got_df)
    want = Counter(tuple(norm(x) for x in r) for r in want)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"


SIMPLE = [
    (producer.split_bad_responses, B.split_bad_responses),
    (producer.reject_reasons_by_run, B.reject_reasons_by_run),
    (producer.flatten_profiles, B.flatten_profiles),
    (producer.profile_batch_load, B.profile_batch_load),
    (producer.overrun_requests, B.overrun_requests),
    (producer.fetch_health_by_hour, B.fetch_health_by_hour),
    (producer.attempt_outcomes_by_hour, B.attempt_outcomes_by_hour),
    (producer.duplicate_landings, B.duplicate_landings),
    (loader.validate_message_keys, B.validate_message_keys),
    (loader.decode_messages, B.decode_messages),
    (loader.rebuild_user_table, B.rebuild_user_table),
    (loader.stream_users_to_table, B.stream_users_to_table),
    (loader.resume_users_stream, B.resume_users_stream),
    (loader.read_user_topic, B.read_user_topic),
    (loader.dump_topic, B.dump_topic),
    (delivery.delivery_audit, B.delivery_audit),
    (delivery.delivery_latency_by_run, B.delivery_latency_by_run),
    (delivery.run_summary, B.run_summary),
    (user_stats.gender_by_country, B.gender_by_country),
    (user_stats.email_domain_counts, B.email_domain_counts),
    (user_stats.registration_cohorts, B.registration_cohorts),
    (user_stats.age_bands, B.age_bands),
    (user_stats.postcode_shapes, B.postcode_shapes),
    (user_stats.username_collisions, B.username_collisions),
    (user_stats.duplicate_persons, B.duplicate_persons),
    (history.table_vs_topic_diff, B.table_vs_topic_diff),
    (history.changed_fields, B.changed_fields),
    (history.profile_versions, B.profile_versions),
    (history.profile_changes_per_day, B.profile_changes_per_day),
    (topic_health.field_null_rates, B.field_null_rates),
    (topic_health.distinct_users_per_day, B.distinct_users_per_day),
    (topic_health.top_ids_by_messages, B.top_ids_by_messages),
    (topic_health.topic_partition_stats, B.topic_partition_stats),
    (topic_health.offset_gaps, B.offset_gaps),
    (topic_health.consumer_lag, B.consumer_lag),
    (topic_health.micro_batch_sizes, B.micro_batch_sizes),
    (topic_health.checkpoint_audit, B.checkpoint_audit),
    (topic_health.replayed_messages, B.replayed_messages),
    (topic_health.late_messages, B.late_messages),
    (topic_health.stray_topic_messages, B.stray_topic_messages),
    (topic_health.key_case_conflicts, B.key_case_conflicts),
    (topic_health.undeclared_message_fields, B.undeclared_message_fields),
    (loader.message_status_counts_stream, B.message_status_counts),
    (loader.messages_per_minute_stream, B.messages_per_minute),
]


@pytest.mark.parametrize("job,brute", SIMPLE, ids=[j.__name__ for j, _ in SIMPLE])
def test_matches_bruteforce(spark, folder, job, brute):
    expect(job(spark, folder), brute(folder))


def test_timed_publish_runs(spark, folder):
    df = producer.timed_publish_runs(spark, folder)
    expect(df.select("run_id", "request_id", "outcome"), B.timed_publish_runs(folder))
    published = df.filter(F.col("outcome") == "published")
    assert df.filter((F.col("outcome") != "published") & F.col("id").isNotNull()).count() == 0
    ids = [r.id for r in published.collect()]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)


@pytest.mark.parametrize("job", [producer.publish_profiles, loader.stream_publish_profiles])
def test_publish_matches_flatten_with_fresh_ids(spark, folder, job):
    df = job(spark, folder)
    want = B.flatten_profiles(folder)
    got = df.select("request_id", *[f for f in B.RECORD if f != "id"])
    expect(got, want)
    ids = [r.id for r in df.select("id").collect()]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)


def test_unwrap_first_result(spark, folder):
    got = {r.request_id: (r.n_results, None if r.first_result is None else json.loads(r.first_result))
           for r in producer.unwrap_first_result(spark, folder).collect()}
    want = {rid: (n, first) for rid, n, first in B.unwrap_first_result(folder)}
    assert got == want


def test_encode_profiles_round_trips(spark, folder):
    got = {r.id: json.loads(r.value) for r in loader.encode_profiles(spark, folder).collect()}
    assert got == B.encode_profiles_rows(folder)


def test_archive_messages(spark, folder):
    df = loader.archive_messages(spark, folder)
    want = [(*r, r[5].date()) for r in B.read_user_topic(folder)]
    expect(df, want)


def test_stream_dedup_replays(spark, folder):
    got = {r.value_md5: r.id for r in loader.stream_dedup_replays(spark, folder).collect()}
    assert got == B.stream_dedup_replays(folder)


def test_quantiles_within_rank_error(spark, folder):
    vals = B.fetch_latency_values(folder)
    got = producer.fetch_latency_quantiles(spark, folder).collect()
    assert {r.day for r in got} == set(vals)
    for r in got:
        v = vals[r.day]
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            assert B.rank_ok(v, x, q), (r.day, q, x)


def test_delivery_latency_quantiles(spark, folder):
    by_day = {}
    for _, day, lat in B.latencies(folder):
        by_day.setdefault(day, []).append(lat)
    got = delivery.delivery_latency_quantiles(spark, folder).collect()
    assert {r.day for r in got} == set(by_day)
    for r in got:
        v = by_day[r.day]
        assert r.n == len(v)
        assert B.rank_ok(v, r.p50_ms, 0.5) and B.rank_ok(v, r.p95_ms, 0.95)


def test_distinct_users_approx(spark, folder):
    exact = {d: u for d, u, _ in B.distinct_users_per_day(folder)}
    got = {r.day: r.users_est for r in topic_health.distinct_users_per_day_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, u in exact.items():
        assert (got[d] == u) if u < 100 else abs(got[d] - u) <= 0.05 * u


def test_heavy_hitters_bounds(spark, folder):
    counts = B.id_counts(folder)
    n = sum(counts.values())
    got = {r.id: r.messages_est for r in topic_health.heavy_hitter_ids_approx(spark, folder).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


@pytest.mark.parametrize("job,brute", [
    (producer.fetch_health_by_hour, B.fetch_health_by_hour),
    (topic_health.distinct_users_per_day, B.distinct_users_per_day),
    (history.profile_changes_per_day, B.profile_changes_per_day),
], ids=["hours", "days", "changes"])
def test_days_and_hours_are_utc_whatever_the_session_zone(spark, job, brute):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        expect(job(spark, folder), brute(folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job,brute", [
    (history.profile_versions, B.profile_versions),
    (topic_health.offset_gaps, B.offset_gaps),
    (topic_health.micro_batch_sizes, B.micro_batch_sizes),
    (user_stats.duplicate_persons, B.duplicate_persons),
], ids=["versions", "gaps", "batches", "persons"])
def test_results_do_not_depend_on_shuffle_partitions(spark, job, brute):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        expect(job(spark, folder), brute(folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("block", [3, 64])
def test_offset_jobs_with_small_blocks(spark, folder, block):
    """Small offset blocks put every partition's offsets into many blocks, so values must carry across."""
    expect(topic_health.offset_gaps(spark, folder, block=block), B.offset_gaps(folder))
    expect(topic_health.late_messages(spark, folder, block=block), B.late_messages(folder))
    expect(topic_health.micro_batch_sizes(spark, folder, block=block), B.micro_batch_sizes(folder))
