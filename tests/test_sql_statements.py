"""The jobs that have a reference statement, against DuckDB running that statement on the same tables."""

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pytest

from ingestflow.plans import loader, producer, topic_health, user_stats

CASES = [
    (user_stats.gender_by_country, user_stats.GENDER_BY_COUNTRY_SQL),
    (user_stats.email_domain_counts, user_stats.EMAIL_DOMAIN_COUNTS_SQL),
    (user_stats.registration_cohorts, user_stats.REGISTRATION_COHORTS_SQL),
    (user_stats.postcode_shapes, user_stats.POSTCODE_SHAPES_SQL),
    (user_stats.username_collisions, user_stats.USERNAME_COLLISIONS_SQL),
    (producer.fetch_health_by_hour, producer.FETCH_HEALTH_BY_HOUR_SQL),
    (producer.attempt_outcomes_by_hour, producer.ATTEMPT_OUTCOMES_BY_HOUR_SQL),
    (producer.overrun_requests, producer.OVERRUN_REQUESTS_SQL),
    (topic_health.topic_partition_stats, topic_health.TOPIC_PARTITION_STATS_SQL),
    (topic_health.offset_gaps, topic_health.OFFSET_GAPS_SQL),
    (topic_health.consumer_lag, topic_health.CONSUMER_LAG_SQL),
    (topic_health.checkpoint_audit, topic_health.CHECKPOINT_AUDIT_SQL),
    (topic_health.late_messages, topic_health.LATE_MESSAGES_SQL),
    (topic_health.micro_batch_sizes, topic_health.MICRO_BATCH_SIZES_SQL),
    (producer.duplicate_landings, producer.DUPLICATE_LANDINGS_SQL),
    (loader.read_user_topic, loader.READ_USER_TOPIC_SQL),
    (loader.archive_messages, loader.ARCHIVE_MESSAGES_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'Asia/Kolkata'")  # statements must not depend on the session zone
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_statement(spark, folder, job, sql):
    got = Counter(tuple(norm(x) for x in r) for r in job(spark, folder).collect())
    want = Counter(tuple(norm(x) for x in r) for r in duck(folder, sql))
    assert got == want
