"""Physical plan properties: filters reach the scan, JSON is parsed once, no Python in the transforms."""

import os

import pytest
from pyspark.sql import functions as F

from ingestflow.operators import quality
from ingestflow.operators.messages import decode_json, encode_json, topic_messages
from ingestflow.plans import delivery, producer, topic_health, user_stats
from ingestflow.plans import profiles as P

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sf(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")


def test_stateless_message_steps_do_not_shuffle_or_call_python(spark):
    msgs = spark.read.parquet(sf("profile_messages"))
    checked = quality.validate_key(decode_json(msgs, P.STORED_FIELDS))
    encoded = encode_json(checked.filter(F.col("key_status") == "valid"), P.STORED_FIELDS)
    text = plan(encoded)
    assert "Exchange" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_topic_filter_reaches_the_scan(spark):
    text = plan(topic_messages(spark.read.parquet(sf("profile_messages")), "users_created"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,users_created)]" in text


def test_each_body_is_parsed_once(spark):
    raw = spark.read.parquet(sf("profile_responses"))
    accepted, _ = quality.split_bad_records(P.classified_responses(raw, keep=("request_id",)))
    text = plan(P.flatten_accepted(accepted))
    assert text.count("parseJson(") == 1


def test_end_to_end_transform_has_no_python(spark):
    text = plan(P.profile_pipeline(spark.read.parquet(sf("profile_responses"))))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [
    topic_health.topic_partition_stats, topic_health.distinct_users_per_day, topic_health.top_ids_by_messages,
    topic_health.heavy_hitter_ids_approx, topic_health.key_case_conflicts, topic_health.stray_topic_messages,
    topic_health.field_null_rates, user_stats.age_bands, producer.fetch_health_by_hour, delivery.delivery_audit,
    delivery.run_summary])
def test_payloads_are_not_shuffled_to_remove_copies(spark, job):
    text = job(spark, os.path.dirname(sf("")))._jdf.queryExecution().optimizedPlan().toString()
    assert "first(value#" not in text and "first(body#" not in text
