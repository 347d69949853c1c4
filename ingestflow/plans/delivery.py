"""Delivery audits: did each handed-over record reach the topic, where, and how long did it take?

A record is matched to the topic by its id: the ``id`` member of a message value (exact name), compared
with the attempt's ``profile_id`` ignoring case. Messages are reduced to one first arrival per id before
any join, so an id repeated on a large share of the messages does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions.time import millis_between, plus_seconds, utc_day
from ingestflow.operators.compute import bounded_broadcast
from ingestflow.operators.messages import delivery_report, distinct_message_ids, first_arrivals
from ingestflow.plans import profiles as P
from ingestflow.plans.producer import QUANTILE_ACCURACY


def arrivals(spark: SparkSession, folder: str, topic: str | None = P.TOPIC) -> DataFrame:
    """First arrival per (topic, lower-case id) among messages whose value is one JSON object."""
    msgs = distinct_message_ids(P.topic_archive(spark, folder), topic)
    return first_arrivals(msgs, F.lower(F.col("raw_id")), by=["topic"])


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per produce attempt: failed, delivered (with the first landing position) or missing."""
    attempts = P.distinct_attempts(spark, folder)
    return delivery_report(attempts, arrivals(spark, folder, topic=None), sent_key="profile_id",
                           keep=["attempt_id"])


def delivered_latencies(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered attempts with ``run_id``, ``requested_at`` and ``latency_ms`` (first arrival minus request)."""
    attempts = P.distinct_attempts(spark, folder).filter(F.col("error").isNull()).select(
        "attempt_id", "run_id", "request_id", F.lower(F.col("profile_id")).alias("_key"))
    arrived = arrivals(spark, folder).select("_key", "arrived_at")
    requests = P.distinct_responses(spark, folder).select("request_id", "requested_at")
    d = attempts.join(arrived, on="_key").join(requests, on="request_id")
    return d.select("attempt_id", "run_id", "requested_at",
                    millis_between(F.col("arrived_at"), F.col("requested_at")).alias("latency_ms"))


def delivery_latency_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer run: delivered records, mean and max latency from request to first arrival."""
    d = delivered_latencies(spark, folder)
    return d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"))


def delivery_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the request: delivered count and approximate p50 and p95 latency."""
    d = delivered_latencies(spark, folder)
    q = F.percentile_approx(F.col("latency_ms"), [0.5, 0.95], QUANTILE_ACCURACY)
    agg = d.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("day", "n", F.col("q")[0].cast("double").alias("p50_ms"),
                      F.col("q")[1].cast("double").alias("p95_ms"))


def run_summary(spark: SparkSession, folder: str, budget_seconds: int = P.BUDGET_SECONDS) -> DataFrame:
    """One line per producer run: requests, requests in budget, fetch failures, hand-overs, hand-over
    errors and records that reached the topic. Every count is 0, not NULL, for a run without rows."""
    runs = P.load(spark, folder, "producer_runs").select("run_id", "state", "started_at")
    resp = P.distinct_replies(spark, folder).join(bounded_broadcast(runs.select("run_id", "started_at")),
                                                    on="run_id")
    in_budget = (F.col("requested_at") >= F.col("started_at")) & (
        F.col("requested_at") < plus_seconds(F.col("started_at"), budget_seconds))
    req = resp.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(in_budget, 1)).alias("in_budget"),
        F.count(F.when(F.col("error").isNotNull() | ~F.col("has_body"), 1)).alias("fetch_errors"))
    seen = arrivals(spark, folder).select("_key").distinct().withColumn("_hit", F.lit(True))
    att = P.distinct_attempts(spark, folder).withColumn("_key", F.lower(F.col("profile_id")))
    att = att.join(seen, on="_key", how="left")
    at = att.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("attempt_errors"),
        F.count(F.when(F.col("error").isNull() & F.col("_hit"), 1)).alias("delivered"))
    out = runs.join(req, on="run_id", how="left").join(at, on="run_id", how="left")
    counts = ["requests", "in_budget", "fetch_errors", "attempts", "attempt_errors", "delivered"]
    return out.select("run_id", "state", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def trace_requests(spark: SparkSession, folder: str) -> DataFrame:
    """How far each API request got: ``loaded`` into the user table, ``waiting`` on the topic, ``lost`` on the way there,
    ``send_failed``, ``not_sent`` or ``fetch_failed``, with the position of its first message.

    A request's messages carry an id it was handed over with. They are reduced to one row per id before any join.
    """
    points = P.load(spark, folder, "stream_commits").filter(
        (F.col("query_name") == "users_to_table") & (F.col("topic") == P.TOPIC)).groupBy("partition").agg(F.max("end_offset").alias("end"))
    messages = distinct_message_ids(P.topic_archive(spark, folder), P.TOPIC).filter("id_norm is not null")
    arrived = messages.join(bounded_broadcast(points), "partition", "left").groupBy(F.col("id_norm").alias("_key")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.max(F.coalesce(F.col("offset") < F.col("end"), F.lit(False))).alias("loaded"))
    attempts = P.load(spark, folder, "produce_attempts").select("request_id", F.lower("profile_id").alias("_key"), "error")
    sent = attempts.join(arrived, "_key", "left").groupBy("request_id").agg(
        F.min("first").alias("first"), F.max("loaded").alias("loaded"), F.max(F.col("error").isNull()).alias("handed_over"))
    stage = (F.when(F.col("loaded"), "loaded").when(F.col("first").isNotNull(), "waiting").when(F.col("handed_over"), "lost")
             .when(F.col("handed_over").isNotNull(), "send_failed")
             .when(F.col("error").isNotNull() | ~F.col("has_body"), "fetch_failed").otherwise("not_sent"))
    return P.distinct_replies(spark, folder).join(sent, "request_id", "left").select(
        "request_id", "run_id", stage.alias("stage"), "first.partition", "first.offset")
