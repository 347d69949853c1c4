"""Producer-side jobs: from landed HTTP responses to published profile records, and their health.

The producer fetches one profile per request, keeps the first element of ``results``, sets bad responses
aside with a reason, flattens the profile into the 12-field record, gives it an id and publishes it as JSON
on ``users_created``. Each step is a Spark plan over the whole response log.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ingestflow.functions.text import error_kind
from ingestflow.functions.time import millis_between, plus_seconds, utc_day, utc_hour
from ingestflow.operators import quality, records
from ingestflow.operators.compute import bounded_broadcast, spread
from ingestflow.operators.messages import encode_json, first_arrivals, message_ids
from ingestflow.plans import profiles as P
from ingestflow.session import new_job_dir
from ingestflow.sources import http
from ingestflow.sources.topic import ENVELOPE_SCHEMA, read_topic, write_topic
from ingestflow.streaming import runner

def unwrap_first_result(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: how many elements ``results`` held, and element 0 as JSON text."""
    P.use_last_duplicate_json_key(spark)
    raw = spread(P.load(spark, folder, "profile_responses").select("request_id", "body"), keys=["request_id"])
    un = records.unwrap_results(raw)
    out = un.select("request_id", "n_results", records.first_result_json().alias("first_result"))
    return out.dropDuplicates(["request_id"])


def split_bad_responses(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One reject reason per request (NULL when accepted); writes accepted and rejected responses apart.

    Every response is parsed and written once, to ``<out_dir>/responses``, into the part ``outcome=accepted`` or
    ``outcome=rejected``.
    """
    path = f"{out_dir or new_job_dir(spark, 'split_bad_responses')}/responses"
    classified = P.classify_responses(P.distinct_responses(spark, folder))
    base = ["request_id", "run_id", "url", "requested_at", "status_code", "elapsed_ms", "body", "error"]
    outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    classified.select(*base, "reject_reason", outcome.alias("outcome")).write.partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).select("request_id", "reject_reason")


def flatten_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted responses as flat 12-field records without an id."""
    raw = P.load(spark, folder, "profile_responses")
    flat = P.flatten_accepted(P.classified_responses(raw, keep=("request_id",)))
    return flat.select("request_id", *[f for f in P.RECORD_FIELDS if f != "id"])


def land_classified(spark: SparkSession, classified: DataFrame, path: str,
                    keep: tuple[str, ...] = ("request_id",), once: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the classification (reason and first profile, as a VARIANT) once and split what was written.

    Both sides read the landed rows, so the bodies are parsed once and each response lands on one side.
    ``once`` keeps output an earlier attempt already committed at ``path`` (for replayed micro-batches).
    """
    landed = classified.select(*keep, "reject_reason", records.FIRST)
    if once:
        runner.write_once(landed, path)
        return quality.split_bad_records(runner.read_once(spark, path))
    landed.write.parquet(path)
    return quality.split_bad_records(spark.read.parquet(path))


def profile_batch_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flagship batch job: landed responses to the current 11-column user table, keyed by a repeatable id.

    Rejected responses are written aside with their reason; the table keeps one row per id (the id is
    seeded by the request id, so a rerun writes the same keys). ``dob`` travels in the record but is not
    stored.
    """
    out_dir = out_dir or new_job_dir(spark, "profile_batch_load")
    raw = P.load(spark, folder, "profile_responses")
    accepted, rejected = land_classified(spark, P.classified_responses(raw, keep=("request_id",)),
                                         f"{out_dir}/classified")
    rejected.select("request_id", "reject_reason").write.parquet(f"{out_dir}/rejected")
    flat = records.flatten_record(accepted, records.FIRST, P.record_mapping(), keep=["request_id"])
    # Requests are counted once and the id is a digest of the request id, so ids are already unique:
    # one row per id without another shuffle.
    table = P.with_seeded_id(flat)
    table.select(*P.STORED_FIELDS).write.parquet(f"{out_dir}/created_users")
    return spark.read.parquet(f"{out_dir}/created_users")


def publish_records(spark: SparkSession, flat_with_ids: DataFrame, out_dir: str, topic: str = P.TOPIC,
                    kafka_options: dict | None = None) -> DataFrame:
    """Write the records (the outbox), then publish each as one keyless UTF-8 JSON message.

    Ids are random, so the records are written before anything reads them twice: the published
    messages, the report and the returned rows all see the same ids.
    """
    flat_with_ids.write.parquet(f"{out_dir}/outbox")
    outbox = spark.read.parquet(f"{out_dir}/outbox")
    write_topic(encode_json(outbox, P.RECORD_FIELDS), topic, path=f"{out_dir}/topic",
                kafka_options=kafka_options)
    return outbox


def publish_report(outbox: DataFrame, topic: str, path: str, kafka_options: Mapping[str, str] | None = None) -> DataFrame:
    """Per published record, what became of it: ``delivered`` with the topic, partition and offset of its first
    arrival, or ``missing``. Partition and offset are null where the topic keeps no positions."""
    spark = outbox.sparkSession
    messages = read_topic(spark, topic, kafka_options=kafka_options) if kafka_options is not None else (
        spark.read.schema(ENVELOPE_SCHEMA).parquet(path))
    arrived = first_arrivals(message_ids(messages), F.col("id_norm")).withColumnRenamed("_key", "id")
    return outbox.select("request_id", "id").join(arrived, "id", "left").select(
        "request_id", "id", F.when(F.col("topic").isNotNull(), F.lit("delivered")).otherwise(F.lit("missing")).alias("status"),
        "topic", "partition", "offset")


def publish_profiles(spark: SparkSession, folder: str, out_dir: str | None = None,
                     kafka_options: dict | None = None) -> DataFrame:
    """Producer job: each accepted response becomes a 12-field record with a fresh random id, published
    as JSON on ``users_created``; rejected responses are logged with their reason, and a delivery report
    says per message where it landed."""
    out_dir = out_dir or new_job_dir(spark, "publish_profiles")
    raw = P.load(spark, folder, "profile_responses")
    accepted, rejected = land_classified(spark, P.classified_responses(raw, keep=("request_id",)),
                                         f"{out_dir}/classified")
    rejected.select("request_id", "reject_reason").write.parquet(f"{out_dir}/rejected")
    flat = P.with_random_id(records.flatten_record(accepted, records.FIRST, P.record_mapping(),
                                                   keep=["request_id"]))
    outbox = publish_records(spark, flat.select("request_id", *P.RECORD_FIELDS), out_dir,
                             kafka_options=kafka_options)
    publish_report(outbox, P.TOPIC, f"{out_dir}/topic", kafka_options).write.parquet(f"{out_dir}/report")
    return outbox.select("request_id", *P.RECORD_FIELDS)


PUBLISH_SCHEMA = StructType([StructField("request_id", LongType())] + P.RECORD_SCHEMA.fields)


def on_topic_already(spark: SparkSession, topic: str, path: str, kafka_options: Mapping[str, str] | None) -> DataFrame:
    """The distinct ids, in lower case, of the records that a topic holds."""
    if kafka_options is None and not runner.marked(spark, path):
        return spark.createDataFrame([], "id string")
    messages = read_topic(spark, topic, kafka_options=kafka_options) if kafka_options is not None else (
        spark.read.schema(ENVELOPE_SCHEMA).parquet(path))
    return message_ids(messages.select("value")).filter("id_norm is not null").select(F.col("id_norm").alias("id")).distinct()


def publish_once(records: DataFrame, progress: str, path: str, topic: str = P.TOPIC,
                 kafka_options: Mapping[str, str] | None = None) -> None:
    """Publish ``records`` as keyless JSON messages unless this was finished before.

    ``progress`` is a folder of its own for these records. If an earlier attempt was cut off, the topic itself says
    which records arrived, and only the others are sent.
    """
    spark = records.sparkSession
    if runner.marked(spark, f"{progress}/finished"):
        return
    if runner.marked(spark, f"{progress}/started"):
        records = records.join(on_topic_already(spark, topic, path, kafka_options), "id", "left_anti")
    runner.mark(spark, f"{progress}/started")
    write_topic(encode_json(records, P.RECORD_FIELDS), topic, path=path, kafka_options=kafka_options)
    runner.mark(spark, f"{progress}/finished")


def publishing_batch(out_dir: str, kafka_options: Mapping[str, str] | None = None, run: int | None = None):
    """foreachBatch of a streaming producer: classify the batch once, publish accepted records with fresh ids, set
    the rejected aside with their reason.

    Each batch owns its folders and writes them once, so a replay keeps the records (and ids) it already
    committed, and sends only those that are not on the topic yet. ``run`` numbers the producer run in the outbox.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = P.classify_responses(batch.select("request_id", "body", "error"))
        accepted, rejected = land_classified(
            spark, classified, runner.batch_folder(f"{out_dir}/classified", batch_id), once=True)
        runner.write_batch(rejected.select("request_id", "reject_reason"), f"{out_dir}/rejected", batch_id)
        flat = P.with_random_id(records.flatten_record(accepted, records.FIRST, P.record_mapping(), keep=["request_id"]))
        noted = flat.select("request_id", *P.RECORD_FIELDS, *([] if run is None else [F.lit(run).alias("run")]))
        runner.write_batch(noted, f"{out_dir}/outbox", batch_id)
        outbox = runner.read_once(spark, runner.batch_folder(f"{out_dir}/outbox", batch_id))
        publish_once(outbox, runner.batch_folder(f"{out_dir}/published", batch_id), f"{out_dir}/topic",
                     kafka_options=kafka_options)

    return sink


def in_budget(requested_at, started_at, seconds: int = P.BUDGET_SECONDS):
    return (requested_at >= started_at) & (requested_at < plus_seconds(started_at, seconds))


def timed_publish_runs(spark: SparkSession, folder: str, out_dir: str | None = None,
                       budget_seconds: int = P.BUDGET_SECONDS) -> DataFrame:
    """Time-bounded producer runs: only requests started within the run's budget are handled; accepted
    ones are published with a fresh id, the others carry the reason they failed."""
    out_dir = out_dir or new_job_dir(spark, "timed_publish_runs")
    # One row per run (counted before it is broadcast): the runaway run's many requests never meet
    # in one task.
    runs = bounded_broadcast(P.load(spark, folder, "producer_runs").select("run_id", "started_at"))
    raw = P.load(spark, folder, "profile_responses").join(runs, on="run_id", how="inner")
    raw = raw.filter(in_budget(F.col("requested_at"), F.col("started_at"), budget_seconds))
    classified = P.classified_responses(raw, keep=("run_id", "request_id"))
    accepted, _ = land_classified(spark, classified, f"{out_dir}/classified", keep=("run_id", "request_id"))
    flat = P.with_random_id(records.flatten_record(accepted, records.FIRST, P.record_mapping(),
                                                   keep=["run_id", "request_id"]))
    outbox = publish_records(spark, flat.select("run_id", "request_id", *P.RECORD_FIELDS), out_dir)
    landed = spark.read.parquet(f"{out_dir}/classified").select("run_id", "request_id", "reject_reason")
    return landed.join(outbox.select("request_id", "id"), on="request_id", how="left").select(
        "run_id", "request_id",
        F.coalesce(F.col("reject_reason"), F.lit("published")).alias("outcome"),
        F.when(F.col("reject_reason").isNull(), F.col("id")).alias("id"))


def fetch_profiles(spark: SparkSession, folder: str, make_fetcher: Callable[[], http.Fetcher] | None = None,
                   partitions: int | None = None, timeout: float = P.FETCH_TIMEOUT_SECONDS,
                   out_dir: str | None = None) -> DataFrame:
    """One request per distinct ``request_id`` of ``profile_responses``, sent to its ``url``: the reply's text, or why
    there is none. No failure stops or drops another request.

    By default the recorded replies of the table stand in for the service. With ``make_fetcher`` (such as
    ``http.urllib_fetcher``) every request is sent again; a reply that takes longer than ``timeout`` seconds is a
    failure, and ``partitions`` bounds how many requests run at once. Fetched rows land under ``out_dir``, with
    their url, time and status, before anything reads them.
    """
    if make_fetcher is None:
        # The reply is settled before copies are removed, on the columns that the result needs.
        return http.reply_or_error(P.load(spark, folder, "profile_responses")).dropDuplicates(["request_id"])
    out_dir = out_dir or new_job_dir(spark, "fetch_profiles")
    requests = P.load(spark, folder, "profile_responses").select("request_id", "url").dropDuplicates(["request_id"])
    http.fetch_json(requests, partitions or spark.sparkContext.defaultParallelism, timeout, make_fetcher).write.parquet(
        f"{out_dir}/responses")
    return http.reply_or_error(spark.read.parquet(f"{out_dir}/responses"))


def reject_reasons_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per producer run and reason (``accepted`` included)."""
    classified = P.classified_responses(P.load(spark, folder, "profile_responses"))
    reason = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return classified.groupBy("run_id", reason.alias("reason")).agg(F.count(F.lit(1)).alias("requests"))


def overrun_requests(spark: SparkSession, folder: str, budget_seconds: int = P.BUDGET_SECONDS) -> DataFrame:
    """Requests started outside their run's budget, with how far past its end (negative: before start)."""
    runs = bounded_broadcast(P.load(spark, folder, "producer_runs").select("run_id", "started_at"))
    resp = P.distinct_responses(spark, folder).select("request_id", "run_id", "requested_at")
    j = resp.join(runs, on="run_id", how="inner")
    over = ~in_budget(F.col("requested_at"), F.col("started_at"), budget_seconds)
    return j.filter(over).select(
        "run_id", "request_id",
        millis_between(F.col("requested_at"), plus_seconds(F.col("started_at"), budget_seconds)).alias("over_ms"))


def fetch_health_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly requests, failures, non-200 replies and response times."""
    r = P.distinct_replies(spark, folder)
    failed = F.col("error").isNotNull() | ~F.col("has_body")
    non_ok = F.col("status_code").isNull() | (F.col("status_code") != 200)
    return r.groupBy(utc_hour(F.col("requested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.count(F.when(non_ok, 1)).alias("non_ok"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000; exact while a day holds fewer values


def fetch_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: count and approximate p50, p90, p95 of the response time."""
    r = P.distinct_responses(spark, folder).filter(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx(F.col("elapsed_ms"), [0.5, 0.9, 0.95], QUANTILE_ACCURACY)
    agg = r.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("day", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in
                                     enumerate(["p50", "p90", "p95"])])


def attempt_outcomes_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly producer hand-overs by outcome: ``ok`` or the error kind (text before the first colon)."""
    a = P.distinct_attempts(spark, folder)
    outcome = F.when(F.col("error").isNull(), F.lit("ok")).otherwise(error_kind(F.col("error")))
    return a.groupBy(utc_hour(F.col("attempted_at")).alias("hour"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("attempts"))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Ids landed more than once in the response and attempt logs, and whether the copies are identical.

    Repeated ids are found from the id column alone; only rows of those ids are then compared in full,
    so whole bodies are shuffled only for the (few) repeated requests.
    """
    def dupes(name: str, key: str) -> DataFrame:
        t = P.load(spark, folder, name)
        repeated = t.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
        rows = t.join(repeated.select(key), on=key, how="left_semi")
        row = F.struct(*[F.col(c) for c in t.columns])
        variants = rows.groupBy(key, row.alias("_row")).agg(F.count(F.lit(1)).alias("_n")).groupBy(key).agg(
            F.count(F.lit(1)).alias("_variants"))
        return repeated.join(variants, on=key).select(
            F.lit(name).alias("source"), F.col(key).cast("long").alias("id"), F.col("copies").cast("long"),
            (F.col("_variants") == 1).alias("identical"))

    return dupes("profile_responses", "request_id").unionByName(dupes("produce_attempts", "attempt_id"))


# Reference statements (DuckDB dialect) stating what the jobs above return, used to test them.
FETCH_HEALTH_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM profile_responses)
SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour, count(*) AS requests,
       count(*) FILTER (WHERE error IS NOT NULL OR body IS NULL) AS failed,
       count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS non_ok,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM r GROUP BY 1
"""

ATTEMPT_OUTCOMES_BY_HOUR_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM produce_attempts)
SELECT date_trunc('hour', attempted_at AT TIME ZONE 'UTC') AS hour,
       CASE WHEN error IS NULL THEN 'ok' ELSE trim(split_part(error, ':', 1)) END AS outcome,
       count(*) AS attempts
FROM a GROUP BY 1, 2
"""

OVERRUN_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM profile_responses)
SELECT r.run_id, r.request_id,
       CAST(floor((epoch_us(r.requested_at) - epoch_us(p.started_at) - 180000000) / 1000.0) AS BIGINT) AS over_ms
FROM r JOIN producer_runs p USING (run_id)
WHERE r.requested_at >= p.started_at + INTERVAL 180 SECOND OR r.requested_at < p.started_at
"""

DUPLICATE_LANDINGS_SQL = """
SELECT 'profile_responses' AS source, request_id AS id, count(*) AS copies,
       count(DISTINCT (request_id, run_id, url, requested_at, status_code, elapsed_ms, body, error)) = 1
         AS identical
FROM profile_responses GROUP BY request_id HAVING count(*) > 1
UNION ALL
SELECT 'produce_attempts', attempt_id, count(*),
       count(DISTINCT (attempt_id, request_id, run_id, profile_id, topic, payload_bytes, attempted_at, error)) = 1
FROM produce_attempts GROUP BY attempt_id HAVING count(*) > 1
"""
