"""Streaming ingest from landed responses to the user table, end to end and in time-bounded runs."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ingestflow.functions.ids import normalized_key
from ingestflow.operators.buckets import merge_buckets, read_buckets
from ingestflow.operators.compute import spread
from ingestflow.operators.messages import ORDER, decode_json
from ingestflow.operators.records import conform_columns
from ingestflow.operators.tables import latest_by_key
from ingestflow.plans import profiles as P
from ingestflow.plans.loader import VALID_ROW_SCHEMA, loading_batch
from ingestflow.plans.producer import PUBLISH_SCHEMA, publish_report, publishing_batch
from ingestflow.session import new_job_dir
from ingestflow.sources.tables import stream_table, table_path
from ingestflow.sources.topic import ENVELOPE_SCHEMA, read_topic, write_topic
from ingestflow.streaming import runner
from ingestflow.streaming.jobs import bounded_ingest


def responses_once(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Landed responses as a stream, each request once (the stream keeps a state entry per request)."""
    return stream_table(spark, folder, "profile_responses", max_files_per_trigger=max_files).dropDuplicates(["request_id"])


def into_store(load: Callable[[DataFrame, int], None], out_dir: str, store: Mapping[str, str] | None):
    """``load``, followed by an upsert of the batch's rows into a keyed store.

    ``store`` holds the connector's ``format`` and its options (such as keyspace and table). The store's primary key
    makes an append replace rows, so a batch that is loaded again changes nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        load(batch, batch_id)
        if store is not None:
            changes = runner.read_once(batch.sparkSession, runner.batch_folder(f"{out_dir}/changes", batch_id))
            rows = latest_by_key(changes, "id", ORDER, columns=P.STORED_FIELDS)
            rows.select(*P.STORED_FIELDS).write.options(**store).format(store["format"]).mode("append").save()

    return sink


def live_ingest(spark: SparkSession, folder: str, out_dir: str | None = None, kafka_options: Mapping[str, str] | None = None,
                store: Mapping[str, str] | None = None, seconds: float | None = None) -> DataFrame:
    """From landed responses to the keyed user table in two chained streams, with a receipt for each record.

    The first stream publishes accepted profiles on ``users_created`` as they land, with fresh ids, and sets the
    others aside with a reason. The second reads the topic from its earliest offset, diverts messages without a
    valid id, and upserts the rest. Each has its own checkpoint under ``out_dir``, so either can stop at any point:
    a restart publishes and loads what is missing, once.

    ``kafka_options`` name the broker (else an archive under ``out_dir`` stands in for the topic), ``store`` the
    keyed store (else the table is kept as a change log). With ``seconds`` both streams run side by side for that
    time; else they stop when the landed responses are loaded. Returns one row per accepted request: the table's
    row, and where its message landed.
    """
    out_dir = out_dir or new_job_dir(spark, "live_ingest")
    topic, table = f"{out_dir}/producer/topic", f"{out_dir}/loader"
    if kafka_options is None and not runner.marked(spark, topic):
        write_topic(spark.createDataFrame([], ENVELOPE_SCHEMA).select("value"), P.TOPIC, path=topic)
    publish = responses_once(spark, folder).writeStream.foreachBatch(publishing_batch(f"{out_dir}/producer", kafka_options))
    arriving = read_topic(spark, P.TOPIC, path=topic, kafka_options=kafka_options, stream=True)
    load = arriving.writeStream.foreachBatch(into_store(loading_batch(table), table, store))
    if seconds is None:
        runner.run_to_end(publish, f"{out_dir}/producer/checkpoint")
        runner.run_to_end(load, f"{table}/checkpoint")
    else:
        runner.run_together({f"{out_dir}/producer/checkpoint": publish, f"{table}/checkpoint": load}, seconds)

    outbox = runner.appended(spark, f"{out_dir}/producer/outbox", PUBLISH_SCHEMA)
    receipts = runner.snapshot(publish_report(outbox, P.TOPIC, topic, kafka_options), f"{out_dir}/receipts")
    changes = runner.appended(spark, f"{table}/changes", VALID_ROW_SCHEMA)
    users = latest_by_key(changes, "id", ORDER, columns=P.STORED_FIELDS)
    return receipts.select("request_id", "id", "partition", "offset").join(users, "id").select(
        "request_id", *P.STORED_FIELDS, "partition", "offset")


def bounded_ingest_runs(spark: SparkSession, folder: str, budget: float = P.BUDGET_SECONDS, out_dir: str | None = None,
                        kafka_options: Mapping[str, str] | None = None, max_files: int = 64,
                        clock: Callable[[], float] = time.monotonic) -> DataFrame:
    """Publish accepted profiles in runs of ``budget`` seconds until all landed responses are handled.

    A run takes up no further response once its time is spent; the next one goes on from the checkpoint they share.
    ``max_files`` limits what is taken up at once. Accepted profiles get fresh ids and go to ``users_created``;
    rejected responses are logged with a reason. Called again with the same ``out_dir``, the job handles what
    has landed since, in new runs. Returns one row per accepted request with the number of its run, from 1.
    """
    out_dir = out_dir or new_job_dir(spark, "bounded_ingest_runs")
    run, drained = 1, False
    while not drained:
        while runner.marked(spark, f"{out_dir}/runs/{run}"):
            run += 1
        runner.mark(spark, f"{out_dir}/runs/{run}")
        drained = bounded_ingest(responses_once(spark, folder, max_files), publishing_batch(out_dir, kafka_options, run),
                                 f"{out_dir}/checkpoint", budget, clock)
    published = runner.appended(spark, f"{out_dir}/outbox", StructType([*PUBLISH_SCHEMA.fields, StructField("run", IntegerType())]))
    return published.select("run", "request_id", *P.RECORD_FIELDS)


ADDRESS_SCHEMA = StructType([StructField("id", StringType()), StructField("email", StringType()), *VALID_ROW_SCHEMA.fields[-3:]])


def users_by_email(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Find users by email address: ``(email, id)``, the address in lower case, kept in step with the topic.

    The job starts from the stored users and reads ``users_created`` as a stream. A user's latest valid message decides,
    also when it has no address, so an address that was given up leads nowhere. Called again with the same
    ``out_dir``, the job goes on from its checkpoint and touches only buckets of users with new messages. The lookup
    table is sorted by address, so a search reads few files. Users without an address are not in it.
    """
    out_dir = out_dir or new_job_dir(spark, "users_by_email")
    table, order = f"{out_dir}/addresses", [F.col("partition").isNotNull(), *ORDER]
    merge_buckets(conform_columns(P.stored_users(spark, folder), ADDRESS_SCHEMA), table, 0, "id", order)

    def merge(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_json(spread(batch), ["id", "email"], keep=ORDER).withColumn("id", normalized_key(F.col("id")))
        merge_buckets(decoded.filter("id is not null").select(*ADDRESS_SCHEMA.fieldNames()), table, batch_id + 1, "id", order)

    messages = read_topic(spark, P.TOPIC, path=table_path(folder, "profile_messages"), stream=True)
    runner.run_to_end(messages.writeStream.foreachBatch(merge), f"{out_dir}/checkpoint")
    known = read_buckets(spark, table, ADDRESS_SCHEMA).filter("email != ''").select(F.lower("email").alias("email"), "id")
    return runner.snapshot(known.repartitionByRange("email", "id").sortWithinPartitions("email", "id"), f"{out_dir}/lookup")
