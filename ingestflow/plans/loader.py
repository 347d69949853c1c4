"""Consumer-side jobs: read ``users_created``, decode and validate messages, and keep the keyed user table.

The streaming loader reads the topic from the earliest offset with an offset checkpoint, diverts messages
without a storable id (a NULL or non-UUID ``id``) with their reason, and upserts the rest by id. Its batch
forms (rebuild, resume) share the same steps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ingestflow.functions import ids
from ingestflow.functions.time import utc_day
from ingestflow.operators import quality, records
from ingestflow.operators.buckets import merge_buckets, read_buckets
from ingestflow.operators.compute import spread
from ingestflow.operators.messages import (ORDER, POSITION, decode_json, distinct_message_ids, encode_json, inspect_topic,
                                           message_ids, topic_messages)
from ingestflow.operators.records import conform_columns
from ingestflow.operators.tables import ensure_table, latest_by_key, upsert_rows
from ingestflow.plans import profiles as P
from ingestflow.plans.producer import PUBLISH_SCHEMA, publishing_batch
from ingestflow.plans.topic_health import assert_checkpoint_sound, checkpoint_audit
from ingestflow.session import job_home, land, new_job_dir
from ingestflow.sources.tables import stream_table, table_path
from ingestflow.sources.topic import ENVELOPE_SCHEMA, read_topic
from ingestflow.streaming import runner
from ingestflow.streaming.jobs import incremental_load
from ingestflow.streaming.seen import once_per_offset

LOADER_QUERY = "users_to_table"
INSPECT_SECONDS = 100  # how long the diagnostic consumer listens to a live topic


def read_user_topic(spark: SparkSession, folder: str, starting_offsets: Mapping[int, int] | None = None,
                    kafka_options: Mapping[str, str] | None = None) -> DataFrame:
    """The envelope of ``users_created`` from the given starting offset per partition (default earliest).

    With ``kafka_options`` the broker's topic is read in place of the archive. Offsets that were removed since do
    not stop the job: reading starts at the first one still there.
    """
    return read_topic(spark, P.TOPIC, path=table_path(folder, "profile_messages"), starting_offsets=starting_offsets,
                      kafka_options=kafka_options, fail_on_data_loss=False)


def validate_message_keys(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per message: ``valid``, ``null_key`` or ``invalid_key``, and the lower-case id of valid ones;
    messages without a storable id are routed to a reject output with their status."""
    out_dir = out_dir or new_job_dir(spark, "validate_message_keys")
    msgs = distinct_message_ids(P.topic_archive(spark, folder), P.TOPIC)
    checked = msgs.select(*POSITION, "key_status", "id_norm")
    checked.write.parquet(f"{out_dir}/checked")
    landed = spark.read.parquet(f"{out_dir}/checked")
    _, rejected = quality.split_by_key(landed)
    rejected.select(*POSITION, "key_status").write.parquet(f"{out_dir}/rejected")
    return landed


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's value parsed against the fixed 11-field string schema, fields lifted to columns."""
    msgs = topic_messages(P.topic_archive(spark, folder), P.TOPIC)
    return decode_json(msgs, P.STORED_FIELDS, keep=POSITION)


def encode_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored user row as the JSON message payload (11 keys, nulls kept, ``written_at`` left out)."""
    users = P.stored_users(spark, folder)
    return encode_json(users, P.STORED_FIELDS, keep=["id"], as_binary=False)


def listing_batch(out_dir: str, dedupe_copies: bool, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch: write what ``prepare`` makes of each batch to ``out_dir``/out. An archive replay can repeat a
    position and needs ``dedupe_copies``, which leaves out positions seen before; a Kafka source never repeats one."""
    sink = runner.upsert_log(f"{out_dir}/out", prepare)
    return once_per_offset(sink, f"{out_dir}/seen") if dedupe_copies else sink


def dump_topic(spark: SparkSession, folder: str, topic: str = P.TOPIC, out_dir: str | None = None,
               dedupe_copies: bool = True, kafka_options: Mapping[str, str] | None = None,
               seconds: float = INSPECT_SECONDS) -> DataFrame:
    """Diagnostic consumer: topic, partition, offset and text of each message as it arrives.

    Runs as a stream over the topic archive until its end. With ``kafka_options`` it listens to a live topic for
    ``seconds``, from the latest offset on, so it lists what arrives in that time. A source error fails the query
    instead of being skipped. Positions seen twice (archive copies) are listed once.
    """
    out_dir = out_dir or new_job_dir(spark, "dump_topic")
    if kafka_options is not None:
        src = read_topic(spark, topic, starting_offsets="latest", kafka_options=kafka_options, stream=True)
    else:
        src = read_topic(spark, topic, path=table_path(folder, "profile_messages"), stream=True)
    listed = inspect_topic(src, topic)
    writer = listed.writeStream.foreachBatch(listing_batch(out_dir, dedupe_copies))
    if kafka_options is not None:
        runner.run_for(writer, f"{out_dir}/checkpoint", seconds)
    else:
        runner.run_to_end(writer, f"{out_dir}/checkpoint")
    return runner.appended(spark, f"{out_dir}/out", listed.schema)


ARCHIVE_SCHEMA = StructType(ENVELOPE_SCHEMA.fields + [StructField("day", StringType())])


def _archive_batch(path: str):
    """foreachBatch: write the batch's new positions into day folders, skipping positions already archived
    (copies within the batch, from earlier batches of the same days, or from an earlier attempt of this
    batch, which makes a replayed batch add nothing)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = batch.dropDuplicates(POSITION).withColumn("day", utc_day(F.col("timestamp"))).persist()
        fresh = staged
        # The days a batch touches are a handful of values; reading only those day folders keeps the
        # comparison with what is already archived proportional to the batch, not to the archive.
        days = [r.day for r in staged.select("day").distinct().collect()]
        try:
            have = spark.read.parquet(path).select(*POSITION, "day")
        except AnalysisException:
            have = None
        if have is not None and days:
            have = have.filter(F.col("day").isin(days))
            fresh = fresh.join(have, on=[*POSITION, "day"], how="left_anti")
        # Tasks take whole days, cut where a day is large, so a day gets few files.
        fresh.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(path)
        staged.unpersist()

    return sink


def archive_messages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land ``users_created`` into Parquet files partitioned by UTC day, each position once, resumable
    from the stream's checkpoint (a rerun with no new input adds nothing)."""
    out_dir = out_dir or new_job_dir(spark, "archive_messages")
    src = read_topic(spark, P.TOPIC, path=table_path(folder, "profile_messages"), stream=True)
    writer = src.writeStream.foreachBatch(_archive_batch(f"{out_dir}/archive"))
    runner.run_to_end(writer, f"{out_dir}/checkpoint")
    out = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out_dir}/archive")  # a topic without messages has no files
    return out.select(*[c.name for c in ENVELOPE_SCHEMA.fields], F.col("day").cast("date").alias("day"))


VALID_ROW_SCHEMA = StructType(
    [StructField(f, StringType()) for f in P.STORED_FIELDS]
    + [StructField("timestamp", TimestampType()), StructField("partition", IntegerType()),
       StructField("offset", LongType())])
TABLE_SCHEMA = StructType([StructField(f, StringType()) for f in P.STORED_FIELDS]
                          + [StructField("written_at", TimestampType())])
REJECT_SCHEMA = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                            StructField("offset", LongType()), StructField("key_status", StringType())])


def checked_records(messages: DataFrame) -> DataFrame:
    """Decode the 11 stored fields and check the key of each message (batch or stream)."""
    dec = decode_json(messages, P.STORED_FIELDS, keep=[*POSITION, "timestamp"])
    return dec.withColumn("key_status", ids.key_status(F.col("id"))).withColumn(
        "id", ids.normalized_key(F.col("id")))


def loading_batch(out_dir: str, query_name: str | None = None):
    """foreachBatch of the table loader: check the batch's records, then valid rows to the change log and
    the rest to the reject log. With a ``query_name``, the offsets it read go to the commit log. The checked batch is persisted so both outputs come from one parse (spread
    over the cores first when the batch arrives as too few partitions); a failed batch is replayed from
    the offset checkpoint, so nothing needs to be landed in between."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = checked_records(spread(batch, keys=POSITION)).persist()
        valid, rejected = quality.split_by_key(checked)
        runner.write_batch(valid.select(*VALID_ROW_SCHEMA.fieldNames()), f"{out_dir}/changes", batch_id)
        runner.write_batch(rejected.select(*REJECT_SCHEMA.fieldNames()), f"{out_dir}/rejected", batch_id)
        if query_name is not None:
            runner.write_batch(checked.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset")).select(
                F.lit(query_name).alias("query_name"), "topic", "partition", "end_offset",
                F.current_timestamp().alias("committed_at")), f"{out_dir}/commits", batch_id)
        checked.unpersist()

    return sink


def current_table(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The keyed table after applying the change log: per id, its greatest change by (timestamp,
    partition, offset) replaces the stored row in full and ``written_at`` becomes that timestamp."""
    incoming = changes.select(*P.STORED_FIELDS, F.col("timestamp").alias("written_at"), "partition", "offset")
    cur = conform_columns(base, TABLE_SCHEMA)
    return upsert_rows(cur, incoming, "id", ["written_at", "partition", "offset"])


MERGE_SCHEMA = StructType(TABLE_SCHEMA.fields + [StructField("partition", IntegerType()), StructField("offset", LongType())])


def merged_table(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The stored users with all changes logged under ``out_dir`` applied, kept in buckets at ``<out_dir>/created_users``.

    Only changes since the last call are read, and only buckets with changed ids are written. A message replaces a
    stored row whatever its time, and another message only if it is later by (timestamp, partition, offset).
    """
    table = f"{out_dir}/created_users"
    order = [F.col("partition").isNotNull(), "written_at", "partition", "offset"]
    stored = conform_columns(P.stored_users(spark, folder), MERGE_SCHEMA)
    merge_buckets(stored, table, 0, "id", order)
    merged = runner.last_batch(spark, f"{table}/manifest")  # load 0 holds the stored users, load n + 1 batch n
    logged = runner.last_batch(spark, f"{out_dir}/changes")
    if logged >= merged:
        new = runner.read_batches(spark, f"{out_dir}/changes", VALID_ROW_SCHEMA, after=merged - 1)
        merge_buckets(new.select(*P.STORED_FIELDS, F.col("timestamp").alias("written_at"), "partition", "offset"),
                      table, logged + 1, "id", order)
    return read_buckets(spark, table, MERGE_SCHEMA).select(*TABLE_SCHEMA.fieldNames())


def stream_users_to_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streaming loader: ``users_created`` from the earliest offset, parsed, checked and upserted by id
    into the keyed user table. The offset checkpoint makes a restart read only later offsets."""
    out_dir = out_dir or new_job_dir(spark, "stream_users_to_table")
    src = read_topic(spark, P.TOPIC, path=table_path(folder, "profile_messages"), stream=True)
    incremental_load(src, None, loading_batch(out_dir), f"{out_dir}/checkpoint")
    return merged_table(spark, folder, out_dir)


def ensure_user_table(spark: SparkSession, folder: str, namespace: str = "spark_streams",
                      table: str = "created_users") -> DataFrame:
    """Create the namespace and the keyed user table if absent, load the stored users it lacks, and ensure it again.

    An existing table keeps its rows, so a second run adds none; one with other columns is refused. Returns the
    table's rows of the users stored in ``folder``.
    """
    name = f"{namespace}.{table}"
    schema = StructType([StructField(f, StringType()) for f in P.STORED_FIELDS])
    location = new_job_dir(spark, "ensure_user_table")
    ensure_table(spark, name, schema, location=location)
    stored = conform_columns(P.stored_users(spark, folder), schema)
    # Written aside first: a table cannot be read while rows are added to it.
    land(stored.join(spark.table(name).select("id"), "id", "left_anti"), "ensure_user_table").write.insertInto(name)
    ensure_table(spark, name, schema, location=location)
    return spark.table(name).join(stored.select("id"), "id", "left_semi").select(*P.STORED_FIELDS)


def rebuild_user_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Backfill: replay ``users_created`` from the earliest offset into an empty keyed table, keeping the
    latest valid record per id; invalid messages are written aside with their reason."""
    out_dir = out_dir or new_job_dir(spark, "rebuild_user_table")
    msgs = topic_messages(P.topic_archive(spark, folder), P.TOPIC)
    checked_records(msgs).write.parquet(f"{out_dir}/checked")
    landed = spark.read.parquet(f"{out_dir}/checked")
    valid, rejected = quality.split_by_key(landed)
    rejected.select(*REJECT_SCHEMA.fieldNames()).write.parquet(f"{out_dir}/rejected")
    table = latest_by_key(valid.select(*P.STORED_FIELDS, *ORDER), "id", ORDER,
                          columns=[*P.STORED_FIELDS, "timestamp"])
    table.select(*P.STORED_FIELDS, F.col("timestamp").alias("updated_at")) \
        .write.parquet(f"{out_dir}/created_users")
    return spark.read.parquet(f"{out_dir}/created_users")


def resume_points(commits: DataFrame, query_name: str) -> DataFrame:
    """Per (topic, partition): the greatest committed end offset of ``query_name``."""
    return commits.filter(F.col("query_name") == F.lit(query_name)).groupBy("topic", "partition").agg(
        F.max("end_offset").alias("resume_at"))


COMMIT_SCHEMA = StructType([StructField("query_name", StringType()), StructField("topic", StringType()),
                            StructField("partition", IntegerType()), StructField("end_offset", LongType()),
                            StructField("committed_at", TimestampType())])


def resume_users_stream(spark: SparkSession, folder: str, query_name: str = LOADER_QUERY,
                        out_dir: str | None = None) -> DataFrame:
    """Restart the table loader after its last committed offsets: the rows to upsert from new messages.

    The topic is read as a stream from the offsets in ``stream_commits`` on. Every micro-batch is committed to the
    checkpoint under ``out_dir``, and its offsets to ``<out_dir>/commits``, so a restart goes on where the last one
    stopped: with nothing new on the topic, it returns nothing. By default each query and folder have one such
    place in the shared folder. The rows are also applied to the stored table, whose new state goes to
    ``<out_dir>/created_users``.
    """
    out_dir = out_dir or job_home(spark, "resume_users_stream", query_name, folder)
    # A restart from an unsound offset log (offsets going backwards, past the log, or disagreeing)
    # would skip or repeat messages: refuse it.
    assert_checkpoint_sound(checkpoint_audit(spark, folder).filter(F.col("query_name") == F.lit(query_name)))
    points = resume_points(P.load(spark, folder, "stream_commits"), query_name).filter(F.col("topic") == P.TOPIC)
    starts = {r["partition"]: r.resume_at for r in points.collect()}  # one entry per partition
    before = runner.last_batch(spark, f"{out_dir}/changes")
    new = read_topic(spark, P.TOPIC, path=table_path(folder, "profile_messages"), starting_offsets=starts, stream=True)
    incremental_load(new, None, loading_batch(out_dir, query_name), f"{out_dir}/checkpoint")
    merged_table(spark, folder, out_dir)
    changes = runner.read_batches(spark, f"{out_dir}/changes", VALID_ROW_SCHEMA, after=before)
    rows = latest_by_key(changes, "id", ORDER, columns=[*P.STORED_FIELDS, "timestamp"])
    return rows.select(*P.STORED_FIELDS, F.col("timestamp").alias("updated_at"))


DEDUP_SCHEMA = StructType([StructField("value_md5", StringType()), StructField("id", StringType()),
                           StructField("partition", IntegerType()), StructField("offset", LongType())])


def stream_dedup_replays(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streaming de-duplication: each distinct message value is passed downstream once, across
    micro-batches and restarts; redelivered copies with identical bytes are dropped.

    The stream keeps one state entry per distinct value digest (use the RocksDB state store at scale).
    """
    out_dir = out_dir or new_job_dir(spark, "stream_dedup_replays")
    src = read_topic(spark, P.TOPIC, path=table_path(folder, "profile_messages"), stream=True)
    src = src.filter(F.col("value").isNotNull())
    # The id depends only on the value bytes: de-duplicate by digest first, then parse the kept values.
    keyed = src.select(F.md5(F.col("value")).alias("value_md5"), "value", "partition", "offset")
    deduped = keyed.dropDuplicates(["value_md5"])
    out = decode_json(deduped, ["id"], keep=["value_md5", "partition", "offset"]).select(
        "value_md5", "id", "partition", "offset")
    runner.run_to_end(runner.file_sink(out, f"{out_dir}/out"), f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/out")


def stream_publish_profiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streaming producer: landed responses read as a stream of files; each accepted profile is published
    to ``users_created`` as it lands, a request landed twice once. The checkpoint (and the per-request
    de-duplication state it holds) keeps a restart from publishing anything twice."""
    out_dir = out_dir or new_job_dir(spark, "stream_publish_profiles")
    src = stream_table(spark, folder, "profile_responses").dropDuplicates(["request_id"])
    runner.run_to_end(src.writeStream.foreachBatch(publishing_batch(out_dir)), f"{out_dir}/checkpoint")
    return runner.appended(spark, f"{out_dir}/outbox", PUBLISH_SCHEMA)


STATUS_SCHEMA = StructType([StructField("status", StringType()), StructField("messages", LongType())])
MINUTE_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("messages", LongType()),
                            StructField("valid", LongType())])


def messages_per_minute_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                               dedupe_copies: bool = True) -> DataFrame:
    """Streaming throughput monitor: messages and valid-id messages per one-minute window of create time.

    A late message still counts in its window. Each micro-batch writes the counts of its own messages; the current
    counts are their sums, so the stream keeps no state but the offsets it has seen.
    """
    out_dir = out_dir or new_job_dir(spark, "messages_per_minute_stream")
    src = read_topic(spark, P.TOPIC, path=table_path(folder, "profile_messages"), stream=True)

    def per_minute(batch: DataFrame) -> DataFrame:
        counts = message_ids(batch).groupBy(F.window("timestamp", "1 minute").alias("w")).agg(
            F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("key_status") == ids.VALID, 1)).alias("valid"))
        return counts.select(F.col("w.start").alias("window_start"), "messages", "valid")

    runner.run_to_end(src.writeStream.foreachBatch(listing_batch(out_dir, dedupe_copies, per_minute)), f"{out_dir}/checkpoint")
    return runner.appended(spark, f"{out_dir}/out", MINUTE_SCHEMA).groupBy("window_start").agg(
        F.sum("messages").alias("messages"), F.sum("valid").alias("valid"))


def message_status_counts_stream(spark: SparkSession, folder: str, out_dir: str | None = None,
                                 dedupe_copies: bool = True) -> DataFrame:
    """Streaming quality monitor: running message counts by id status (valid, null_key, invalid_key)."""
    out_dir = out_dir or new_job_dir(spark, "message_status_counts_stream")
    src = read_topic(spark, P.TOPIC, path=table_path(folder, "profile_messages"), stream=True)

    def per_status(batch: DataFrame) -> DataFrame:
        return message_ids(batch).groupBy(F.col("key_status").alias("status")).agg(F.count(F.lit(1)).alias("messages"))

    runner.run_to_end(src.writeStream.foreachBatch(listing_batch(out_dir, dedupe_copies, per_status)), f"{out_dir}/checkpoint")
    return runner.appended(spark, f"{out_dir}/out", STATUS_SCHEMA).groupBy("status").agg(F.sum("messages").alias("messages"))


# Reference statements (DuckDB dialect) stating what the jobs above return, used to test them.
READ_USER_TOPIC_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", timestamp, timestampType
FROM profile_messages WHERE topic = 'users_created'
"""

ARCHIVE_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", timestamp, timestampType,
       CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day
FROM profile_messages WHERE topic = 'users_created'
"""
