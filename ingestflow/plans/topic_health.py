"""Topic health: partitions, offsets, gaps, consumer lag, micro-batches, checkpoints and message quality.

All of it reads the topic archive (the envelope columns of a Kafka source) and the streaming offset log.
Work over the offsets of one partition is spread by offset blocks, so a partition holding most of the
topic is still cut into many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.functions import ids
from ingestflow.functions.json import object_keys, object_variant, utf8_text
from ingestflow.functions.time import MICROS_PER_MS, utc_day
from ingestflow.operators.compute import bounded_broadcast
from ingestflow.operators.messages import (ORDER, POSITION, distinct_message_ids, distinct_positions, message_ids,
                                           on_topic, topic_messages)
from ingestflow.operators.sequence import count_below, with_max_before, with_next
from ingestflow.plans import profiles as P
from ingestflow.session import use_last_duplicate_json_key

OFFSET_BLOCK = 1 << 20  # offsets per block when spreading one partition's offsets over tasks


def _positions(spark: SparkSession, folder: str, topic: str | None) -> DataFrame:
    return topic_messages(P.topic_archive(spark, folder), topic)


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per (topic, partition): messages, offset and time span, missing offsets, null values, keyed."""
    empty, keyed = F.col("value").isNull().alias("empty"), F.col("key").isNotNull().alias("keyed")
    m = distinct_positions(P.topic_archive(spark, folder).select(*POSITION, "timestamp", empty, keyed))
    agg = m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
        F.count(F.when(F.col("empty"), 1)).alias("null_values"),
        F.count(F.when(F.col("keyed"), 1)).alias("keyed"))
    return agg.select("topic", "partition", "messages", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
                      "min_ts", "max_ts", "null_values", "keyed")


def offset_gaps(spark: SparkSession, folder: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Every maximal run of absent offsets between a partition's smallest and largest present offset."""
    m = _positions(spark, folder, None).select("topic", "partition", "offset").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block)))
    nxt = with_next(m, ["topic", "partition"], "_block", ["offset"], ["offset"])
    gaps = nxt.filter(F.col("has_next") & (F.col("next_offset") > F.col("offset") + 1))
    return gaps.select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                       (F.col("next_offset") - 1).alias("gap_end"),
                       (F.col("next_offset") - F.col("offset") - 1).alias("size"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per streaming query and partition of ``users_created``: committed offset, log end and lag."""
    commits = P.load(spark, folder, "stream_commits")
    msgs = _positions(spark, folder, P.TOPIC).select("partition", "offset")
    parts = msgs.groupBy("partition").agg((F.max("offset") + 1).alias("log_end_offset"),
                                          F.count(F.lit(1)).alias("_all"))
    committed = commits.filter(F.col("topic") == F.lit(P.TOPIC)).groupBy("query_name", "partition").agg(
        F.max("end_offset").alias("committed_offset"))
    # One row per (query, partition) with a commit: counted from the offset log, then shipped to the
    # tasks holding messages, so the messages are never shuffled by their few partition values.
    behind = msgs.join(bounded_broadcast(committed), on="partition").filter(
        F.col("offset") >= F.col("committed_offset")).groupBy("query_name", "partition").agg(
        F.count(F.lit(1)).alias("_behind"))
    # Every (query, partition) pair: the set of query names is small (one per streaming query).
    names = commits.select(F.collect_set("query_name"))
    pairs = parts.withColumn("query_name", F.explode(names.scalar()))
    out = pairs.join(committed, on=["query_name", "partition"], how="left").join(
        behind, on=["query_name", "partition"], how="left")
    lag = F.when(F.col("committed_offset").isNull(), F.col("_all")).otherwise(F.coalesce(F.col("_behind"), F.lit(0)))
    return out.select("query_name", "partition", "committed_offset", "log_end_offset",
                      lag.cast("long").alias("lag_messages"))


def micro_batch_sizes(spark: SparkSession, folder: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """How many distinct ``users_created`` messages each committed micro-batch of each query read."""
    commits = P.load(spark, folder, "stream_commits")
    rows = commits.groupBy("query_name", "batch_id", "topic", "partition").agg(
        F.max("end_offset").alias("end_offset"), F.max("committed_at").alias("committed_at"))
    msgs = _positions(spark, folder, P.TOPIC).select("topic", "partition", "offset")
    firsts = msgs.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))
    w = Window.partitionBy("query_name", "topic", "partition").orderBy("batch_id")
    ranges = rows.join(firsts, on=["topic", "partition"], how="left").select(
        "query_name", "batch_id", "topic", "partition", "end_offset",
        F.coalesce(F.lag("end_offset").over(w), F.col("first_offset")).alias("start_offset"))
    ranges = ranges.filter((F.col("topic") == F.lit(P.TOPIC)) & F.col("start_offset").isNotNull())
    # Messages are counted once for all queries: what a batch read lies between the counts below its two ends.
    ends = ranges.select("topic", "partition", F.explode(F.array("start_offset", "end_offset")).alias("offset")).distinct()
    below = count_below(msgs, ["topic", "partition"], "offset", ends, "below", block)
    start, end = (below.select("topic", "partition", F.col("offset").alias(f"{x}_offset"), F.col("below").alias(x)) for x in (
        "start", "end"))
    counts = ranges.filter("start_offset < end_offset").join(start, ["topic", "partition", "start_offset"]).join(
        end, ["topic", "partition", "end_offset"]).groupBy("query_name", "batch_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("messages"))
    batches = rows.groupBy("query_name", "batch_id").agg(F.max("committed_at").alias("committed_at"))
    return batches.join(counts, on=["query_name", "batch_id"], how="left").select(
        "query_name", "batch_id", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        "committed_at")


def checkpoint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the offset log: ``regressed``, ``beyond_log`` and ``conflict`` rows (empty when sound)."""
    commits = P.load(spark, folder, "stream_commits").select(
        "query_name", "batch_id", "topic", "partition", "end_offset").distinct()
    key = ["query_name", "topic", "partition"]
    per_batch = commits.groupBy(*key, "batch_id").agg(
        F.max("end_offset").alias("hi"), F.countDistinct("end_offset").alias("n_values"),
        F.min("end_offset").alias("lo"))
    earlier = Window.partitionBy(*key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_batch.withColumn("earlier_max", F.max("hi").over(earlier))
    regressed = flagged.filter(F.col("lo") < F.col("earlier_max")).select(
        "query_name", "batch_id", "topic", "partition", F.lit("regressed").alias("problem"))
    conflict = flagged.filter(F.col("n_values") > 1).select(
        "query_name", "batch_id", "topic", "partition", F.lit("conflict").alias("problem"))
    ends = P.topic_archive(spark, folder).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    beyond = per_batch.join(ends, on=["topic", "partition"], how="left").filter(
        F.col("log_end").isNull() | (F.col("hi") > F.col("log_end"))).select(
        "query_name", "batch_id", "topic", "partition", F.lit("beyond_log").alias("problem"))
    return regressed.unionByName(conflict).unionByName(beyond)


def assert_checkpoint_sound(problems: DataFrame) -> None:
    """Fail a restart when the offset log has any problem."""
    bad = problems.limit(20).collect()
    if bad:
        raise RuntimeError(f"offset log is unsound, first problems: {[r.asDict() for r in bad]}")


def late_messages(spark: SparkSession, folder: str, lateness_seconds: int = 600,
                  block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose create time lies more than ``lateness`` behind the newest time logged before them
    in the same partition."""
    m = _positions(spark, folder, P.TOPIC).select("partition", "offset", "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block)))
    seen = with_max_before(m, ["partition"], "_block", ["offset"], "timestamp", "seen_max")
    lateness_us = F.unix_micros(F.col("seen_max")) - F.unix_micros(F.col("timestamp"))
    late = seen.filter(lateness_us > F.lit(lateness_seconds * 1_000_000))
    return late.select("partition", "offset", "timestamp",
                       F.floor(lateness_us / F.lit(MICROS_PER_MS)).cast("long").alias("lateness_ms"))


def replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Values (as bytes) present at two or more positions, with their first copy."""
    m = message_ids(on_topic(P.topic_archive(spark, folder), P.TOPIC).filter(F.length("value") > 0))
    # Digests stand for the values from here on, so no message body is shuffled.
    digests = m.select(*POSITION, "timestamp", "raw_id", F.md5("value").alias("value_md5")).dropDuplicates(POSITION)
    return digests.groupBy("value_md5").agg(
        F.first("raw_id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*[F.col(c) for c in ORDER])).alias("_first")).filter(F.col("copies") >= 2).select(
        "value_md5", "id", "copies", F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))


def stray_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic other than ``users_created``: messages, distinct ids, and how many of those ids also
    reached ``users_created``."""
    m = distinct_message_ids(P.topic_archive(spark, folder), None)
    stray = m.filter(F.col("topic") != F.lit(P.TOPIC))
    main_ids = m.filter((F.col("topic") == F.lit(P.TOPIC)) & F.col("id_norm").isNotNull()).select(
        "id_norm").distinct().withColumn("_main", F.lit(True))
    counts = stray.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    stray_ids = stray.filter(F.col("id_norm").isNotNull()).select("topic", "id_norm").distinct()
    on_main = stray_ids.join(main_ids, on="id_norm", how="left").groupBy("topic").agg(
        F.count(F.lit(1)).alias("ids"), F.count(F.when(F.col("_main"), 1)).alias("ids_on_main"))
    return counts.join(on_main, on="topic", how="left").select(
        "topic", "messages", F.coalesce(F.col("ids"), F.lit(0)).cast("long").alias("ids"),
        F.coalesce(F.col("ids_on_main"), F.lit(0)).cast("long").alias("ids_on_main"))


def key_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids spelled in more than one letter case across valid messages."""
    v = distinct_message_ids(P.topic_archive(spark, folder), P.TOPIC).filter(F.col("key_status") == ids.VALID)
    g = v.groupBy("id_norm").agg(F.countDistinct("raw_id").alias("spellings"), F.count(F.lit(1)).alias("messages"))
    return g.filter(F.col("spellings") >= 2)


def undeclared_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level members of message objects that the 12-field record does not declare, with counts."""
    use_last_duplicate_json_key(spark)
    m = on_topic(P.topic_archive(spark, folder), P.TOPIC).select(*POSITION, utf8_text(F.col("value")).alias("t"))
    # Names are read before copies are removed, so no message body is shuffled.
    names = m.filter(object_variant(F.col("t")).isNotNull()).select(*POSITION, object_keys(F.col("t")).alias("names"))
    keys = names.dropDuplicates(POSITION).select(F.explode("names").alias("field"))
    undeclared = keys.filter(~F.col("field").isin(*P.RECORD_FIELDS))
    return undeclared.groupBy("field").agg(F.count(F.lit(1)).alias("messages"))


def field_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """For valid messages: per field of the record (id aside), how many are absent or JSON null."""
    v = P.valid_messages(spark, folder, P.RECORD_FIELDS)
    fields = [f for f in P.RECORD_FIELDS if f != "id"]
    agg = v.agg(F.count(F.lit(1)).alias("messages"),
                *[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in fields])
    stack = ", ".join(f"'{f}', `{f}`" for f in fields)
    return agg.select("messages", F.expr(f"stack({len(fields)}, {stack}) as (field, nulls)")).select(
        "field", "messages", F.col("nulls").cast("long").alias("nulls"))


def top_ids_by_messages(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most valid messages, ties to the smaller id."""
    v = P.valid_messages(spark, folder, ["id"])
    counts = v.groupBy(F.col("id_norm").alias("id")).agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("id").asc()).limit(k)
    # Ranking needs one ordered partition, which holds only the k rows kept by the distributed top-k.
    w = Window.orderBy(F.col("messages").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "messages")


def heavy_hitter_ids_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Ids carrying about ``share`` of the valid messages or more, with estimated counts.

    One pass fills a frequent-items sketch that tracks a fixed number of ids, whatever the input. Its counts
    are off by at most a fortieth of ``share`` of all messages, so ids from three quarters of ``share`` up are
    listed: none that reaches ``share`` is missed, and none below half of it appears.
    """
    tracked = int(140 / share)
    v = P.valid_messages(spark, folder, ["id"])
    sketch = v.agg(F.expr(f"approx_top_k(id_norm, {int(2 / share)}, {tracked})").alias("top"),
                   F.count(F.lit(1)).alias("total"))
    top = sketch.select("total", F.explode("top").alias("top"))
    return top.filter(F.col("top.count") >= 0.75 * share * F.col("total")).select(
        F.col("top.item").alias("id"), F.col("top.count").cast("double").alias("messages_est"))


def distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: exact distinct valid ids and messages."""
    v = P.valid_messages(spark, folder, ["id"])
    return v.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.countDistinct("id_norm").alias("users"), F.count(F.lit(1)).alias("messages"))


HLL_LG_K = 14  # 2^14 registers: about 0.8% relative error, exact in the sketch's list mode for small days


def distinct_users_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: estimated distinct valid ids from mergeable HLL sketches (repeats never change it)."""
    v = P.valid_messages(spark, folder, ["id"])
    return v.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("id_norm"), HLL_LG_K)).cast("double").alias("users_est"))


# Reference statements (DuckDB dialect) stating what the jobs above return, used to test them.
TOPIC_PARTITION_STATS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM profile_messages)
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min(timestamp) AS min_ts, max(timestamp) AS max_ts,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE key IS NOT NULL) AS keyed
FROM m GROUP BY 1, 2
"""

OFFSET_GAPS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset" FROM profile_messages),
n AS (SELECT topic, partition, "offset",
             lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM m)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS size
FROM n WHERE nxt > "offset" + 1
"""

CONSUMER_LAG_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset" FROM profile_messages WHERE topic = 'users_created'),
q AS (SELECT DISTINCT query_name FROM stream_commits),
p AS (SELECT partition, max("offset") + 1 AS log_end_offset FROM m GROUP BY 1),
c AS (SELECT query_name, partition, max(end_offset) AS committed_offset
      FROM stream_commits WHERE topic = 'users_created' GROUP BY 1, 2)
SELECT q.query_name, p.partition, c.committed_offset, p.log_end_offset,
       (SELECT count(*) FROM m WHERE m.partition = p.partition
          AND (c.committed_offset IS NULL OR m."offset" >= c.committed_offset)) AS lag_messages
FROM q CROSS JOIN p LEFT JOIN c ON c.query_name = q.query_name AND c.partition = p.partition
"""

CHECKPOINT_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT query_name, batch_id, topic, partition, end_offset FROM stream_commits),
b AS (SELECT query_name, batch_id, topic, partition, min(end_offset) AS lo, max(end_offset) AS hi,
             count(*) AS n FROM c GROUP BY ALL),
e AS (SELECT topic, partition, max("offset") + 1 AS log_end FROM profile_messages GROUP BY ALL)
SELECT b.query_name, b.batch_id, b.topic, b.partition, 'regressed' AS problem FROM b
WHERE EXISTS (SELECT 1 FROM c WHERE c.query_name = b.query_name AND c.topic = b.topic
              AND c.partition = b.partition AND c.batch_id < b.batch_id AND c.end_offset > b.lo)
UNION ALL
SELECT query_name, batch_id, topic, partition, 'conflict' FROM b WHERE n > 1
UNION ALL
SELECT b.query_name, b.batch_id, b.topic, b.partition, 'beyond_log'
FROM b LEFT JOIN e USING (topic, partition) WHERE e.log_end IS NULL OR b.hi > e.log_end
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", timestamp
           FROM profile_messages WHERE topic = 'users_created'),
s AS (SELECT partition, "offset", timestamp,
             max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM m)
SELECT partition, "offset", timestamp,
       CAST(floor((epoch_us(seen_max) - epoch_us(timestamp)) / 1000.0) AS BIGINT) AS lateness_ms
FROM s WHERE timestamp < seen_max - INTERVAL 10 MINUTE
"""

MICRO_BATCH_SIZES_SQL = """
WITH r AS (SELECT query_name, batch_id, topic, partition, max(end_offset) AS end_offset
           FROM stream_commits GROUP BY ALL),
w AS (SELECT query_name, batch_id, max(committed_at) AS committed_at FROM stream_commits GROUP BY ALL),
m AS (SELECT DISTINCT topic, partition, "offset" FROM profile_messages WHERE topic = 'users_created'),
f AS (SELECT topic, partition, min("offset") AS first_offset FROM m GROUP BY ALL),
g AS (SELECT r.*, coalesce(lag(r.end_offset) OVER (PARTITION BY r.query_name, r.topic, r.partition
                                                   ORDER BY r.batch_id), f.first_offset) AS start_offset
      FROM r LEFT JOIN f USING (topic, partition)),
c AS (SELECT g.query_name, g.batch_id, count(*) AS messages
      FROM g JOIN m ON m.topic = g.topic AND m.partition = g.partition
                   AND m."offset" >= g.start_offset AND m."offset" < g.end_offset
      WHERE g.topic = 'users_created' GROUP BY ALL)
SELECT w.query_name, w.batch_id, coalesce(c.messages, 0) AS messages, w.committed_at
FROM w LEFT JOIN c USING (query_name, batch_id)
"""
