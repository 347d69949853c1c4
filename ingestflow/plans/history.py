"""Profile history and reconciliation between the stored user table and the topic.

Per id the events are its stored row and its valid messages. Ordered scans over one id's events run per
(id, block of events) so an id sent again and again by a monitoring producer is spread over many tasks
(see :mod:`ingestflow.operators.sequence`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions.time import utc_day
from ingestflow.operators.sequence import volume_blocks, with_position_and_next, with_previous
from ingestflow.plans import profiles as P
from ingestflow.session import ensure_rdd_checkpoints

C = P.CONTENT_FIELDS


def _same(a_prefix: str, b_prefix: str) -> F.Column:
    """All ten content fields equal, NULL equal to NULL."""
    return reduce(lambda x, y: x & y, [F.col(a_prefix + f).eqNullSafe(F.col(b_prefix + f)) for f in C])


def _message_events(spark: SparkSession, folder: str) -> DataFrame:
    v = P.valid_messages(spark, folder, P.STORED_FIELDS)
    return v.select(F.col("id_norm").alias("id"), F.col("timestamp").alias("t"), F.lit(1).alias("src"),
                    "partition", "offset", *C)


def _stored_events(spark: SparkSession, folder: str) -> DataFrame:
    u = P.stored_users(spark, folder)
    return u.select("id", F.col("written_at").alias("t"), F.lit(0).alias("src"),
                    F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), *C)


def table_vs_topic_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: ``only_table``, ``only_topic``, ``same`` (latest message equals the stored row) or ``differs``."""
    latest = P.latest_valid_records(spark, folder).select("id", *[F.col(f).alias("m_" + f) for f in C],
                                                           F.lit(True).alias("_on_topic"))
    stored = P.stored_users(spark, folder).select("id", *[F.col(f).alias("s_" + f) for f in C],
                                                  F.lit(True).alias("_stored"))
    j = stored.join(latest, on="id", how="full_outer")
    status = (F.when(F.col("_on_topic").isNull(), F.lit("only_table"))
              .when(F.col("_stored").isNull(), F.lit("only_topic"))
              .when(_same("s_", "m_"), F.lit("same")).otherwise(F.lit("differs")))
    return j.select("id", status.alias("status"))


def changed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Per content field: stored ids compared with their latest message, and how many would change."""
    latest = P.latest_valid_records(spark, folder).select("id", *[F.col(f).alias("m_" + f) for f in C])
    stored = P.stored_users(spark, folder).select("id", *[F.col(f).alias("s_" + f) for f in C])
    j = stored.join(latest, on="id", how="inner")
    agg = j.agg(F.count(F.lit(1)).alias("compared"),
                *[F.count(F.when(~F.col("s_" + f).eqNullSafe(F.col("m_" + f)), 1)).alias(f) for f in C])
    stack = ", ".join(f"'{f}', `{f}`" for f in C)
    return agg.select("compared", F.expr(f"stack({len(C)}, {stack}) as (field, changed)")).select(
        "field", F.col("compared").cast("long"), F.col("changed").cast("long"))


def profile_versions(spark: SparkSession, folder: str, block_rows: int = 100_000) -> DataFrame:
    """Every distinct successive version of each profile, with its validity interval.

    A profile with more than ``block_rows`` events is scanned in blocks of about that size, by several tasks.

    Events (the stored row at ``written_at``, then each valid message) are ordered by (time, stored
    first, partition, offset); an event equal to the one before starts no version.
    """
    ensure_rdd_checkpoints(spark)
    ev = _stored_events(spark, folder).unionByName(_message_events(spark, folder))
    # Each ordered scan reads its input twice (rows and per-block summaries); checkpointing the events
    # and the version starts in the shared folder keeps the messages from being decoded again and the
    # plans small, and a lost executor replays from the checkpoint.
    ev = volume_blocks(ev.checkpoint(), ["id"], "t", "_b", block_rows)
    order = ["t", "src", "partition", "offset"]
    prev = with_previous(ev, ["id"], "_b", order, C, prefix="p_")
    starts = prev.filter(~F.col("has_prev") | ~_same("", "p_")).select("id", "_b", *order, *C).checkpoint()
    closed = with_position_and_next(starts, ["id"], "_b", order, ["t"], out="version", prefix="next_")
    return closed.select("id", "version", F.col("t").alias("valid_from"), F.col("next_t").alias("valid_to"), *C)


def profile_changes_per_day(spark: SparkSession, folder: str, block_rows: int = 100_000) -> DataFrame:
    """Per UTC day: ids that arrived new on the topic and ids whose content changed.

    The state before an id's first message is its stored row, if any; later states are its messages in
    (timestamp, partition, offset) order.
    """
    ensure_rdd_checkpoints(spark)
    stored = _stored_events(spark, folder).withColumn("_b", F.lit(-1).cast("long"))
    msgs = volume_blocks(_message_events(spark, folder).checkpoint(), ["id"], "t", "_b", block_rows)
    ev = stored.unionByName(msgs)
    order = ["src", "t", "partition", "offset"]
    prev = with_previous(ev, ["id"], "_b", order, C, prefix="p_")
    m = prev.filter(F.col("src") == 1)
    new = ~F.col("has_prev")
    changed = F.col("has_prev") & ~_same("", "p_")
    day = utc_day(F.col("t")).alias("day")
    agg = m.groupBy(day).agg(
        F.countDistinct(F.when(new, F.col("id"))).alias("new_ids"),
        F.countDistinct(F.when(changed, F.col("id"))).alias("changed_ids"))
    return agg.filter((F.col("new_ids") > 0) | (F.col("changed_ids") > 0))
