"""Message steps: positions on a topic, JSON encode and decode, inspection and delivery reports.

Messages carry the envelope of a Kafka source: ``key, value, topic, partition, offset, timestamp,
timestampType``. A position ``(topic, partition, offset)`` identifies a message; archives can hold exact
copies of a row, which count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.functions import ids
from ingestflow.functions.json import fields_parser, parsed_is_object, single_json_value, utf8_text
from ingestflow.operators.compute import evaluate_once
from ingestflow.operators.records import expand_struct

POSITION = ["topic", "partition", "offset"]
ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
ORDER = ["timestamp", "partition", "offset"]  # total order of arrivals used for "latest" and "first"


def on_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    """Messages of one topic (exact name); all topics when ``topic`` is None."""
    return messages if topic is None else messages.filter(F.col("topic") == F.lit(topic))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per position; exact envelope copies count once."""
    return messages.dropDuplicates(POSITION)


def topic_messages(messages: DataFrame, topic: str | None) -> DataFrame:
    """Distinct messages of ``topic``: the filter reaches the scan, the de-duplication shuffles once."""
    return distinct_positions(on_topic(messages, topic))


def decode_json(messages: DataFrame, fields: Sequence[str], value: str = "value",
                parsed: str = "parsed", keep: Sequence[str] | None = None) -> DataFrame:
    """Parse each value as UTF-8 JSON against a flat all-string schema and lift the fields to columns.

    ``parsed`` is true when the value is valid UTF-8 holding one strict JSON object; then each field
    takes the member of exactly that name (last one if repeated; absent or JSON null gives NULL; numbers
    give their decimal text). Undeclared members are dropped. When ``parsed`` is false all fields are NULL.
    """
    keep = [c for c in messages.columns if c not in fields] if keep is None else list(keep)
    # Each costly step runs once per message: the UTF-8 check, then the parse and the strictness check.
    staged = evaluate_once(messages.select(*[F.col(c) for c in keep], F.col(value).alias("_value")),
                           {"_text": utf8_text(F.col("_value"))})
    staged = evaluate_once(staged, {"_raw": fields_parser(F.col("_text"), fields),
                                    "_single": single_json_value(F.col("_text"))})
    ok = parsed_is_object(F.col("_text"), F.col("_raw"), F.col("_single"))
    struct = F.when(ok, F.struct(*[F.col("_raw")[f].alias(f) for f in fields]))
    return expand_struct(staged.select(*keep, ok.alias(parsed), struct.alias("_fields")), "_fields",
                         keep=[*keep, parsed])


def message_ids(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``raw_id`` (the ``id`` member of the value as text, when the value is one JSON object),
    ``key_status`` and ``id_norm`` (lower-case id for valid keys)."""
    out = decode_json(messages, ["id"], value=value, parsed="_is_object")
    out = out.withColumnRenamed("id", "raw_id").drop("_is_object")
    return out.withColumn("key_status", ids.key_status(F.col("raw_id"))).withColumn(
        "id_norm", ids.normalized_key(F.col("raw_id")))


def distinct_message_ids(messages: DataFrame, topic: str | None) -> DataFrame:
    """``message_ids`` of the distinct messages of ``topic``, without their payload: ids are read before copies
    are removed, so the shuffle carries no message bodies."""
    return distinct_positions(message_ids(on_topic(messages, topic)).drop("value", "key"))


def encode_json(df: DataFrame, columns: Sequence[str], out: str = "value",
                keep: Sequence[str] = (), as_binary: bool = True) -> DataFrame:
    """Serialise ``columns`` as one JSON object per row, null fields kept as JSON null."""
    payload = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    if as_binary:
        payload = payload.cast("binary")
    return df.select(*[F.col(k) for k in keep], payload.alias(out))


def inspect_topic(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """``topic, partition, offset, value_text, valid_utf8`` of each message.

    ``value_text`` is NULL when the value is NULL or not UTF-8; ``valid_utf8`` is false only in the second
    case (a NULL value holds no invalid bytes).
    """
    text = F.col("value").cast("string")
    valid = F.coalesce(F.is_valid_utf8(text), F.col("value").isNull())
    return on_topic(messages, topic).select(
        "topic", "partition", "offset",
        F.when(valid, text).alias("value_text"),
        valid.alias("valid_utf8"),
    )


def first_arrivals(messages: DataFrame, key: Column, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Per ``(by..., key)``, the earliest message by (timestamp, partition, offset).

    The aggregate reduces every key inside each map task before the shuffle, so a key carried by a large
    share of the messages still leaves one row per task.
    """
    k = messages.select(*by, key.alias("_key"), *ORDER).filter(F.col("_key").isNotNull())
    first = F.min(F.struct(*[F.col(c) for c in ORDER]))
    return k.groupBy(*by, "_key").agg(first.alias("_first")).select(
        *by, "_key",
        F.col("_first.timestamp").alias("arrived_at"),
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
    )


def delivery_report(sent: DataFrame, arrived: DataFrame, sent_key: str = "profile_id",
                    error: str = "error", keep: Sequence[str] = ("attempt_id",)) -> DataFrame:
    """For each sent record: ``failed`` when the hand-over raised, ``delivered`` when it reached the topic
    (with the partition and offset of its first arrival), else ``missing``.

    ``arrived`` is the output of :func:`first_arrivals` keyed by the lower-case record id.
    """
    s = sent.withColumn("_key", F.lower(F.col(sent_key)))
    j = s.join(arrived, on=["topic", "_key"], how="left")
    delivered = F.col(error).isNull() & F.col("arrived_at").isNotNull()
    status = F.when(F.col(error).isNotNull(), F.lit("failed")).when(delivered, F.lit("delivered")).otherwise(
        F.lit("missing"))
    return j.select(
        *keep, F.col(sent_key), status.alias("status"),
        F.when(delivered, F.col("partition")).alias("partition"),
        F.when(delivered, F.col("offset")).alias("offset"),
    )
