"""Topic connectors: read, write and position a message log.

With a Kafka connector on the classpath the functions pass options straight to Spark's ``kafka`` source
and sink. Without one, a topic archive in Parquet with the same envelope columns stands in: offsets are
ordinary columns there, so starting positions become filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ingestflow.operators.messages import distinct_positions, on_topic

ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def sasl_options(bootstrap: str, username: str, password: str, mechanism: str = "PLAIN",
                 protocol: str = "SASL_SSL") -> dict[str, str]:
    """Client options for a SASL-secured broker. The login module follows the mechanism."""
    module = ("org.apache.kafka.common.security.plain.PlainLoginModule" if mechanism == "PLAIN"
              else "org.apache.kafka.common.security.scram.ScramLoginModule")
    user = username.replace("\\", "\\\\").replace('"', '\\"')
    pwd = password.replace("\\", "\\\\").replace('"', '\\"')
    return {
        "kafka.bootstrap.servers": bootstrap,
        "kafka.security.protocol": protocol,
        "kafka.sasl.mechanism": mechanism,
        "kafka.sasl.jaas.config": f'{module} required username="{user}" password="{pwd}";',
    }


# Producer settings of the profile producer: every record acknowledged by all replicas, idempotent,
# gzip-compressed, batched for 100 ms, at most 5 requests in flight.
RELIABLE_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "100",
    "kafka.max.in.flight.requests.per.connection": "5",
}


def kafka_starting_offsets(topic: str, offsets: Mapping[int, int] | str | None,
                           partitions: Iterable[int] | None = None) -> str:
    """``startingOffsets`` for Kafka: ``earliest`` when none are given, ``earliest``/``latest`` as given,
    else JSON with one offset per partition.

    Kafka's source refuses a list that leaves out a partition. ``partitions`` names all of the topic, and those
    without an offset start at their earliest (-2).
    """
    if not offsets:
        return "earliest"
    if isinstance(offsets, str):
        return offsets
    offsets = {**dict.fromkeys(partitions or (), -2), **offsets}
    inner = ", ".join(f'"{int(p)}": {int(o)}' for p, o in sorted(offsets.items()))
    return f'{{"{topic}": {{{inner}}}}}'


def from_offsets(starting: Mapping[int, int] | str | None) -> Column:
    """Filter for an archive: offset at least the partition's starting offset (all when none given).

    A start below the smallest offset still present simply starts there, as ``failOnDataLoss=false`` does.
    """
    if not starting or isinstance(starting, str):
        return F.lit(True)
    m = F.create_map(*[x for p, o in sorted(starting.items()) for x in (F.lit(int(p)), F.lit(int(o)))])
    return F.col("offset") >= F.coalesce(F.element_at(m, F.col("partition")), F.lit(-1).cast("long"))


def read_topic(spark: SparkSession, topic: str, path: str | None = None,
               starting_offsets: Mapping[int, int] | str | None = None,
               kafka_options: Mapping[str, str] | None = None, stream: bool = False,
               fail_on_data_loss: bool = True, partitions: Iterable[int] | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the given starting offsets (default earliest).

    ``partitions`` names all partitions of a Kafka topic; without it, a start from given offsets reads the topic
    from its earliest offset and leaves out what lies before them.

    With ``kafka_options`` this is Spark's Kafka source; otherwise ``path`` is a Parquet topic archive
    with the envelope columns. Batch reads of an archive return each position once. ``"latest"`` (Kafka
    streams only) starts at the end of the log; on an archive every landed file counts as arriving.
    """
    if kafka_options is not None:
        reader = spark.readStream if stream else spark.read
        listed = starting_offsets if partitions is not None or isinstance(starting_offsets, str) else None
        df = (reader.format("kafka").options(**kafka_options)
              .option("subscribe", topic)
              .option("startingOffsets", kafka_starting_offsets(topic, listed, partitions))
              .option("failOnDataLoss", str(fail_on_data_loss).lower())
              .load())
        return df.select(*[c.name for c in ENVELOPE_SCHEMA.fields]).filter(from_offsets(starting_offsets))
    if path is None:
        raise ValueError("read_topic needs kafka_options or the path of a topic archive")
    if stream:
        from ingestflow.sources.tables import stream_source_path
        df = (spark.readStream.schema(ENVELOPE_SCHEMA)
              .option("ignoreCorruptFiles", "false").option("ignoreMissingFiles", "false")
              .parquet(stream_source_path(path)))
        return on_topic(df, topic).filter(from_offsets(starting_offsets))
    df = spark.read.parquet(path)
    return distinct_positions(on_topic(df, topic).filter(from_offsets(starting_offsets))).select(
        *[c.name for c in ENVELOPE_SCHEMA.fields])


def write_topic(records: DataFrame, topic: str, path: str | None = None,
                kafka_options: Mapping[str, str] | None = None, mode: str = "append") -> None:
    """Publish each row's ``value`` (and ``key`` if present) as one message on ``topic``.

    With ``kafka_options`` rows go to Spark's Kafka sink with the reliable producer settings; otherwise
    they are appended to a Parquet topic archive, with the time of writing (no broker assigns partitions or
    offsets there). A ``partition`` column decides the partition of a message, and an archive keeps ``offset`` and
    ``timestamp`` columns as well.
    """
    given = ("key", "value", "partition") if kafka_options is not None else (
        "key", "value", "partition", "offset", "timestamp")
    cols = [c for c in given if c in records.columns]
    out = records.select(*cols, F.lit(topic).alias("topic"))
    if kafka_options is not None:
        opts = {**RELIABLE_PRODUCER_OPTIONS, **kafka_options}
        out.write.format("kafka").options(**opts).save()
        return
    if path is None:
        raise ValueError("write_topic needs kafka_options or the path of a topic archive")
    if "timestamp" not in cols:
        out = out.withColumn("timestamp", F.current_timestamp())
    out.write.mode(mode).parquet(path)
