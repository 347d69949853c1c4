"""Structured Streaming runners: checkpointed runs, idempotent per-batch sinks and upsert logs.

Every query keeps its offsets in a checkpoint folder, so a restart continues after the last committed
micro-batch and a rerun with no new input adds nothing. Sinks written from ``foreachBatch`` own one folder
per batch id and write it once, so a batch replayed after a failure neither adds a second copy nor
deletes anything.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a query on ``checkpoint``: drain what is available now, or run on a processing-time trigger."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, commit it to ``checkpoint`` and stop; re-raise a query failure."""
    q = start(writer, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_for(writer: DataStreamWriter, checkpoint: str, seconds: float,
            processing_time: str | None = None) -> None:
    """Run a continuous query for ``seconds`` of wall time, then stop it (a time-bounded run)."""
    q = start(writer, checkpoint, available_now=False, processing_time=processing_time)
    q.awaitTermination(seconds)
    q.stop()
    if q.exception() is not None:
        raise q.exception()


def run_together(writers: Mapping[str, DataStreamWriter], seconds: float) -> None:
    """Run one query per checkpoint side by side for ``seconds``, then stop all; re-raise the first failure."""
    queries = [start(writer, checkpoint, available_now=False) for checkpoint, writer in writers.items()]
    end = time.monotonic() + seconds
    try:
        while time.monotonic() < end and all(q.isActive for q in queries):
            time.sleep(min(0.2, seconds))
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={int(batch_id)}"


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """``path`` and the file system that holds it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``, as a note that a step was reached."""
    location, files = _hadoop(spark, path)
    files.create(location, True).close()


def marked(spark: SparkSession, path: str) -> bool:
    location, files = _hadoop(spark, path)
    return files.exists(location)


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """The finished output of every :func:`write_once` folder that ``pattern`` matches, one path for each.

    An attempt counts from the moment its marker exists, which is written after all its files are in place:
    ``_FINISHED`` by :func:`write_once`, or ``_SUCCESS`` by Spark, which clusters can turn off. Should two attempts
    of a folder have finished, the earlier one counts.
    """
    marks, files = _hadoop(spark, f"{pattern}/attempt-*/_{{FINISHED,SUCCESS}}")
    found = files.globStatus(marks) or []
    first: dict[str, tuple[int, str]] = {}
    for mark in found:
        attempt = mark.getPath().getParent()
        entry = (mark.getModificationTime(), attempt.toString())
        folder = attempt.getParent().toString()
        first[folder] = min(entry, first.get(folder, entry))
    return [path for _, path in first.values()]


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` under ``path`` unless an earlier attempt finished there.

    A micro-batch replayed after a failure keeps what was finished (the same records, with the same ids).
    What a crashed attempt left behind stays in its own folder, is never read, and is written anew in full.
    """
    if not committed(df.sparkSession, path):
        attempt = f"{path}/attempt-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(attempt)
        mark(df.sparkSession, f"{attempt}/_FINISHED")


def read_once(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`write_once` finished under ``path``."""
    return spark.read.parquet(*committed(spark, path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, once."""
    write_once(df, batch_folder(path, batch_id))


def batch_of(path: str) -> int:
    """The batch id in the path of a batch's folder."""
    return int(path.rsplit(f"{BATCH}=", 1)[1].split("/")[0])


def read_batches(spark: SparkSession, path: str, schema: StructType, after: int = -1) -> DataFrame:
    """The batches under ``path`` above ``after`` (default: all) with their ``batch_id``; empty if there is none."""
    full = StructType(schema.fields + [StructField(BATCH, LongType())])
    folders = [f for f in committed(spark, f"{path}/{BATCH}=*") if batch_of(f) > after]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*folders)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder under ``path`` and read it back; earlier snapshots stay."""
    folder = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def last_batch(spark: SparkSession, path: str) -> int:
    """The greatest batch id finished under ``path``, or -1 before the first."""
    return max(map(batch_of, committed(spark, f"{path}/{BATCH}=*")), default=-1)


def upsert_log(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that appends each batch's changed rows to an upsert log at ``path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch) if prepare else batch, path, batch_id)

    return sink


def read_upsert_log(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current value per key of an upsert log: the row of the latest batch that wrote the key."""
    from ingestflow.operators.tables import latest_by_key

    log = read_batches(spark, path, schema)
    return latest_by_key(log, keys, [BATCH], columns=[*keys, *[f.name for f in schema.fields if f.name not in keys]])


def appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a sink written with :func:`write_batch`, without the batch column."""
    return read_batches(spark, path, schema).drop(BATCH)


def file_sink(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """Append-only Parquet file sink; exactly-once through the sink's own metadata log."""
    w = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w
