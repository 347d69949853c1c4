"""Generic streaming jobs: checkpointed incremental loads, keyed-table sinks and time-bounded ingests."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from ingestflow.streaming import runner

Transform = Callable[[DataFrame], DataFrame]


def incremental_load(source: DataFrame, transform: Transform | None, sink: Callable[[DataFrame, int], None],
                     checkpoint: str) -> None:
    """Load what the source holds past ``checkpoint``: the first run takes the whole backlog, a restart
    only what arrived since the last committed micro-batch, a rerun with nothing new adds nothing.
    ``transform`` (optional) shapes the stream before ``sink`` sees each micro-batch."""
    stream = transform(source) if transform is not None else source
    runner.run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)


def keyed_change_log(path: str, key: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink appending each batch's rows, reduced to the latest per key, to a change log.

    Reading the log through :func:`ingestflow.operators.tables.latest_by_key` (by ``order``) gives the
    keyed table; a replayed batch keeps its already committed folder, so the table never holds a row twice.
    """
    from ingestflow.operators.tables import latest_by_key

    def sink(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(latest_by_key(batch, list(key), list(order)), path, batch_id)

    return sink


def write_keyed_stream(stream: DataFrame, checkpoint: str, key: Sequence[str], order: Sequence[str],
                       path: str | None = None, format: str | None = None,
                       options: Mapping[str, str] | None = None):
    """Write a stream into a table keyed by ``key``.

    With ``format`` (a keyed store's connector, such as ``org.apache.spark.sql.cassandra`` with
    ``keyspace`` and ``table`` options) each micro-batch is appended and the store's primary key makes the
    write an upsert. Otherwise ``path`` receives a change log read as the current table by the latest row
    per key. Returns the started query.
    """
    if format is not None:
        writer = stream.writeStream.format(format).options(**(options or {})).outputMode("append")
        return runner.start(writer, checkpoint, available_now=False)
    if path is None:
        raise ValueError("write_keyed_stream needs a keyed store format or a change-log path")
    writer = stream.writeStream.foreachBatch(keyed_change_log(path, key, order))
    return runner.start(writer, checkpoint, available_now=False)


def bounded_ingest(source: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, seconds: float,
                   clock: Callable[[], float] = time.monotonic) -> bool:
    """Move records into ``sink`` until the source is drained or ``seconds`` have passed; true when drained.

    Time is checked before each micro-batch is taken up, counted from the first one. One that comes too late is
    left uncommitted, and the next call with the same ``checkpoint`` begins with it: none is skipped or
    repeated. Limit the source's batches (``maxFilesPerTrigger``) to keep runs close to their budget.
    """
    began: list[float] = []
    late: list[int] = []

    def admit(batch: DataFrame, batch_id: int) -> None:
        now = clock()
        began.append(now)
        if len(began) > 1 and now - began[0] >= seconds:
            late.append(batch_id)
            raise TimeoutError(f"the run's {seconds} seconds are spent")
        sink(batch, batch_id)

    try:
        runner.run_to_end(source.writeStream.foreachBatch(admit), checkpoint)
    except StreamingQueryException:
        if not late:
            raise
    return not late
