"""Hand each position of a topic on once, remembering seen offsets as intervals.

Streaming ``dropDuplicates`` keeps one state entry for every message ever read. The offsets of a partition mostly
follow one another, so the offsets seen so far are few intervals: what is remembered grows with the gaps between
them, not with the messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestflow.operators.messages import POSITION
from ingestflow.operators.sequence import assign_to_ranges
from ingestflow.streaming import runner

_PARTITION = ("topic", "partition")


def offset_intervals(messages: DataFrame, block: int = 1 << 20) -> DataFrame:
    """The runs of consecutive offsets in ``messages``, as ``topic``, ``partition``, ``first`` and ``end`` (exclusive).

    Runs are cut every ``block`` offsets, so that a partition with most of the messages is spread over many tasks;
    :func:`merge_intervals` joins them.
    """
    places = messages.select(*POSITION, F.floor(F.col("offset") / block).alias("_block")).distinct()
    rank = F.row_number().over(Window.partitionBy(*_PARTITION, "_block").orderBy("offset"))
    runs = places.withColumn("_run", F.col("offset") - rank).groupBy(*_PARTITION, "_block", "_run")
    return runs.agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end")).drop("_block", "_run")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """``intervals`` with those of one partition joined that touch or overlap."""
    order = Window.partitionBy(*_PARTITION).orderBy("first", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = intervals.withColumn("_begins", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    numbered = begins.withColumn("_group", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*_PARTITION, "_group").agg(
        F.min("first").alias("first"), F.max("end").alias("end")).drop("_group")


def once_per_offset(sink: Callable[[DataFrame, int], None], path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that passes ``sink`` only the positions that no earlier row or batch held.

    ``path`` keeps the intervals seen up to each batch. A batch replayed after a failure is compared with those of
    the batches before it, so ``sink`` gets the same rows again and must write a batch once, as
    :func:`ingestflow.streaming.runner.write_batch` does.
    """

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        fresh, intervals = batch.dropDuplicates(POSITION), offset_intervals(batch)
        folders = {runner.batch_of(f): f for f in runner.committed(batch.sparkSession, f"{path}/{runner.BATCH}=*")}
        before = max((b for b in folders if b < batch_id), default=None)
        if before is not None:
            seen = batch.sparkSession.read.parquet(folders[before])
            places = assign_to_ranges(fresh.select(*POSITION), seen, _PARTITION, "offset", "first", "end", ["end"])
            fresh = fresh.join(places.filter("end is null"), list(POSITION), "left_semi")
            intervals = intervals.unionByName(seen)
        sink(fresh, batch_id)
        runner.write_batch(merge_intervals(intervals), path, batch_id)

    return pass_on
