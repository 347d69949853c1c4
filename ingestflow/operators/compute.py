"""Evaluate costly expressions once per row.

Catalyst pushes a filter below the projection that defines its columns and inlines their expressions,
so a filter on a field parsed out of JSON would parse the JSON again for the filter (and once more for
every other use). Columns produced by a generator are attributes of the generator's output: nothing is
inlined past it, and the expression runs exactly once per row, still inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each computed once per row and never re-inlined by the optimizer."""
    one_row = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(one_row))


def spread(df: DataFrame, keys: Sequence[str] = (), min_partitions: int | None = None) -> DataFrame:
    """Spread a coarse input over the available cores before CPU-heavy per-row work.

    A table stored as one large row group is read by one task; JSON parsing after it would run on one
    core. Inputs already split at least as finely as the default parallelism (any large table) are left
    as they are, so this never adds a shuffle where the scan is already parallel. With ``keys`` the rows
    are hash-partitioned by them, which a later grouping on the same keys reuses instead of shuffling.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:  # sessions without RDD access (Spark Connect): leave as is
        return df
    if have >= want:
        return df
    return df.repartition(want, *keys) if keys else df.repartition(want)


def bounded_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast ``df`` only after counting it: a side proven small is shipped to every task; a larger
    one falls back to a shuffle join, where adaptive execution splits skewed partitions."""
    return F.broadcast(df) if df.count() <= max_rows else df
