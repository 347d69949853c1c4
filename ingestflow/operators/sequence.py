"""Ordered scans within a key that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a key holding a
third of the data becomes a third of the job on one core. Here each key's rows are also cut into ordered
buckets (for example the hour of the event, or the offset divided by a block size):

1. the window runs per ``(key, bucket)``, which spreads a hot key over many tasks;
2. each ``(key, bucket)`` is summarised to one row (its last row, first row, count or max);
3. a window over the summaries of one key (one row per bucket, so small) carries values across buckets;
4. the carried values join back on ``(key, bucket)``, which is already how the rows are partitioned.

``bucket`` must never decrease along ``order`` within a key. The order must be total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def volume_blocks(df: DataFrame, keys: Sequence[str], position: str, out: str, rows: int = 100_000) -> DataFrame:
    """Add ``out``, a block number that grows along ``position`` within a key and changes about every ``rows`` rows.

    A key's borders are quantiles of its own positions, so one with most rows in a short span is cut as evenly as
    any other. Keys with fewer rows are one block. Rows with equal positions share a block.
    """
    most = 1000  # borders of one key
    parts = F.least(F.ceil(F.col("_n") / rows), F.lit(most)).cast("int")
    grid = [i / most for i in range(1, most)]
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows)
    held = df.select(*keys, position).join(hot, list(keys)).groupBy(*keys, "_n").agg(
        F.percentile_approx(position, grid, 10 * most).alias("_grid"))
    borders = held.select(*keys, F.array_distinct(F.transform(
        F.sequence(F.lit(1), parts - 1), lambda i: F.get("_grid", F.floor(i * most / parts).cast("int") - 1))).alias("_borders"))
    passed = F.size(F.filter("_borders", lambda b: b <= F.col(position)))
    return df.join(borders, list(keys), "left").select(*df.columns, F.coalesce(F.when(
        F.col("_borders").isNotNull(), passed), F.lit(0)).cast("long").alias(out))


def with_previous(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                  values: Sequence[str], prefix: str = "prev_", flag: str = "has_prev") -> DataFrame:
    """Add ``prefix + v`` (the values of the row just before, within the key) and ``flag``."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    inner = df.select(
        "*", *[F.lag(v).over(w).alias(prefix + v) for v in values], (F.row_number().over(w) > 1).alias("_inner"))
    last = inner.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order))).alias("_last"))
    carry = last.select(*part, F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_carry"))
    j = inner.join(carry, on=part, how="left")
    prev = [F.when(F.col("_inner"), F.col(prefix + v)).otherwise(F.col("_carry")[v]).alias(prefix + v)
            for v in values]
    return j.select(*df.columns, *prev, (F.col("_inner") | F.col("_carry").isNotNull()).alias(flag))


def with_next(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
              values: Sequence[str], prefix: str = "next_", flag: str = "has_next") -> DataFrame:
    """Add ``prefix + v`` (the values of the row just after, within the key) and ``flag``."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*part))
    inner = df.select(
        "*", *[F.lead(v).over(w).alias(prefix + v) for v in values],
        (F.row_number().over(w) < cnt).alias("_inner"))
    first = inner.groupBy(*part).agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order))).alias("_first"))
    carry = first.select(*part, F.lead("_first").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_carry"))
    j = inner.join(carry, on=part, how="left")
    nxt = [F.when(F.col("_inner"), F.col(prefix + v)).otherwise(F.col("_carry")[v]).alias(prefix + v)
           for v in values]
    return j.select(*df.columns, *nxt, (F.col("_inner") | F.col("_carry").isNotNull()).alias(flag))


def with_running_count(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                       out: str) -> DataFrame:
    """Add ``out``: the 1-based position of the row within its key."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    inner = df.select("*", F.row_number().over(w).alias("_rn"))
    sizes = inner.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.select(*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    j = inner.join(carry, on=part, how="left")
    return j.select(*df.columns, (F.col("_rn") + F.col("_carry")).cast("long").alias(out))


def count_below(df: DataFrame, keys: Sequence[str], position: str, points: DataFrame, out: str,
                block: int = 1 << 20) -> DataFrame:
    """``points`` (the keys and ``position``, distinct) with ``out``: the number of rows of ``df`` below each, within its key.

    Rows and points are merged into one order and counted per block of ``block`` positions, and blocks carry their
    sums on. So any number of points costs one pass over the rows.
    """
    columns = [*keys, position]
    merged = df.select(*columns, F.lit(1).alias("_row")).unionByName(points.select(*columns, F.lit(0).alias("_row"))).withColumn(
        "_block", F.floor(F.col(position) / block))
    sizes = merged.groupBy(*keys, "_block").agg(F.sum("_row").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.select(*keys, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    # At equal positions the point comes first: a row there is not below it.
    inside = Window.partitionBy(*keys, "_block").orderBy(position, "_row").rowsBetween(Window.unboundedPreceding, 0)
    counted = merged.withColumn("_inner", F.sum("_row").over(inside)).filter("_row = 0")
    return counted.join(carry, [*keys, "_block"]).select(*columns, (F.col("_inner") + F.col("_carry")).alias(out))


def with_max_before(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                    value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly before this one within the key."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.select("*", F.max(value).over(w).alias("_inner_max"))
    tops = inner.groupBy(*part).agg(F.max(value).alias("_top"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*part, F.max("_top").over(before).alias("_carry"))
    j = inner.join(carry, on=part, how="left")
    return j.select(*df.columns, F.greatest(F.col("_inner_max"), F.col("_carry")).alias(out))


def assign_to_ranges(points: DataFrame, ranges: DataFrame, keys: Sequence[str], point: str,
                     start: str, end: str, payload: Sequence[str], block: int = 1 << 20) -> DataFrame:
    """Match each point to the range ``[start, end)`` of the same keys that holds it (an as-of lookup).

    Ranges of one key must not overlap (empty ranges are allowed). Points and range starts are merged into
    one ordered sequence per key, cut into blocks of ``block`` positions, and each point takes the latest
    range start at or before it: no point is compared with every range, and a key with most of the points
    still spreads over its blocks. Returns the point columns plus ``payload`` (NULL when no range holds it).
    """
    pcols = [c for c in points.columns]
    p = points.select(*[F.col(c) for c in pcols], F.col(point).alias("_pos"), F.lit(1).alias("_kind"),
                      F.lit(None).alias("_range"))
    rng_struct = F.struct(F.col(start).alias("s"), F.col(end).alias("e"), *[F.col(c) for c in payload])
    r = ranges.select(*[(F.col(c) if c in keys else F.lit(None).cast(points.schema[c].dataType)).alias(c)
                        for c in pcols],
                      F.col(start).alias("_pos"), F.lit(0).alias("_kind"), rng_struct.alias("_range"))
    p = p.withColumn("_range", F.lit(None).cast(r.schema["_range"].dataType))
    u = p.unionByName(r).withColumn("_block", F.floor(F.col("_pos") / F.lit(block)))
    scanned = with_max_before(u, keys, "_block", ["_pos", "_kind"], "_range", "_cover")
    hit = F.col("_cover").isNotNull() & (F.col("_pos") < F.col("_cover.e"))
    return scanned.filter(F.col("_kind") == 1).select(
        *pcols, *[F.when(hit, F.col("_cover")[c]).alias(c) for c in payload])


def with_position_and_next(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                           values: Sequence[str], out: str = "position", prefix: str = "next_",
                           flag: str = "has_next") -> DataFrame:
    """Add ``out`` (1-based position within the key) and the values of the next row, in one scan."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    inner = df.select(
        "*", *[F.lead(v).over(w).alias(prefix + v) for v in values],
        F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_n"))
    summary = inner.groupBy(*part).agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*_cols(order))).alias("_first"),
        F.count(F.lit(1)).alias("_size"))
    wk = Window.partitionBy(*keys).orderBy(bucket)
    carry = summary.select(
        *part, F.lead("_first").over(wk).alias("_carry"),
        F.coalesce(F.sum("_size").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    j = inner.join(carry, on=part, how="left")
    last_in_block = F.col("_rn") == F.col("_n")
    nxt = [F.when(last_in_block, F.col("_carry")[v]).otherwise(F.col(prefix + v)).alias(prefix + v) for v in values]
    return j.select(*df.columns, (F.col("_rn") + F.col("_before")).cast("int").alias(out), *nxt,
                    (~last_in_block | F.col("_carry").isNotNull()).alias(flag))
