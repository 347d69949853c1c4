"""Time expressions that are UTC by construction, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def hour_bucket(ts: Column) -> Column:
    """Whole hours since the epoch; a cheap ordered bucket for spreading one key's history."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down (so negative gaps round away from zero)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_MS)).cast("long")


def plus_seconds(ts: Column, seconds: int) -> Column:
    return ts + F.expr(f"INTERVAL {int(seconds)} SECONDS")
