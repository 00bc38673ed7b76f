"""Arithmetic on naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, date_sub, expr, floor, weekday

# A fixed datetime, or the name of a column holding a per-row timestamp.
TimestampLike = datetime | str

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def to_timestamp_column(timestamp: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` column for a datetime or a column name."""
    if isinstance(timestamp, str):
        return col(timestamp)
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    origin = datetime.min
    return (timestamp - to_timestamp_column(origin)).cast("long") - (
        EPOCH - origin
    ) // timedelta(seconds=1)


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(epoch_seconds(timestamp) / bucket_width.total_seconds())


def run_date() -> Column:
    """Return the run date of an audit row."""
    return col("run_at").cast("date").alias("run_date")


def start_of_day(day: Column) -> Column:
    """Return the midnight timestamp at the start of the date."""
    return day.cast("timestamp_ntz")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(day, weekday(day))


def ceil_to_date(timestamp: Column) -> Column:
    """Return the date of the first midnight at or after the timestamp."""
    return date_add((timestamp - MICROSECOND).cast("date"), 1)
