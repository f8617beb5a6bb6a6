"""Timestamp arithmetic with microsecond precision, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    lit,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
)

from tablewright.functions.basics import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are rejected: they depend on the host time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt.isoformat()} needs a time zone")
    return dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(to_utc(dt) - _EPOCH)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds; the result may be negative or null."""
    return unix_micros(end) - unix_micros(start)


def epoch_minute(timestamp: Column | str) -> Column:
    """Convert a timestamp to minutes since the Unix epoch, rounded down."""
    return floor_div(unix_micros(timestamp), MICROS_PER_MINUTE)


def epoch_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to UTC days since the Unix epoch, rounded down."""
    return floor_div(unix_micros(timestamp), MICROS_PER_DAY)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(timestamp).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return trunc(utc_day(timestamp), "month")


def to_local_timestamp(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``time_zone``, as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ntz)
