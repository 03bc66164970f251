"""Helpers for timestamps, durations and calendar periods. Naive timestamps are treated as UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

# A datetime, an ISO 8601 string, or Unix epoch seconds.
Instant = datetime | str | int | float

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


def to_utc(value: Instant) -> datetime:
    """Convert an instant to a UTC datetime, regardless of the system time zone."""
    if isinstance(value, int | float):
        return EPOCH + timedelta(seconds=value)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_utc_or_now(value: Instant | None) -> datetime:
    """Convert an instant to a UTC datetime, defaulting to the current time."""
    return datetime.now(UTC) if value is None else to_utc(value)


def instant(value: Instant) -> Column:
    """Convert an instant to a timestamp literal."""
    return lit(to_utc(value))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def collect_timestamp(df: DataFrame) -> datetime | None:
    """Collect the timestamp from a single-row, single-column DataFrame as a UTC datetime."""
    epoch_micros = df.select(unix_micros(df.columns[0])).first()[0]
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from start to end, truncating both to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from start to end, rounded down (e.g. -30 minutes gives -1)."""
    return floor(seconds_between(start, end) / SECONDS_PER_HOUR)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp, "month")


def period_start(timestamp: Column | str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of the given width."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(width)))
    )
