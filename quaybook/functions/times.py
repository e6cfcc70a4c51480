"""Timestamp, date and duration helpers. All use UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    return datetime.now(UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date. A cast to date would use the session time zone."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to whole seconds, truncating toward zero."""
    return call_function("div", micros, lit(MICROS_PER_SECOND))


def rounded_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from `start` to `end` in whole seconds, rounding half away from zero."""
    return micros_to_seconds(F.round(micros_between(start, end), -6))
