"""Date and time arithmetic in UTC.

Spark's built-in ``hour``, ``to_date`` and ``date_trunc`` use the session time zone. These helpers
operate on epoch values instead, so their results are independent of the session.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return F.lit(as_utc(dt))


def slot_of(time: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-long bucket containing ``time``, from the epoch."""
    return F.floor(F.unix_seconds(time) / seconds)


def to_utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(slot_of(time, SECONDS_PER_DAY).cast("int"))


def month_of(time: Column | str) -> Column:
    """Return the first day of the UTC month containing ``time``."""
    return F.trunc(to_utc_date(time), "month")


def to_utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(slot_of(time, SECONDS_PER_HOUR), 24)


def hour_start(time: Column | str) -> Column:
    return F.timestamp_seconds(slot_of(time, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def month_end(month: Column | str) -> Column:
    """Return 23:59:59.000000 UTC on the last day of the month, given its first day."""
    return F.timestamp_seconds(
        F.unix_date(F.add_months(month, 1)).cast("long") * SECONDS_PER_DAY - 1
    )


def add_micros(time: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded duration in minutes, negative if ``end`` precedes ``start``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def sum_minutes(start: Column | str, end: Column | str) -> Column:
    """Aggregate the total duration in minutes, summing exactly so row order has no effect."""
    total_micros = F.sum(micros_between(start, end).cast("decimal(28,0)"))
    return total_micros.cast("double") / MICROS_PER_MINUTE
