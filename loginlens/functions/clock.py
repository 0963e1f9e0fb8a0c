"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business hours run from 06:00 (inclusive) to 22:00 (exclusive).
BUSINESS_START_HOUR = 6
BUSINESS_END_HOUR = 22

_EPOCH = "1970-01-01 00:00:00"


def timestamp_literal(value: datetime | str | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return F.expr(f"INTERVAL {count} MINUTES")


def to_calendar_date(ts: str = "ts") -> Column:
    """Cast the timestamp to a date."""
    return F.col(ts).cast("date")


def minute_of_day(ts: str = "ts") -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(ts) * 60 + F.minute(ts)


def login_hour(ts: str = "ts") -> Column:
    """Return the fractional hour of day, ignoring seconds: 14:30:59 becomes 14.5."""
    return F.hour(ts) + F.minute(ts) / 60


def is_off_hours(ts: str = "ts") -> Column:
    """Return whether the timestamp falls outside business hours."""
    return (F.hour(ts) < BUSINESS_START_HOUR) | (F.hour(ts) >= BUSINESS_END_HOUR)


def floor_to_minutes(step: int, ts: str = "ts") -> Column:
    """Round ``ts`` down to a multiple of ``step`` minutes since midnight."""
    elapsed = minute_of_day(ts)
    return to_calendar_date(ts).cast("timestamp_ntz") + minutes(1) * (
        elapsed - elapsed % step
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return _exact_seconds(start, end).cast("double")


def ntz_to_utc(ts: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. Watermarks require the ``timestamp`` type."""
    return F.timestamp_seconds(_exact_seconds(timestamp_literal(_EPOCH), ts))


def utc_to_ntz(instant: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. Inverse of :func:`ntz_to_utc`."""
    return timestamp_literal(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        instant
    )


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
