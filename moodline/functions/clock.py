"""Timestamp arithmetic in Unix epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_microseconds(duration)} microseconds"


def floor_time(ts: Column | str, bucket_size: timedelta) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned bucket."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(to_microseconds(bucket_size))))


def shift_timestamp(
    ts: Column | str, step: timedelta, n_steps: Column | int = 1
) -> Column:
    """Shift ``ts`` by ``n_steps * step``."""
    return timestamp_micros(
        unix_micros(ts) + lit(to_microseconds(step)).cast("long") * n_steps
    )


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / to_microseconds(unit)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    epoch_days = unix_seconds(floor_time(ts, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))
