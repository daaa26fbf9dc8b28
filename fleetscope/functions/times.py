"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    unix_micros,
    unix_seconds,
)

from fleetscope.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket_index(ts: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``ts``."""
    return floor(unix_seconds(ts) / bucket_seconds)


def time_bucket_start(ts: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Return the start of the epoch-aligned time bucket containing ``ts``."""
    return timestamp_seconds(time_bucket_index(ts, bucket_seconds) * bucket_seconds)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def utc_text(ts: ColumnOrName) -> Column:
    """Format ``ts`` as ISO 8601 in UTC with second precision, such as ``2024-03-01T09:30:00+00:00``."""
    return to_csv(
        struct(ts), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx"}
    )


def shift_timestamp(ts: ColumnOrName, seconds: int = 0, micros: int = 0) -> Column:
    """Shift ``ts`` by an exact duration."""
    return timestamp_micros(unix_micros(ts) + (seconds * MICROS_PER_SECOND + micros))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end))
