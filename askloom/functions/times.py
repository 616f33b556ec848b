"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    try_add,
    try_multiply,
    unix_micros,
)

from askloom.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor(unix_micros(timestamp) / (24 * _MICROS_PER_HOUR))
    return date_from_unix_date(days.cast("int"))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _MICROS_PER_HOUR))


def epoch_to_timestamp(seconds: ColumnOrName, nanos: ColumnOrName) -> Column:
    """Convert epoch seconds and nanos to a microsecond timestamp; null on null seconds or overflow."""
    micros = floor(coalesce(nanos, lit(0)) / 1000)
    return timestamp_micros(
        try_add(try_multiply(seconds, lit(MICROS_PER_SECOND)), micros)
    )
