"""Epoch-aligned periods, computed arithmetically and independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, pmod, unix_millis, window

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Default aggregation window duration.
WINDOW_MS = 10 * SECOND_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``step``."""
    return value - pmod(value, step)


def period_start(time_col: str | Column, duration_ms: int) -> Column:
    """Return the start of the period containing ``time_col``, in epoch milliseconds."""
    return floor_to(unix_millis(time_col), duration_ms)


def period_end(time_col: str | Column, duration_ms: int) -> Column:
    """Return the exclusive end of the period containing ``time_col``, in epoch milliseconds."""
    return period_start(time_col, duration_ms) + duration_ms


def utc_date(time_col: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date((period_start(time_col, DAY_MS) / DAY_MS).cast("int"))


def utc_hour(time_col: str | Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_millis(time_col), DAY_MS) / HOUR_MS).cast("int")


def tumbling_window(time_col: str, duration_ms: int) -> Column:
    """Return a tumbling ``window`` grouping column that a streaming watermark can close."""
    return window(time_col, f"{duration_ms} milliseconds")


def window_bounds() -> tuple[Column, Column]:
    """Return ``window_start`` and ``window_end`` of a ``tumbling_window``, in epoch milliseconds."""
    return (
        unix_millis("window.start").alias("window_start"),
        unix_millis("window.end").alias("window_end"),
    )


def epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds without losing precision."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)
