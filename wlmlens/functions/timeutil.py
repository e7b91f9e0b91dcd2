"""Time windows and time arithmetic.

The warehouse's ``datediff`` counts unit boundaries crossed, so durations
are differences of truncated epoch values (``unix_millis`` and
``unix_seconds`` truncate).  Its integer ``avg`` truncates toward zero, so
means are ``sum div count``.  Hour and date buckets are computed on epoch
microseconds, so they are UTC whatever the session zone is.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

# Default moment the point-in-time metrics are computed for.
DEFAULT_AS_OF = datetime(2026, 11, 14, 15, 0, 0, tzinfo=UTC)
# Default range of the hourly backfills: the span the telemetry covers.
DEFAULT_SERIES_START = datetime(2026, 11, 1, 0, 0, 0, tzinfo=UTC)
DEFAULT_SERIES_END = datetime(2026, 11, 15, 0, 0, 0, tzinfo=UTC)

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
MINUTE_US = 60_000_000


def utc(moment: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=UTC)
    return moment.astimezone(UTC)


def ts_lit(moment: datetime | str) -> Column:
    """A timestamp literal for a UTC moment."""
    return F.lit(utc(moment)).cast("timestamp")


def hour_window(as_of: datetime | str) -> tuple[datetime, datetime]:
    """The last hour: ``[as_of - 1 hour, as_of)``."""
    end = utc(as_of)
    return end - timedelta(hours=1), end


def day_window(as_of: datetime | str) -> tuple[datetime, datetime]:
    """The last day: ``[as_of - 1 day, as_of)``."""
    end = utc(as_of)
    return end - timedelta(days=1), end


def week_window(as_of: datetime | str) -> tuple[datetime, datetime]:
    """The last week: ``[midnight of as_of's date - 7 days, as_of)``."""
    end = utc(as_of)
    midnight = end.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight - timedelta(days=7), end


def between(col: Column | str, window: tuple[datetime, datetime], strict_low: bool = False) -> Column:
    """``low <= col < high`` (``low < col`` with ``strict_low``)."""
    c = F.col(col) if isinstance(col, str) else col
    low, high = window
    lower = c > ts_lit(low) if strict_low else c >= ts_lit(low)
    return lower & (c < ts_lit(high))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Millisecond boundaries crossed from ``start`` to ``end`` (may be negative)."""
    return F.unix_millis(_c(end)) - F.unix_millis(_c(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``."""
    return F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))


def exact_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, exact to the microsecond, as a double."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)


def truncated_mean(total: Column, n: Column) -> Column:
    """``total div n``: the mean truncated toward zero; NULL when ``n`` is 0."""
    return F.when(n > 0, F.call_function("div", total, n))


def floor_to(col: Column | str, unit_us: int) -> Column:
    """Timestamp floored to a multiple of ``unit_us`` microseconds since the epoch."""
    us = F.unix_micros(_c(col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_hour(col: Column | str) -> Column:
    """Start of the UTC hour holding the timestamp."""
    return floor_to(col, HOUR_US)


def utc_minute(col: Column | str) -> Column:
    """Start of the UTC minute holding the timestamp."""
    return floor_to(col, MINUTE_US)


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of the timestamp."""
    us = F.unix_micros(_c(col))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
