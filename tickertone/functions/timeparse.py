"""Time helpers that never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted publication-time layouts: a bare date, or a date and time with an
# optional fraction of a second, ending in 'Z' or '+00:00'.
PUBLISHED_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00))?\z"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_published(col: Column) -> Column:
    """Read a provider publication time as a UTC instant, or null when malformed."""
    as_instant = (
        F.when(F.length(col) == 10, F.concat(col, F.lit("T00:00:00Z")))
        .otherwise(F.regexp_replace(col, r"\+00:00$", "Z"))
    )
    return F.when(col.rlike(PUBLISHED_PATTERN), as_instant.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def utc_midnight(date_col: Column) -> Column:
    """The instant at which a UTC calendar date begins."""
    return F.timestamp_micros(F.unix_date(date_col).cast("long") * _MICROS_PER_DAY)


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours between two instants, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_HOUR))


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """Normalise a run time to an aware UTC datetime.

    Strings are read as ISO-8601; a trailing ' UTC' or 'Z' is accepted and
    naive values are taken to be UTC already.
    """
    if isinstance(value, str):
        text = value.strip()
        if text.endswith(" UTC"):
            text = text[:-4]
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def window_bounds(as_of: dt.datetime, lookback_days: int) -> tuple[dt.datetime, dt.datetime]:
    """Instants [start, end) covering as_of's UTC date and the lookback dates before it."""
    day = as_utc(as_of).date()
    start = dt.datetime.combine(day - dt.timedelta(days=lookback_days), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return start, end


def run_id_for(as_of: dt.datetime) -> str:
    """Run id of a run: its UTC time formatted yyyyMMdd_HHmmss."""
    return as_utc(as_of).strftime("%Y%m%d_%H%M%S")
