"""Column expressions shared by the jobs: names, patterns, times and intervals.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """A UTC instant, usable as a literal whatever the session time zone."""
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def ts_lit(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def normalized_name(c: Column) -> Column:
    """Principal and group names compare trimmed and case-insensitively."""
    return F.lower(F.trim(c))


def base_name(path: Column) -> Column:
    """Base name of a path: the text after the last '/'."""
    return F.substring_index(path, "/", -1)


def wildcard_like(pattern: Column) -> Column:
    """Turn a '*' wildcard pattern into a LIKE pattern; every other character is literal."""
    escaped = F.replace(F.replace(F.replace(pattern, F.lit("\\"), F.lit("\\\\")), F.lit("%"), F.lit("\\%")),
                        F.lit("_"), F.lit("\\_"))
    return F.replace(escaped, F.lit("*"), F.lit("%"))


def matches_wildcard(name: Column, pattern: Column) -> Column:
    """Whole-name, case-insensitive match of ``name`` against a '*' pattern."""
    return F.ilike(name, wildcard_like(pattern))


def interval_micros(text: Column) -> Column:
    """Length of 'interval N days' or 'interval N hours' (any case) in microseconds, else NULL."""
    pattern = r"(?i)^\s*interval\s+(\d+)\s+(day|days|hour|hours)\s*$"
    amount = F.regexp_extract(text, pattern, 1)
    unit = F.lower(F.regexp_extract(text, pattern, 2))
    return (F.when(amount == "", F.lit(None))
            .when(unit.startswith("day"), amount.cast("long") * F.lit(MICROS_PER_DAY))
            .otherwise(amount.cast("long") * F.lit(MICROS_PER_HOUR)))


def minus_micros(ts: Column, micros: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - micros)


def event_order(event_id: str = "event_id") -> Column:
    """Order of a table's events. Event ids follow commit order even where clocks skew."""
    return F.col(event_id)
