"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def review_year() -> Column:
    """Return the year of the review date as ``review_year``."""
    return F.year("review_date").alias("review_year")


def month_index(date_col: Column | str = "review_date") -> Column:
    """Return a sequential month index. Grouping by it is much cheaper than formatting each date."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def format_year(year: Column) -> Column:
    """Zero-pad a year to four digits, preserving nulls."""
    return F.lpad(year.cast("string"), 4, "0")


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def time_gap_exceeds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is more than ``seconds`` after ``start``, with microsecond precision."""
    return F.unix_micros(end) - F.unix_micros(start) > seconds * MICROS_PER_SECOND
