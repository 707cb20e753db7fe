"""Date and time expressions for `timestamp_ntz` columns, independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_year(timestamp: Column, year: int) -> Column:
    """Check whether a timestamp falls in a calendar year, using a range filter to allow predicate pushdown."""
    start, end = (
        F.lit(f"{bound:04d}-01-01").cast("timestamp_ntz") for bound in (year, year + 1)
    )
    return (timestamp >= start) & (timestamp < end)


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def reading_year(timestamp: Column | str) -> Column:
    """Extract the calendar year from a timestamp."""
    return F.year(date_of(timestamp))


def day_bucket(timestamp: Column | str, days: int) -> Column:
    """Return a timestamp's bucket index, where each bucket spans `days` calendar days."""
    return F.floor(F.unix_date(date_of(timestamp)) / days)


def encode_season(day: Column) -> tuple[Column, Column]:
    """Encode the day of year as cyclical sine and cosine features, so December is adjacent to January."""
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    return F.sin(angle), F.cos(angle)


def interval_seconds(interval: Column) -> Column:
    """Convert the interval between two timestamps to seconds, truncating any fraction."""
    return interval.cast("bigint")
