"""Calendar expressions: ISO 8601 weeks and weekdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(day) + 1


def iso_week(day: Column) -> Column:
    return F.weekofyear(day)


def iso_year(day: Column) -> Column:
    """The ISO week-based year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(day, 3 - F.weekday(day)))


def epoch_seconds(ts: Column) -> Column:
    """Seconds (with fraction) of a zone-less timestamp after 1970-01-01 00:00:00,
    independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts) / 1e6
