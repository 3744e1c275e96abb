"""Calendar helpers on timestamp_ntz columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(col: str | Column) -> Column:
    """The local calendar date of a wall-clock timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def within_days(col: str | Column, first_day: Column, last_day: Column) -> Column:
    """``first_day <= date(col) <= last_day`` written on the raw timestamp.

    Comparing the timestamp itself, not its date, lets Parquet min/max
    statistics skip row groups outside the range.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = F.to_timestamp_ntz(F.date_format(first_day, "yyyy-MM-dd"))
    stop = F.to_timestamp_ntz(F.date_format(F.date_add(last_day, 1), "yyyy-MM-dd"))
    return (c >= start) & (c < stop)
