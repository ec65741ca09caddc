"""Day windows of a load: the calendar month before its ``as_of`` date.

The first day is ``as_of`` minus one calendar month, keeping the day of
month and clamping it to the end of the shorter month (2024-03-31 gives
2024-02-29, 2023-03-01 gives 2023-02-01); the last day is ``as_of - 1``.
A load therefore searches 28 to 31 days, and never its own ``as_of`` day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_window_day(as_of: Column) -> Column:
    return F.add_months(as_of, -1)


def last_window_day(as_of: Column) -> Column:
    return F.date_sub(as_of, 1)


def window_days(as_of: Column) -> Column:
    """``array<date>`` of the days a load with this ``as_of`` searches."""
    return F.sequence(first_window_day(as_of), last_window_day(as_of))


def in_window(day: Column, as_of: Column) -> Column:
    return day.between(first_window_day(as_of), last_window_day(as_of))
