"""Calendar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_leap_year(year: Column) -> Column:
    """Gregorian rule: divisible by 4 and not by 100, or divisible by 400."""
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def last_weekday_of_month(date: Column | str, weekday: str) -> Column:
    """The last given weekday ('SAT', 'MON', ...) of the date's month."""
    date = F.col(date) if isinstance(date, str) else date
    return F.next_day(F.date_sub(F.last_day(date), 7), weekday)


def last_saturday_of_month(date: Column | str) -> Column:
    """The last Saturday of the date's month."""
    return last_weekday_of_month(date, "SAT")
