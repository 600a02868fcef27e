"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-05 was a Monday; weekday counts are taken relative to it.
MONDAY_ORIGIN = "1970-01-05"


def weekdays_through(d: Column) -> Column:
    """Number of Monday-to-Friday dates from 1970-01-05 up to ``d`` inclusive (a counter
    whose differences give weekdays in a half-open date range; negative before 1970)."""
    n = F.datediff(d, F.lit(MONDAY_ORIGIN).cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)) + 1, F.lit(5))


def business_days_between(start: Column, end: Column) -> Column:
    """Weekdays d with ``start < d <= end``; 0 when ``end`` is not after ``start``."""
    return F.greatest(weekdays_through(end) - weekdays_through(start), F.lit(0)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def month_text(ts: str | Column) -> Column:
    """Calendar month as ``yyyy-MM``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later``."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
