"""Calendar expressions. Months are dates, so bucketing is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would apply the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_calendar_seconds(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to whole seconds since year 1 (never negative)."""
    return (F.col(column) - timestamp_ntz_literal(datetime.min)).cast("bigint")


def truncate_to_month(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(moment, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_series(start: Column | str, end: Column | str) -> Column:
    """Return an array of the months from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), calendar_months_between(start, end))
    return F.transform(
        offsets, lambda offset: F.add_months(truncate_to_month(start), offset)
    )


def month_labels(month: Column | str) -> tuple[Column, Column]:
    """Format a month as a sortable ``month`` (2024-03) and a display ``label`` (Mar 2024)."""
    return (
        F.date_format(month, "yyyy-MM").alias("month"),
        F.date_format(month, "MMM yyyy").alias("label"),
    )


def trailing_window_start(as_of: date | None = None, months: int = 12) -> Column:
    """Return the first day of the window ending with the month of ``as_of`` (default today)."""
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    as_of_date = F.current_date() if as_of is None else F.lit(as_of)
    return F.add_months(truncate_to_month(as_of_date), 1 - months)


def trailing_months(as_of: date | None = None, months: int = 12) -> Column:
    """Return an array of the months in the trailing window, oldest first."""
    return month_series(
        trailing_window_start(as_of, months), trailing_window_start(as_of, 1)
    )


def in_trailing_months(
    column: str, as_of: date | None = None, months: int = 12
) -> Column:
    """Check whether ``column`` is in the trailing window, using a range for predicate pushdown."""
    start = trailing_window_start(as_of, months)
    return (F.col(column) >= start) & (F.col(column) < F.add_months(start, months))
