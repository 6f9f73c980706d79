"""Date arithmetic. Source timestamps are naive local times, and nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, datediff, floor, lit, make_dt_interval

from carequeue.functions.columns import ColumnOrName, column

DateLike = ColumnOrName | date


def day(value: DateLike) -> Column:
    """Convert a date or timestamp to a date column."""
    return lit(value) if isinstance(value, date) else column(value).cast("date")


def shift_days(value: DateLike, days: int) -> Column:
    """Return the date ``days`` days after ``value``, or before it if ``days`` is negative."""
    return date_add(day(value), days)


def days_before(reference_date: date, days: int) -> date:
    """Return the date ``days`` days before ``reference_date``, clamped to ``date.min``."""
    return date.fromordinal(max(1, reference_date.toordinal() - days))


def days_between(start: DateLike, end: DateLike) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(day(end), day(start))


def hours_interval(hours: int) -> Column:
    """Return an interval of ``hours`` hours that can be added to a timestamp."""
    return make_dt_interval(hours=lit(hours))


def whole_units_between(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Return the number of complete ``unit``s of wall-clock time from ``start`` to a later ``end``."""
    seconds = (column(end) - column(start)).cast("long")
    return floor(seconds / int(unit.total_seconds()))


def last_month_ends(until: date, count: int) -> list[date]:
    """Return the last ``count`` month-end dates on or before ``until``, oldest first."""
    month_ends = []
    current = until + timedelta(days=1)
    for _ in range(count):
        current = current.replace(day=1) - timedelta(days=1)
        month_ends.append(current)
    return month_ends[::-1]
