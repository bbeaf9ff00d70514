"""Calendar expressions for weeks, months and working days (Monday to Saturday, ignoring holidays)."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    trunc,
    weekday,
    when,
)

_SUNDAY = 6
_REFERENCE_MONDAY = date(2001, 1, 1)


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null if ``day`` is None."""
    return lit(day and day.isoformat()).cast("date")


def is_in_dates(date_column: str, dates: Collection[date]) -> Column:
    """Build an IN predicate for ``dates``. Uses SQL because ``isin`` makes several JVM calls per value."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{date_column} IN ({literals})") if dates else lit(False)


def week_start(day: Column | str) -> Column:
    """Truncate ``day`` to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def is_working_day(day: Column | str) -> Column:
    """Return true for every day except Sunday."""
    return weekday(day) != _SUNDAY


def next_working_day(day: Column | str) -> Column:
    """Return the first working day after ``day``."""
    return date_add(day, when(is_working_day(date_add(day, 1)), 1).otherwise(2))


def previous_working_day(day: Column | str) -> Column:
    """Return the last working day before ``day``."""
    return date_sub(day, when(is_working_day(date_sub(day, 1)), 1).otherwise(2))


def working_day_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per working day."""
    day_offset = datediff(day, date_literal(_REFERENCE_MONDAY))
    return day_offset - floor(day_offset / 7)
