"""Calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import month, trunc, weekday, weekofyear, year

SATURDAY = 5


def calendar_fields(date: Column) -> dict[str, Column]:
    """Return the day of week (Monday = 0), ISO week, calendar month and year, and a 0/1 weekend flag."""
    return {
        "dow": weekday(date),
        "week": weekofyear(date),
        "month": month(date),
        "year": year(date),
        "is_weekend": (weekday(date) >= SATURDAY).cast("int"),
    }


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")
