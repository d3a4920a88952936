"""Calendar and clock parts of order times, and the report labels built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names that make a day a weekend day.
WEEKEND_DAYS = ("Saturday", "Sunday")

# Months of each season (meteorological seasons, northern hemisphere).
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime or ``yyyy-MM-dd HH:mm:ss``
    text. Built from text, so neither the Python process's nor the session's
    time zone can shift it."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_key(ts: Column) -> Column:
    """Surrogate day key ``yyyyMMdd`` as INT; stable across rebuilds."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def sunday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday are week 0. This is not the ISO week
    that ``weekofyear`` returns.
    """
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def day_name(d: Column) -> Column:
    """Full English day name, ``Monday`` to ``Sunday``."""
    return F.date_format(d, "EEEE")


def quarter_index(year: Column, quarter: Column) -> Column:
    """Quarters counted continuously: year * 4 + quarter - 1."""
    return (year * 4 + quarter - 1).cast("int")


def day_type(day_of_week: Column) -> Column:
    """``Weekend`` for Saturday and Sunday, else ``Weekday``."""
    return F.when(day_of_week.isin(*WEEKEND_DAYS), "Weekend").otherwise("Weekday")


def season(month: Column) -> Column:
    """Season of a month number; NULL for anything that is not 1-12."""
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The date dimension's columns for the day of an order time."""
    d = F.to_date(ts)
    return {
        "date_id": date_key(ts),
        "full_date": d,
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "week": sunday_week(d),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_week": day_name(d),
    }


def clock_columns(ts: Column) -> dict[str, Column]:
    """Hour, minute and second of an order time."""
    return {
        "hour": F.hour(ts).cast("int"),
        "minute": F.minute(ts).cast("int"),
        "second": F.second(ts).cast("int"),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)
