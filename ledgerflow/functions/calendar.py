"""Reporting periods relative to an ``as_of`` date, and calendar parts.

Period bounds are computed once on the driver as zone-free midnights and
compared with the raw ``date`` column, so every period predicate is pushed
down to the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("today", "this_month", "previous_month", "last_30_days",
           "previous_30_days", "last_6_months")


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic; the day is clamped to the target month's end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def ts(day: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (zone-free), midnight for a date or a date's text."""
    if not isinstance(day, dt.date):
        day = as_date(day)
    if isinstance(day, dt.datetime):
        text = day.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = f"{day.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def whole_minutes(col: Column) -> Column:
    """A zone-free timestamp without its seconds, whatever the session's time zone."""
    return F.to_date(col).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(col), F.minute(col))


def whole_seconds(col: Column) -> Column:
    """A zone-free timestamp without fractions, whatever the session's time zone."""
    return whole_minutes(col) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.second(col))


def microsecond_of_day(col: Column) -> Column:
    """Microseconds of a zone-free timestamp since its midnight, whatever the session's time zone."""
    second = F.extract(F.lit("SECOND"), col)  # with its fraction
    return (F.hour(col) * 60 + F.minute(col)).cast("long") * 60_000_000 + (second * 1_000_000).cast("long")


def month_start(as_of) -> dt.date:
    return as_date(as_of).replace(day=1)


def period_bounds(period: str, as_of) -> tuple[dt.date, dt.date | None]:
    """Inclusive lower and exclusive upper bound (``None`` = open) of a period."""
    day = as_date(as_of)
    first = day.replace(day=1)
    if period == "today":
        return day, None
    if period == "this_month":
        return first, None
    if period == "previous_month":
        return add_months(first, -1), first
    if period == "last_30_days":
        return day - dt.timedelta(days=30), None
    if period == "previous_30_days":
        return day - dt.timedelta(days=60), day - dt.timedelta(days=30)
    if period == "last_6_months":
        return add_months(day, -6), None
    raise ValueError(f"unknown period {period!r}; expected 'all' or one of {PERIODS}")


def in_period(period: str, as_of, date: Column | None = None) -> Column:
    """Predicate for one of the six periods.  NULL dates are in no period."""
    date = F.col("date") if date is None else date
    low, high = period_bounds(period, as_of)
    cond = date >= ts(low)
    if high is not None:
        cond = cond & (date < ts(high))
    return cond


def this_month(as_of, date: Column | None = None) -> Column:
    return in_period("this_month", as_of, date)


def year_month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def day_of_week(date: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(date) - 1
