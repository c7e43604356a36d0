"""Date arithmetic with weeks that start on Sunday. All functions return null for a null date."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofweek,
    dayofyear,
    floor,
    last_day,
    least,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    sequence,
    trunc,
    unix_date,
    when,
)

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)
MONTH_END_DAYS = 3
MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}

# Serial date keys count days from 1899-12-30, as spreadsheets do; this is the key of 1970-01-01.
EPOCH_DATE_KEY = 25569


def as_date(column: str | Column) -> Column:
    """Cast a date or timestamp column to a date. Time-zone-aware timestamps use the session time zone."""
    return (col(column) if isinstance(column, str) else column).cast("date")


def date_literal(day: dt.date) -> Column:
    """Build a date literal, passed as a string to avoid time zone conversion."""
    return lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from the wall-clock time, discarding any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity."""
    return floor(value / divisor).cast("int")


def date_key(day: Column) -> Column:
    """Return the serial date key, e.g. 36526 for 2000-01-01."""
    return unix_date(day) + EPOCH_DATE_KEY


def date_from_key(key: Column) -> Column:
    """Convert a :func:`date_key` back to a date."""
    return date_from_unix_date(key - EPOCH_DATE_KEY)


def week_start(day: Column) -> Column:
    """Return the Sunday on or before the date."""
    return date_add(day, SUNDAY - dayofweek(day))


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the given grain: day, week, month, quarter or year."""
    if grain == "day":
        return day
    return week_start(day) if grain == "week" else trunc(day, grain)


def quarter_end(day: Column) -> Column:
    """Return the last day of the date's quarter."""
    return date_sub(add_months(trunc(day, "quarter"), 3), 1)


def year_end(day: Column) -> Column:
    """Return December 31 of the date's year."""
    return make_date(F.year(day), lit(12), lit(31))


def in_leap_year(day: Column) -> Column:
    """Return whether the date falls in a leap year."""
    return dayofyear(year_end(day)) == 366


def first_day_of_year(year: Column) -> Column:
    """Return January 1 of the given year."""
    return make_date(year, lit(1), lit(1))


def week_index(day: Column) -> Column:
    """Return a sequential week index that increments every Sunday."""
    return floor_div(unix_date(day) + 4, 7)


def month_index(day: Column) -> Column:
    """Return a sequential month index that increments on the first day of each month."""
    return F.year(day) * 12 + month(day) - 1


def month_from_index(index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return make_date(floor_div(index, 12), pmod(index, 12) + 1, lit(1))


def quarter_index(day: Column) -> Column:
    """Return a sequential quarter index that increments on the first day of each quarter."""
    return F.year(day) * 4 + quarter(day) - 1


def month_index_range(start: Column, end: Column) -> Column:
    """Return every :func:`month_index` from ``start`` to ``end``, inclusive. Requires ``start <= end``."""
    return sequence(month_index(start), month_index(end))


def weekday_on_or_after(day: Column, day_of_week: Column | int) -> Column:
    """Return the first date on or after ``day`` that falls on the given day of the week."""
    return date_add(day, pmod(day_of_week - dayofweek(day), 7))


def is_weekday(day: Column) -> Column:
    """Return whether the date is a weekday (Monday to Friday)."""
    return F.weekday(day) < 5


def is_near_month_end(day: Column) -> Column:
    """Return whether the date is in the last three days of its month."""
    return datediff(last_day(day), day) < MONTH_END_DAYS


def previous_weekday(day: Column) -> Column:
    """Return the last weekday (Monday to Friday) strictly before the date."""
    weekday = dayofweek(day)
    return date_sub(
        day, when(weekday == MONDAY, 3).when(weekday == SUNDAY, 2).otherwise(1)
    )


def next_weekday(day: Column) -> Column:
    """Return the first weekday (Monday to Friday) strictly after the date."""
    weekday = dayofweek(day)
    return date_add(
        day, when(weekday == FRIDAY, 3).when(weekday == SATURDAY, 2).otherwise(1)
    )


def weekday_ordinal(day: Column) -> Column:
    """Return an ordinal that increments on each weekday. Weekends share the preceding Friday's value."""
    days_since_epoch_monday = unix_date(day) + 3
    return floor_div(days_since_epoch_monday, 7) * 5 + least(F.weekday(day), lit(4))


def count_period_boundaries(start: Column, end: Column) -> dict[str, Column]:
    """Count the period boundaries crossed between two dates. Counts are negative if ``end`` precedes ``start``."""
    index_fns = {
        "days_crossed": unix_date,
        "weeks_crossed": week_index,
        "months_crossed": month_index,
        "quarters_crossed": quarter_index,
        "years_crossed": F.year,
    }
    return {
        name: index_fn(end) - index_fn(start) for name, index_fn in index_fns.items()
    }
