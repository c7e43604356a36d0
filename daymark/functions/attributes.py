"""Groups of named builders for calendar columns derived only from a date. Null dates produce nulls."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    last_day,
    lit,
    month,
    quarter,
    split,
    trunc,
    try_element_at,
    when,
    year,
)

from daymark.functions import dates

ColumnBuilders = Mapping[str, Callable[[Column], Column]]

# Hardcode the English names so that labels are independent of locale and time zone.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_ABBRS = [name[:3] for name in DAY_NAMES]
MONTH_ABBRS = [name[:3] for name in MONTH_NAMES]

_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
DAY_ORDINALS = [f"{day}{_SUFFIXES.get(day, 'th')}" for day in range(1, 32)]


def string_array_literal(words: list[str]) -> Column:
    """Build a string array literal. The words must not contain spaces."""
    return split(lit(" ".join(words)), " ")


def nth_word(words: list[str], position: Column) -> Column:
    """Return the word at a 1-based position."""
    # In ANSI mode, element_at on a constant array returns the last element for a null position.
    return try_element_at(string_array_literal(words), position)


def _to_tinyint(value: Column) -> Column:
    return value.cast("tinyint")


def _seven_day_week_of_period(day: Column, grain: str) -> Column:
    return _to_tinyint(dates.floor_div(datediff(day, trunc(day, grain)), 7) + 1)


def _sunday_week_of_period(day: Column, grain: str) -> Column:
    return _to_tinyint(dates.week_index(day) - dates.week_index(trunc(day, grain)) + 1)


def month_year_label(day: Column) -> Column:
    """Format a date as a month-year label, such as ``Sep-2024``."""
    return concat(nth_word(MONTH_ABBRS, month(day)), lit("-"), year(day))


def year_quarter_label(day: Column) -> Column:
    """Format a date as a year-quarter label, such as ``2024 Q3``."""
    return concat(year(day), lit(" Q"), quarter(day))


def year_label(day: Column) -> Column:
    """Format a date as a calendar year label, such as ``CY 2024``."""
    return concat(lit("CY "), year(day))


def fiscal_year_label(day: Column) -> Column:
    """Format a date as a fiscal year label, such as ``FY 2024``."""
    return concat(lit("FY "), year(day))


KEYS: ColumnBuilders = {
    "date_key": dates.date_key,
    "calendar_date": lambda day: day,
    "date_ts": lambda day: day.cast("timestamp_ntz"),
    "date_number": lambda day: year(day) * 10000 + month(day) * 100 + dayofmonth(day),
}

PARTS: ColumnBuilders = {
    "calendar_year": year,
    "calendar_quarter": lambda day: _to_tinyint(quarter(day)),
    "calendar_month": lambda day: _to_tinyint(month(day)),
    "day_of_month": lambda day: _to_tinyint(dayofmonth(day)),
    "day_of_week": lambda day: _to_tinyint(dayofweek(day)),
    "day_of_quarter": lambda day: _to_tinyint(datediff(day, trunc(day, "quarter")) + 1),
    "day_of_year": dayofyear,
}

LABELS: ColumnBuilders = {
    "year_label": year_label,
    "day_ordinal": lambda day: nth_word(DAY_ORDINALS, dayofmonth(day)),
    "day_name": lambda day: nth_word(DAY_NAMES, dayofweek(day)),
    "day_abbr": lambda day: nth_word(DAY_ABBRS, dayofweek(day)),
    "month_name": lambda day: nth_word(MONTH_NAMES, month(day)),
    "month_abbr": lambda day: nth_word(MONTH_ABBRS, month(day)),
    "month_year_label": month_year_label,
    "quarter_label": lambda day: concat(lit("Q"), quarter(day)),
    "year_quarter_label": year_quarter_label,
}

# These are not ISO weeks. In a year or month, week 1 contains the first day and every later Sunday starts a new
# week, so a year can reach week 54. A quarter is instead split into seven-day blocks from its first day.
WEEKS: ColumnBuilders = {
    "calendar_week": partial(_sunday_week_of_period, grain="year"),
    "week_of_month": partial(_sunday_week_of_period, grain="month"),
    "week_of_quarter": partial(_seven_day_week_of_period, grain="quarter"),
    "week_of_year": partial(_sunday_week_of_period, grain="year"),
}

# Occurrence number of the date's weekday within the period, e.g. 3 for the third Monday.
OCCURRENCES: ColumnBuilders = {
    f"weekday_in_{grain}": partial(_seven_day_week_of_period, grain=grain)
    for grain in dates.MONTHS_PER_GRAIN
}

_LONG_PERIOD_BOUNDS: ColumnBuilders = {
    "month_start": partial(dates.period_start, grain="month"),
    "month_end": last_day,
    "quarter_start": partial(dates.period_start, grain="quarter"),
    "quarter_end": dates.quarter_end,
    "year_start": partial(dates.period_start, grain="year"),
    "year_end": dates.year_end,
}

BOUNDS: ColumnBuilders = {
    "week_start": dates.week_start,
    "week_end": lambda day: date_add(dates.week_start(day), 6),
    **_LONG_PERIOD_BOUNDS,
}

LENGTHS: ColumnBuilders = {
    "days_in_month": lambda day: _to_tinyint(dayofmonth(last_day(day))),
    "is_leap_year": dates.in_leap_year,
}

# The fiscal year is the calendar year.
FISCAL: ColumnBuilders = {
    "fiscal_year_label": fiscal_year_label,
    "fiscal_quarter": PARTS["calendar_quarter"],
    "fiscal_month": PARTS["calendar_month"],
    "fiscal_month_year_label": month_year_label,
    **{f"fiscal_{name}": builder for name, builder in _LONG_PERIOD_BOUNDS.items()},
}

ALL: ColumnBuilders = {
    **KEYS,
    **PARTS,
    **LABELS,
    **WEEKS,
    **OCCURRENCES,
    **BOUNDS,
    **LENGTHS,
    **FISCAL,
}


def build_columns(builders: ColumnBuilders, day: Column) -> dict[str, Column]:
    """Apply each builder to a date column and return the expressions by column name."""
    return {name: builder(day) for name, builder in builders.items()}


def clock_columns(day: Column, as_of: Column) -> dict[str, Column]:
    """Return the current-date and current-year flags relative to ``as_of``, which is also the load timestamp."""
    today = dates.as_date(as_of)
    return {
        "is_current_date": day == today,
        "is_current_year": year(day) == year(today),
        "loaded_at": when(day.isNotNull(), as_of),
    }
