"""Append calendar attributes to any batch or streaming table that has a date or timestamp column.

Each operator is a single projection: it neither joins nor shuffles and preserves every row. A null date yields null
in every new column. New column names take the optional ``prefix``, and a name collision raises an error.
"""

from pyspark.sql import Column, DataFrame

from daymark.functions import attributes, dates, holidays, parity, seasons
from daymark.functions.attributes import build_columns
from daymark.functions.dates import as_date
from daymark.operators.columns import append_columns
from daymark.spec import STANDARD_SPEC, CalendarSpec


def with_date_keys(df: DataFrame, col: str | Column, prefix: str = "") -> DataFrame:
    """Add ``date_key``, ``calendar_date``, ``date_ts`` and ``date_number``.

    If the input column is itself ``calendar_date``, it is left unchanged.
    """
    columns = build_columns(attributes.KEYS, as_date(col))
    if isinstance(col, str) and col == f"{prefix}calendar_date":
        del columns["calendar_date"]
    return append_columns(df, columns, prefix)


def with_date_parts(df: DataFrame, col: str | Column, prefix: str = "") -> DataFrame:
    """Add year, quarter and month, and the day of the week, month, quarter and year."""
    return append_columns(df, build_columns(attributes.PARTS, as_date(col)), prefix)


def with_date_labels(
    df: DataFrame,
    col: str | Column,
    spec: CalendarSpec = STANDARD_SPEC,
    prefix: str = "",
) -> DataFrame:
    """Add English labels for the day, month, quarter and year."""
    day = as_date(col)
    legacy_labels = parity.label_columns(day, spec.clock()) if spec.parity else {}
    return append_columns(
        df, {**build_columns(attributes.LABELS, day), **legacy_labels}, prefix
    )


def with_week_numbers(df: DataFrame, col: str | Column, prefix: str = "") -> DataFrame:
    """Add the week of the year, month and quarter."""
    return append_columns(df, build_columns(attributes.WEEKS, as_date(col)), prefix)


def with_weekday_occurrence(
    df: DataFrame, col: str | Column, prefix: str = ""
) -> DataFrame:
    """Add the occurrence number of the date's weekday within its month, quarter and year."""
    return append_columns(
        df, build_columns(attributes.OCCURRENCES, as_date(col)), prefix
    )


def with_period_bounds(df: DataFrame, col: str | Column, prefix: str = "") -> DataFrame:
    """Add the first and last day of the week, month, quarter and year."""
    return append_columns(df, build_columns(attributes.BOUNDS, as_date(col)), prefix)


def with_period_lengths(
    df: DataFrame, col: str | Column, prefix: str = ""
) -> DataFrame:
    """Add ``days_in_month`` and ``is_leap_year``."""
    return append_columns(df, build_columns(attributes.LENGTHS, as_date(col)), prefix)


def with_fiscal_periods(
    df: DataFrame, col: str | Column, prefix: str = ""
) -> DataFrame:
    """Add the ten fiscal columns."""
    return append_columns(df, build_columns(attributes.FISCAL, as_date(col)), prefix)


def with_current_flags(
    df: DataFrame,
    col: str | Column,
    spec: CalendarSpec = STANDARD_SPEC,
    prefix: str = "",
) -> DataFrame:
    """Add ``is_current_date``, ``is_current_year`` and ``loaded_at`` from the spec's clock."""
    impl = parity if spec.parity else attributes
    return append_columns(df, impl.clock_columns(as_date(col), spec.clock()), prefix)


def with_holidays(
    df: DataFrame,
    col: str | Column,
    spec: CalendarSpec = STANDARD_SPEC,
    prefix: str = "",
) -> DataFrame:
    """Add ``is_holiday``, ``is_org_holiday`` and ``holiday_name`` from the spec's rules, for any year."""
    impl = parity if spec.parity else holidays
    return append_columns(df, impl.holiday_columns(as_date(col), spec.holidays), prefix)


def with_business_flags(
    df: DataFrame,
    col: str | Column,
    spec: CalendarSpec = STANDARD_SPEC,
    prefix: str = "",
) -> DataFrame:
    """Add ``is_weekday`` and ``is_business_day`` (a weekday that matches no closure rule), for any year."""
    day = as_date(col)
    impl = parity if spec.parity else holidays
    flags = {
        "is_weekday": dates.is_weekday(day),
        "is_business_day": impl.is_business_day(day, spec.holidays),
    }
    return append_columns(df, flags, prefix)


def with_holiday_season(
    df: DataFrame,
    col: str | Column,
    spec: CalendarSpec = STANDARD_SPEC,
    prefix: str = "",
) -> DataFrame:
    """Add ``is_holiday_season`` and ``holiday_season_name``; both are null outside the spec's range."""
    day = spec.date_within(col)
    columns = (
        parity.season_columns(day, *spec.bounds())
        if spec.parity
        else seasons.season_columns(day)
    )
    return append_columns(df, columns, prefix)


def with_boundaries_crossed(
    df: DataFrame, start: str | Column, end: str | Column, prefix: str = ""
) -> DataFrame:
    """Add the number of day, week, month, quarter and year boundaries between two dates."""
    return append_columns(
        df, dates.count_period_boundaries(as_date(start), as_date(end)), prefix
    )
