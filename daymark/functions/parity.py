"""Parity mode: the quirks of legacy warehouse calendars, for reproducing reports built on them.

Every difference from the corrected calendar is defined here. ``start`` and ``end`` bound the calendar's date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    datediff,
    dayofweek,
    greatest,
    last_day,
    least,
    lit,
    trunc,
    when,
)

from daymark.functions import attributes, dates, holidays, seasons
from daymark.functions.holidays import HolidayRule


def _nullify_false_flags(columns: dict[str, Column]) -> dict[str, Column]:
    return {
        name: when(column, True) if name.startswith("is_") else column
        for name, column in columns.items()
    }


def label_columns(day: Column, as_of: Column) -> dict[str, Column]:
    """Return the legacy year-quarter label, derived from ``as_of`` instead of each row's date."""
    return {
        "year_quarter_label": when(
            day.isNotNull(), attributes.year_quarter_label(dates.as_date(as_of))
        )
    }


def clock_columns(day: Column, as_of: Column) -> dict[str, Column]:
    """Return the as-of columns, with null instead of false in the current-date and current-year flags."""
    return _nullify_false_flags(attributes.clock_columns(day, as_of))


def holiday_columns(day: Column, rules: Sequence[HolidayRule]) -> dict[str, Column]:
    """Return holiday columns with true-or-null flags, skipping observed holidays whose actual date is a Friday."""
    return _nullify_false_flags(
        holidays.holiday_columns(day, rules, keep_fridays=False)
    )


def is_business_day(day: Column, rules: Sequence[HolidayRule]) -> Column:
    """Return the legacy business-day flag, which treats skipped Friday holidays as business days."""
    return holidays.is_business_day(day, rules, keep_fridays=False)


def neighbor_columns(day: Column, start: Column, end: Column) -> dict[str, Column]:
    """Return the previous and next weekdays within the month and range, ignoring closures. Null on weekends."""
    earliest = greatest(start, trunc(day, "month"))
    latest = least(end, last_day(day))
    adjacent = {
        "previous_business_day": dates.previous_weekday(day),
        "next_business_day": dates.next_weekday(day),
    }
    is_weekday = dates.is_weekday(day)
    return {
        name: when(is_weekday & date.between(earliest, latest), date)
        for name, date in adjacent.items()
    }


def is_season_in_range(year: Column, start: Column, end: Column) -> Column:
    """Return whether the range includes both January 1 and Thanksgiving of ``year``, as a legacy season requires."""
    return (dates.first_day_of_year(year) >= start) & (
        seasons.season_start(year) <= end
    )


def season_columns(day: Column, start: Column, end: Column) -> dict[str, Column]:
    """Return the legacy season columns: a true-or-null flag and a name that is always null."""
    is_holiday_season = seasons.in_season(day) & is_season_in_range(
        seasons.season_year(day), start, end
    )
    return _nullify_false_flags(
        {
            "is_holiday_season": is_holiday_season,
            "holiday_season_name": lit(None).cast("string"),
        }
    )


def _with_last_weekdays_in_range(
    columns: dict[str, Column], day: Column, end: Column, rules: Sequence[HolidayRule]
) -> dict[str, Column]:
    """Move a ``last_weekday`` holiday to the last matching weekday in range if the range ends earlier in its month."""
    last_weekday_rules = [rule for rule in rules if rule.kind == holidays.LAST_WEEKDAY]
    last_in_month = dates.weekday_on_or_after(
        date_sub(last_day(day), 6), dayofweek(day)
    )
    in_last_week = datediff(end, day) < 7
    shifted_columns = holiday_columns(last_in_month, last_weekday_rules)
    remains_business_day = ~in_last_week | is_business_day(
        last_in_month, last_weekday_rules
    )
    overrides = {
        name: coalesce(columns[name], when(in_last_week, value))
        for name, value in shifted_columns.items()
    }
    return {
        **columns,
        **overrides,
        "is_business_day": columns["is_business_day"] & remains_business_day,
    }


def legacy_columns(
    day: Column,
    start: Column,
    end: Column,
    as_of: Column,
    rules: Sequence[HolidayRule],
    last_in_range: bool = False,
) -> dict[str, Column]:
    """Return all columns that a legacy calendar computes differently.

    With ``last_in_range``, Memorial Day is the last Monday of May within the date range, as in a legacy build.
    """
    columns = {
        **label_columns(day, as_of),
        **clock_columns(day, as_of),
        **holiday_columns(day, rules),
        "is_business_day": is_business_day(day, rules),
        **neighbor_columns(day, start, end),
        **season_columns(day, start, end),
    }
    return (
        _with_last_weekdays_in_range(columns, day, end, rules)
        if last_in_range
        else columns
    )
