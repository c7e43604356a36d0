"""Build calendars for multiple units, each with its own date range, as-of timestamp and custom holiday rules.

All shuffles run on holiday rows, of which a calendar has about twenty per year. Holidays are then
aggregated into one row per calendar and year, so any day's attributes can be derived with map
lookups. Daily rows therefore come from a narrow ``explode`` and are never shuffled or sorted.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from daymark.functions import dates, parity
from daymark.functions.holidays import BUILT_IN_HOLIDAYS
from daymark.operators.dimension import rule_independent_columns
from daymark.operators.joins import (
    with_codegen_barrier,
    join_measured_lookup,
    measure_size_bytes,
    spread,
)
from daymark.operators.rules import (
    expand_rule_dates,
    get_valid_rules,
    with_shared_rules,
)
from daymark.operators.spine import days_of_year, expand_ranges
from daymark.schema import COLUMN_NAMES
from daymark.spec import MAX_NEIGHBOR_SEARCH_DAYS

# Fallback for calendars with a null as-of timestamp.
DEFAULT_AS_OF = dt.datetime(2000, 6, 15, 12)

UNIT_COLUMNS = ("calendar_id", *COLUMN_NAMES)
_PARAMETER_COLUMNS = ("calendar_id", "start_date", "end_date", "as_of")


def range_error_reason() -> Column:
    """Return ``missing_bound`` or ``reversed`` for an invalid date range, or null for a valid one."""
    start = col("start_date")
    end = col("end_date")
    return when(start.isNull() | end.isNull(), "missing_bound").when(
        end < start, "reversed"
    )


def refused_calendars(calendars: DataFrame) -> DataFrame:
    """Return calendars with an invalid date range, with the rejection reason in ``status``."""
    return calendars.withColumn("status", range_error_reason()).filter(
        col("status").isNotNull()
    )


def get_valid_calendars(calendars: DataFrame) -> DataFrame:
    """Return the ID, date range and as-of timestamp of each calendar with a valid range."""
    valid = calendars.filter(col("start_date") <= col("end_date"))
    return valid.withColumn(
        "as_of", coalesce("as_of", dates.timestamp_ntz_literal(DEFAULT_AS_OF))
    ).select(*_PARAMETER_COLUMNS)


def get_rule_matches(
    calendars: DataFrame, rules: DataFrame | None, margin_days: int = 0
) -> DataFrame:
    """Expand each valid calendar's built-in and valid custom rules to one row per rule and matching date.

    Dates are limited to the calendar's range, extended by ``margin_days`` on each side.
    """
    ranges = get_valid_calendars(calendars)
    applicable_rules = with_shared_rules(
        spread(ranges, "calendar_id"), BUILT_IN_HOLIDAYS
    )
    if rules is not None:
        custom_rules = join_measured_lookup(
            get_valid_rules(rules),
            ranges,
            ["calendar_id"],
            measure_size_bytes(ranges),
            "inner",
        )
        applicable_rules = applicable_rules.unionByName(
            spread(custom_rules, "precedence")
        )
    return expand_rule_dates(
        applicable_rules,
        date_sub("start_date", margin_days),
        date_add("end_date", margin_days),
    )


def resolve_unit_holidays(
    calendars: DataFrame, rules: DataFrame | None, margin_days: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`get_rule_matches` to one row per calendar and date.

    Built-in rules apply first, then custom rules ordered by ``rule_order`` (nulls first) and ``rule_id``.
    The last match sets the holiday name; ``closes`` and ``is_org_holiday`` are true if any match sets them.
    """
    matches = get_rule_matches(calendars, rules, margin_days)
    return matches.groupBy("calendar_date", *_PARAMETER_COLUMNS).agg(
        max_by("holiday_name", "precedence").alias("holiday_name"),
        bool_or("closes").alias("closes"),
        bool_or("is_org").alias("is_org_holiday"),
        count("*").cast("int").alias("rules_matched"),
    )


def is_weekday_closure() -> Column:
    """Return whether a row from :func:`resolve_unit_holidays` is a closure on a weekday."""
    return col("closes") & dates.is_weekday(col("calendar_date"))


def closure_group_id() -> Column:
    """Return a gaps-and-islands ID grouping a calendar's closed weekdays with no business day between them."""
    running_window = (
        Window.partitionBy("calendar_id")
        .orderBy("calendar_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_closed = is_weekday_closure()
    return when(
        is_closed,
        dates.weekday_ordinal(col("calendar_date"))
        - count_if(is_closed).over(running_window),
    )


def build_calendar_years(calendars: DataFrame, rules: DataFrame | None) -> DataFrame:
    """Build one row per valid calendar and ``calendar_year``, with a ``holidays`` map keyed by date.

    Entries for closed weekdays include the business days before and after their closure group. The map
    holds the year's holidays and any on the weekday just before or after the year: at most 368 entries.
    """
    day = col("calendar_date")
    closure_window = Window.partitionBy("calendar_id", "run")
    in_closure = col("run").isNotNull()
    holidays = spread(
        resolve_unit_holidays(calendars, rules, MAX_NEIGHBOR_SEARCH_DAYS), "calendar_id"
    )
    holidays_with_bounds = holidays.withColumn("run", closure_group_id()).withColumns(
        {
            "open_before": when(
                in_closure, dates.previous_weekday(F.min(day).over(closure_window))
            ),
            "open_after": when(
                in_closure, dates.next_weekday(F.max(day).over(closure_window))
            ),
        }
    )
    lookup_years = sequence(
        year(dates.previous_weekday(day)), year(dates.next_weekday(day))
    )
    entry = struct(
        day,
        struct("holiday_name", "closes", "is_org_holiday", "open_before", "open_after"),
    )
    return (
        holidays_with_bounds.withColumn("calendar_year", explode(lookup_years))
        .filter(col("calendar_year").between(year("start_date"), year("end_date")))
        .groupBy(*_PARAMETER_COLUMNS, "calendar_year")
        .agg(map_from_entries(collect_list(entry)).alias("holidays"))
    )


def rule_dependent_columns(day: Column, holidays: Column) -> dict[str, Column]:
    """Return a date's rule-dependent columns, using its year's holiday map from :func:`build_calendar_years`."""

    def lookup_holiday(date: Column) -> Column:
        return try_element_at(holidays, date)

    def find_adjacent_business_day(weekday: Column, boundary_field: str) -> Column:
        candidate = coalesce(lookup_holiday(weekday)[boundary_field], weekday)
        return when(
            F.abs(datediff(candidate, day)) <= MAX_NEIGHBOR_SEARCH_DAYS, candidate
        )

    holiday = lookup_holiday(day)
    false_if_date_present = when(day.isNotNull(), False)
    return {
        "is_holiday": holiday.isNotNull() | false_if_date_present,
        "is_org_holiday": coalesce(holiday["is_org_holiday"], false_if_date_present),
        "holiday_name": holiday["holiday_name"],
        "is_business_day": dates.is_weekday(day)
        & ~coalesce(holiday["closes"], false_if_date_present),
        "previous_business_day": find_adjacent_business_day(
            dates.previous_weekday(day), "open_before"
        ),
        "next_business_day": find_adjacent_business_day(
            dates.next_weekday(day), "open_after"
        ),
    }


def expand_unit_days(years: DataFrame) -> DataFrame:
    """Explode :func:`build_calendar_years` output into daily rows with calendar parameters and rule-dependent columns."""
    days = years.withColumn(
        "calendar_date", explode(days_of_year(col("calendar_year")))
    )
    rule_columns = rule_dependent_columns(col("calendar_date"), col("holidays"))
    return days.withColumns(rule_columns).drop("holidays", "calendar_year")


def with_all_columns(days: DataFrame) -> DataFrame:
    """Add rule-independent columns to :func:`expand_unit_days` output, returning ``calendar_id`` and all 59 columns."""
    return days.withColumns(rule_independent_columns(col("as_of"))).select(
        *UNIT_COLUMNS
    )


def build_unit_calendars(
    calendars: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Build the full calendar for each unit with a valid date range, applying its valid custom rules."""
    return with_all_columns(expand_unit_days(build_calendar_years(calendars, rules)))


def legacy_day_columns(last_in_range: bool = False) -> dict[str, Column]:
    """Return the parity-mode column overrides for daily rows that include their calendar's parameters."""
    parameters = map(col, ("calendar_date", "start_date", "end_date", "as_of"))
    return parity.legacy_columns(*parameters, BUILT_IN_HOLIDAYS, last_in_range)


def build_legacy_calendars(
    calendars: DataFrame, last_in_range: bool = True
) -> DataFrame:
    """Build the full calendar for each unit in parity mode, which supports only the built-in holidays.

    With ``last_in_range``, a range ending in May has Memorial Day on the last Monday of May within the range.
    """
    legacy_columns = legacy_day_columns(last_in_range)
    remaining_columns = {
        name: column
        for name, column in rule_independent_columns(col("as_of")).items()
        if name not in legacy_columns
    }
    days = expand_ranges(get_valid_calendars(calendars), "calendar_id").withColumns(
        legacy_columns
    )
    return (
        with_codegen_barrier(days).withColumns(remaining_columns).select(*UNIT_COLUMNS)
    )
