"""Compact encoding of stored calendar rows to reduce shuffle size.

Most calendar columns are derived from the date, and the others repeat weekly except around holidays.
A year therefore collapses into a few dozen patterns, each with a bitmask of the weeks in which it applies.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    date_add,
    datediff,
    dayofyear,
    explode_outer,
    flatten,
    get,
    getbit,
    map_from_entries,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    year,
)

from daymark.functions import dates
from daymark.functions.bits import bit, highest_bit, lowest_bit
from daymark.operators.business_days import NEIGHBOR_COLUMNS
from daymark.operators.dimension import rule_independent_columns

ROW_KEY = ("calendar_id", "calendar_date")
YEAR_KEY = ("calendar_id", "calendar_year")

# The columns in which two calendars can differ on the same date.
CALENDAR_SPECIFIC_COLUMNS = (
    "is_current_date",
    "is_current_year",
    "is_business_day",
    *NEIGHBOR_COLUMNS,
    "is_holiday",
    "is_org_holiday",
    "holiday_name",
    "holiday_season_name",
    "loaded_at",
)

_PATTERN_BITS = 20


def date_columns() -> dict[str, Column]:
    """Return the calendar columns derived from ``calendar_date`` alone."""
    columns = rule_independent_columns(col("loaded_at"))
    return {
        name: column
        for name, column in columns.items()
        if name not in (*ROW_KEY, *CALENDAR_SPECIFIC_COLUMNS)
    }


def has_standard_date_columns() -> Column:
    """Return whether a stored row's values match those computed by :func:`date_columns`."""
    return reduce(
        operator.and_,
        (col(name).eqNullSafe(column) for name, column in date_columns().items()),
    )


def collapse_years(daily_df: DataFrame) -> DataFrame:
    """Aggregate to one row per calendar and year, encoding the non-key columns as at most 366 ``patterns``.

    The input has one row per calendar and date, and may have gaps. Rows are partially aggregated before the shuffle.
    """
    day = col("calendar_date")
    offset = dayofyear("calendar_date") - 1
    value_names = [name for name in daily_df.columns if name not in ROW_KEY]
    values = (
        datediff(name, day).alias(name) if name in NEIGHBOR_COLUMNS else name
        for name in value_names
    )
    return (
        daily_df.groupBy(
            "calendar_id",
            year(day).alias("calendar_year"),
            (offset % 7).alias("_first"),
            *values
        )
        .agg(bit_or(bit(dates.floor_div(offset, 7))).alias("_weeks"))
        .groupBy(*YEAR_KEY)
        .agg(collect_list(struct("_first", "_weeks", *value_names)).alias("patterns"))
    )


def expand_years(yearly_df: DataFrame) -> DataFrame:
    """Expand :func:`collapse_years` output into daily rows, sorted within each year, keeping year-level columns."""

    def pack_pattern_days(pattern: Column, pattern_index: Column) -> Column:
        bitmask = pattern["_weeks"]
        weeks = F.filter(
            sequence(lowest_bit(bitmask), highest_bit(bitmask)),
            lambda week: getbit(bitmask, week) == 1,
        )
        return transform(
            weeks,
            lambda week: shiftleft(pattern["_first"] + 7 * week, _PATTERN_BITS)
            + pattern_index,
        )

    packed_df = yearly_df.withColumn(
        "_days", sort_array(flatten(transform("patterns", pack_pattern_days)))
    )
    day = date_add(
        dates.first_day_of_year(col("calendar_year")), shiftright("_day", _PATTERN_BITS)
    )
    pattern = get("patterns", col("_day") % (1 << _PATTERN_BITS))
    value_names = yearly_df.schema["patterns"].dataType.elementType.names[2:]
    values = {
        name: (
            date_add(day, pattern[name]) if name in NEIGHBOR_COLUMNS else pattern[name]
        )
        for name in value_names
    }
    # With a plain explode, Spark would compute the array a second time to check that it is non-empty.
    daily_df = packed_df.withColumn("_day", explode_outer("_days"))
    return daily_df.withColumns({"calendar_date": day, **values}).drop(
        "patterns", "_days", "_day"
    )


def with_date_map(yearly_df: DataFrame, daily_df: DataFrame, name: str) -> DataFrame:
    """Add a column of ``daily_df`` (unique by calendar and date) as a date-keyed map; null for years without rows."""
    date_map = map_from_entries(collect_list(struct("calendar_date", name))).alias(name)
    maps_df = daily_df.groupBy(
        "calendar_id", year("calendar_date").alias("calendar_year")
    ).agg(date_map)
    return yearly_df.join(maps_df.hint("merge"), list(YEAR_KEY), "left")


def explode_years_with_values(yearly_df: DataFrame, name: str) -> DataFrame:
    """Apply :func:`expand_years` and replace the map added by :func:`with_date_map` with each date's value."""
    return expand_years(yearly_df).withColumn(
        name, try_element_at(name, "calendar_date")
    )
