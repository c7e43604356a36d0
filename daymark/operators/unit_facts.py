"""Join facts to their unit's calendar by ``calendar_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    datediff,
    greatest,
    least,
    lit,
    when,
    year,
)

from daymark.functions.dates import as_date
from daymark.functions.holidays import is_business_day
from daymark.functions.zones import resolve_time_zone
from daymark.operators.columns import append_columns, require_columns_absent
from daymark.operators.joins import join_lookup
from daymark.operators.own_business_days import get_required_date_ranges
from daymark.operators.units import (
    build_calendar_years,
    rule_dependent_columns,
    range_error_reason,
    get_valid_calendars,
)
from daymark.sources.workspace import checkpoint
from daymark.spec import STANDARD_SPEC, CalendarSpec


def _clip_calendars_to_facts(
    calendars: DataFrame, df: DataFrame, day: Column
) -> DataFrame:
    """Return the valid calendars that have facts, each clipped to the date range of its facts."""
    clipped_bounds = {
        "start_date": greatest("start_date", "first_date"),
        "end_date": least("end_date", "last_date"),
    }
    return checkpoint(
        get_valid_calendars(calendars)
        .join(get_required_date_ranges(df, day, day), "calendar_id")
        .withColumns(clipped_bounds)
    )


def with_unit_calendar(
    df: DataFrame,
    date_col: str | Column,
    calendars: DataFrame,
    rules: DataFrame,
    columns: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Add ``covered`` and the requested holiday and business-day columns from each row's unit calendar.

    A row is covered if its calendar exists and the date is within that calendar's range; otherwise the columns are null.
    Facts are joined to one row per calendar and year, so calendars are never exploded into daily rows.
    """
    day = as_date(date_col)
    required_calendars = (
        calendars if df.isStreaming else _clip_calendars_to_facts(calendars, df, day)
    )
    calendar_years = build_calendar_years(required_calendars, rules).selectExpr(
        "calendar_id",
        "calendar_year AS _year",
        "start_date AS _start",
        "end_date AS _end",
        "holidays AS _holidays",
    )
    joined = join_lookup(
        df.withColumn("_year", year(day)), calendar_years, ["calendar_id", "_year"]
    )
    joined = joined.withColumn(
        "_day", when(day.between(col("_start"), col("_end")), day)
    )
    unit_columns = rule_dependent_columns(col("_day"), col("_holidays"))
    new_columns = {
        "covered": col("_day").isNotNull(),
        **{name: unit_columns[name] for name in columns},
    }
    return append_columns(joined, new_columns, prefix).select(
        *df.columns, *(prefix + name for name in new_columns)
    )


def with_local_day(
    df: DataFrame,
    timestamp_col: str,
    calendars: DataFrame,
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Interpret a timezone-naive timestamp as UTC and add the local time and date in the unit's time zone.

    Adds ``local_ts``, ``local_date``, ``day_shift`` (local minus UTC date) and ``is_business_day``. All are
    null if the UTC date is outside the spec's range, or if the calendar or its time zone is unknown.
    """
    new_columns = ["local_ts", "local_date", "day_shift", "is_business_day"]
    require_columns_absent(df, new_columns)
    time_zones = calendars.select(
        "calendar_id", resolve_time_zone(col("time_zone")).alias("_zone")
    )
    utc_day = as_date(timestamp_col)
    local_day = col("local_date")
    return (
        join_lookup(df, time_zones, ["calendar_id"])
        .withColumn(
            "local_ts",
            when(
                spec.covers(utc_day),
                convert_timezone(lit("UTC"), col("_zone"), timestamp_col),
            ),
        )
        .withColumn("local_date", as_date("local_ts"))
        .withColumns(
            {
                "day_shift": datediff(local_day, utc_day),
                "is_business_day": is_business_day(local_day, spec.holidays),
            }
        )
        .select(*df.columns, *new_columns)
    )


def audit_coverage(df: DataFrame, date_col: str, calendars: DataFrame) -> DataFrame:
    """Count facts by calendar and coverage status, with the first and last date of each group.

    ``status`` is ``undated``, ``unknown_calendar``, ``unusable_range``, ``before_start``, ``after_end`` or
    ``covered``, whichever applies first. The dates show how far a calendar must be extended.
    """
    day = col("day")
    # Pre-aggregate to one row per calendar and day, so a high-volume calendar does not skew the join.
    daily_counts = df.groupBy("calendar_id", as_date(date_col).alias("day")).count()
    ranges = calendars.select(
        "calendar_id",
        "start_date",
        "end_date",
        range_error_reason().isNull().alias("usable"),
    )
    status = (
        when(day.isNull(), "undated")
        .when(col("usable").isNull(), "unknown_calendar")
        .when(~col("usable"), "unusable_range")
        .when(day < col("start_date"), "before_start")
        .when(day > col("end_date"), "after_end")
        .otherwise("covered")
    )
    return (
        daily_counts.join(ranges, "calendar_id", "left")
        .groupBy("calendar_id", status.alias("status"))
        .agg(
            F.sum("count").alias("row_count"),
            count(day).alias("distinct_days"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )
