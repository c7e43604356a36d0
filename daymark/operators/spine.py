"""Generate date spines and fill gaps in daily series."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    make_date,
    make_dt_interval,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from daymark.functions.dates import date_literal, first_day_of_year
from daymark.operators.columns import require_columns_absent
from daymark.operators.joins import spread
from daymark.spec import CalendarSpec

_CHUNK_DAYS = 366


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Return one ``calendar_date`` row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(CalendarSpec(start, end).day_count)
    return offsets.select(
        date_add(date_literal(start), col("id").cast("int")).alias("calendar_date")
    )


def days_of_year(year: Column) -> Column:
    """Return the dates of ``year`` between the row's ``start_date`` and ``end_date``. The range must overlap the year."""
    first_date = greatest("start_date", first_day_of_year(year))
    return sequence(first_date, least("end_date", make_date(year, lit(12), lit(31))))


def expand_ranges(ranges: DataFrame, key: str) -> DataFrame:
    """Explode each row into one row per ``calendar_date`` from its ``start_date`` to its ``end_date``.

    Null or reversed bounds produce no rows. Ranges are split by year and repartitioned before being exploded
    into days, so a century-long range does not cause task skew and daily rows are never shuffled.
    """
    years = explode(sequence(F.year("start_date"), F.year("end_date")))
    yearly_ranges = ranges.filter(col("start_date") <= col("end_date")).withColumn(
        "_year", years
    )
    daily_rows = spread(yearly_ranges, key, "_year").withColumn(
        "calendar_date", explode(days_of_year(col("_year")))
    )
    return daily_rows.drop("_year")


def fill_date_gaps(
    df: DataFrame, keys: Sequence[str], date_col: str, flag_col: str = "is_added"
) -> DataFrame:
    """Add rows for the missing days between each key's first and last date, with null in the other columns.

    The input must have one row per key and day, so each window partition is bounded by its date range. A null
    key is treated as a separate series, and rows with a null date are dropped. ``flag_col`` marks the added rows.
    Gaps are chunked and repartitioned before being exploded into days, so a long gap does not cause task skew.
    """
    require_columns_absent(df, [flag_col])
    day = col(date_col)
    gap_end = coalesce(
        date_sub(lead(day).over(Window.partitionBy(*keys).orderBy(day)), 1), day
    )
    ranges = df.filter(day.isNotNull()).withColumn("_until", greatest(gap_end, day))
    chunks = ranges.withColumn(
        "_from", explode(sequence(day, "_until", make_dt_interval(lit(_CHUNK_DAYS))))
    )
    chunk_end = least("_until", date_add("_from", _CHUNK_DAYS - 1))
    daily_rows = spread(chunks, *keys, "_from").withColumn(
        "_day", explode(sequence("_from", chunk_end))
    )
    is_added = col("_day") > day
    value_columns = {
        name: when(~is_added, col(name))
        for name in df.columns
        if name not in (*keys, date_col)
    }
    return daily_rows.withColumns(
        {**value_columns, flag_col: is_added, date_col: col("_day")}
    ).drop("_from", "_until", "_day")


def fill_missing_dates(
    df: DataFrame,
    group_columns: Sequence[str],
    start: Column,
    end: Column,
    value_col: str,
) -> DataFrame:
    """Return one row per group and ``calendar_date`` from ``start`` to ``end``, filling missing values with zero.

    The input must have one row per group and day, and the bounds must be derived from ``group_columns``. A group
    should span at most a few years, because its daily values are collected into a single map.
    """
    values_by_date = map_from_entries(collect_list(struct("calendar_date", value_col)))
    groups = df.groupBy(*group_columns).agg(values_by_date.alias("_values"))
    daily_rows = groups.withColumn("calendar_date", explode(sequence(start, end)))
    return daily_rows.withColumn(
        value_col, coalesce(try_element_at("_values", "calendar_date"), lit(0))
    ).drop("_values")
