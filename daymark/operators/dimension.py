"""Build the 59-column calendar dimension and join its columns to fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from daymark.functions import attributes, holidays, parity, seasons
from daymark.functions.dates import as_date, is_weekday
from daymark.operators.business_days import BusinessDays
from daymark.operators.columns import require_columns_absent
from daymark.operators.joins import join_lookup, join_bounded_lookup
from daymark.operators.spine import date_spine
from daymark.schema import COLUMN_NAMES
from daymark.spec import STANDARD_SPEC, CalendarSpec


def rule_independent_columns(
    clock: Column, required_columns: Sequence[str] = COLUMN_NAMES
) -> dict[str, Column]:
    """Derive the required columns that depend only on ``calendar_date`` and ``clock``; may return extra columns."""
    day = F.col("calendar_date")
    return {
        **{
            name: build_column(day)
            for name, build_column in attributes.ALL.items()
            if name in required_columns
        },
        **attributes.clock_columns(day, clock),
        **seasons.season_columns(day),
        "is_weekday": is_weekday(day),
    }


def build_calendar(
    spark: SparkSession,
    spec: CalendarSpec = STANDARD_SPEC,
    columns: Sequence[str] = COLUMN_NAMES,
) -> DataFrame:
    """Build the calendar dimension: one row per day in the spec's range, with all 59 columns or the given subset."""
    day, clock = F.col("calendar_date"), spec.clock()
    if spec.parity:
        days_df = date_spine(spark, spec.start, spec.end)
        rule_columns = parity.legacy_columns(
            day, *spec.bounds(), clock, spec.holidays, last_in_range=True
        )
    else:
        days_df = BusinessDays(spark, spec).days.filter(spec.covers(day))
        rule_columns = holidays.holiday_columns(day, spec.holidays)
    return days_df.withColumns(
        {**rule_independent_columns(clock, columns), **rule_columns}
    ).select(*columns)


def enrich(
    df: DataFrame,
    col: str | Column,
    calendar: DataFrame | CalendarSpec,
    columns: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Left join the selected calendar columns to a batch or streaming DataFrame by date.

    ``calendar`` is a table with one row per ``calendar_date``, or a spec to build one from. Unmatched dates
    get nulls. On a stream the join is stateless, so late rows are never dropped.
    """
    output_names = [prefix + name for name in columns]
    require_columns_absent(df, output_names)
    facts_df = df.withColumn("_day_key", unix_date(as_date(col)))

    def build_lookup(days_df: DataFrame) -> DataFrame:
        return days_df.select(unix_date("calendar_date"), *columns).toDF(
            "_day_key", *output_names
        )

    if isinstance(calendar, CalendarSpec):
        days_df = build_calendar(
            df.sparkSession, calendar, sorted({"calendar_date", *columns})
        )
        return join_bounded_lookup(
            facts_df, build_lookup(days_df), ["_day_key"], calendar.day_count
        ).drop("_day_key")
    return join_lookup(facts_df, build_lookup(calendar), ["_day_key"]).drop("_day_key")
