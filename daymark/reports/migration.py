"""Impact analysis for migrating calendars from parity mode to the corrected rules."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    sequence,
    struct,
    trunc,
    when,
)

from daymark.functions import attributes, dates, parity, seasons
from daymark.functions.money import sum_amounts
from daymark.operators import units
from daymark.operators.dimension import enrich
from daymark.operators.joins import join_lookup
from daymark.reports.postings import filter_to_calendar_range, aggregate_postings_by
from daymark.spec import STANDARD_SPEC, CalendarSpec

# Columns that can differ in parity mode, ignoring null-versus-false differences.
_PARITY_FLAGS = ("is_business_day", "is_holiday", "is_org_holiday", "is_holiday_season")
_PARITY_VALUES = (
    "year_quarter_label",
    "previous_business_day",
    "next_business_day",
    "holiday_name",
    "holiday_season_name",
)
_COMPARED = (*_PARITY_FLAGS, *_PARITY_VALUES)


def _build_diff_flags(legacy_columns: dict[str, Column]) -> dict[str, Column]:
    """Build a flag per compared column marking where corrected and legacy values differ.

    Null legacy flags are treated as false.
    """
    return {
        **{
            name: legacy_columns[name].eqNullSafe(True) != col(name)
            for name in _PARITY_FLAGS
        },
        **{
            name: ~legacy_columns[name].eqNullSafe(col(name)) for name in _PARITY_VALUES
        },
    }


def _explode_differing_columns(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``column_name`` flagged by :func:`_build_diff_flags`."""
    differing_names = array(*(when(col(name), name) for name in _COMPARED))
    return df.withColumn("column_name", explode(differing_names)).filter(
        col("column_name").isNotNull()
    )


def _expand_years_with_case_key(calendars: DataFrame) -> DataFrame:
    """Return one row per calendar and year, with a ``case`` key of all inputs that determine its differences."""
    year = col("year")
    start = col("start_date")
    as_of_date = dates.as_date("as_of")
    year_start = dates.first_day_of_year(year)
    prior_year_start = dates.first_day_of_year(year - 1)
    canonical_as_of = when(
        F.year(as_of_date) == year, trunc(as_of_date, "quarter")
    ).otherwise(prior_year_start)
    case_key = struct(
        greatest(start, year_start).alias("start_date"),
        least("end_date", dates.year_end(year_start)).alias("end_date"),
        canonical_as_of.cast("timestamp_ntz").alias("as_of"),
        (start <= prior_year_start).alias("holds_last_season"),
    )
    years = explode(sequence(F.year(start), F.year("end_date")))
    return (
        units.get_valid_calendars(calendars)
        .withColumn("year", years)
        .select("calendar_id", case_key.alias("case"))
    )


def _compute_differences_by_case(cases: DataFrame) -> DataFrame:
    """Build a calendar for each case and collect its differing columns (at most nine)."""
    day = col("calendar_date")
    start = col("start_date")
    case_calendars = cases.select(col("case").alias("calendar_id"), "case.*")
    corrected_days = units.expand_unit_days(
        units.build_calendar_years(case_calendars, rules=None)
    ).withColumns(
        {
            "start_date": when(
                col("calendar_id.holds_last_season"), add_months(start, -12)
            ).otherwise(start),
            "year_quarter_label": attributes.year_quarter_label(day),
            **seasons.season_columns(day),
        }
    )
    diff_flags = _build_diff_flags(units.legacy_day_columns())
    # Pre-aggregate days with the same diff flags before exploding into one row per differing column.
    diff_patterns = (
        corrected_days.withColumns(diff_flags)
        .groupBy("calendar_id", *diff_flags)
        .agg(
            count("*").alias("days_differing"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )
    diffs_by_column = _aggregate_differences_by_column(
        _explode_differing_columns(diff_patterns)
    )
    differences = collect_list(struct(*diffs_by_column.columns[1:])).alias(
        "differences"
    )
    return diffs_by_column.groupBy(col("calendar_id").alias("case")).agg(differences)


def _aggregate_differences_by_column(differences: DataFrame) -> DataFrame:
    return differences.groupBy("calendar_id", "column_name").agg(
        F.sum("days_differing").alias("days_differing"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def compute_parity_differences(calendars: DataFrame) -> DataFrame:
    """Count the days on which parity mode differs from the corrected rules, per calendar and column.

    Only built-in holidays apply, and null flags are treated as false. Most calendars have full years in
    common, so cases are deduplicated before the day-by-day comparison.
    """
    calendar_years = _expand_years_with_case_key(calendars)
    yearly_diffs = join_lookup(
        calendar_years,
        _compute_differences_by_case(calendar_years.select("case").distinct()),
        ["case"],
        "inner",
    )
    return _aggregate_differences_by_column(
        yearly_diffs.select("calendar_id", inline("differences"))
    )


def summarize_restated_postings(
    postings: DataFrame, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Count and sum the postings affected by the migration, per category, quarter and calendar column.

    This shows report owners which figures would be restated and gives an upper bound on the change.
    """
    day = col("calendar_date")
    daily_totals = aggregate_postings_by(
        filter_to_calendar_range(postings, spec), "category", "calendar_date"
    )
    diff_flags = _build_diff_flags(
        parity.legacy_columns(day, *spec.bounds(), spec.clock(), spec.holidays)
    )
    sum_exprs = F.sum("posting_count").alias("posting_count"), sum_amounts(
        "amount"
    ).alias("amount")
    diff_patterns = (
        enrich(daily_totals, day, replace(spec, parity=False), _COMPARED)
        .withColumns(diff_flags)
        .groupBy("category", trunc(day, "quarter").alias("quarter_start"), *diff_flags)
        .agg(*sum_exprs)
    )
    return (
        _explode_differing_columns(diff_patterns)
        .groupBy("category", "quarter_start", "column_name")
        .agg(*sum_exprs)
    )
