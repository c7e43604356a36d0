"""Reports on postings by calendar period."""

from pyspark.sql import DataFrame, SparkSession

from daymark.plans.defaults import REPORTING_SPEC
from daymark.reports import accounts, estimates, fiscal, migration, patterns
from daymark.sources.tables import read_table
from daymark.spec import CalendarSpec


def fiscal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each category's totals and active accounts by fiscal month, quarter and year."""
    return fiscal.rollup_by_period(read_table(spark, data_dir, "postings"))


def business_day_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's monthly amount per business day, using the unit's calendar."""
    return fiscal.compute_run_rates(
        read_table(spark, data_dir, "postings"),
        read_table(spark, data_dir, "holiday_rules"),
    )


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings by posting month and booking month, deferring late arrivals to the next open month."""
    return fiscal.aggregate_by_booking_month(read_table(spark, data_dir, "postings"))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's weekly totals and week-over-week change."""
    return accounts.compute_weekly_totals(read_table(spark, data_dir, "postings"))


def period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's week-, month-, quarter- and year-to-date totals."""
    return accounts.compute_period_to_date_totals(
        read_table(spark, data_dir, "postings")
    )


def current_year_scorecard(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = REPORTING_SPEC
) -> DataFrame:
    """Compute each account's current-day, previous-business-day and year-to-date totals, with year-over-year growth."""
    return accounts.build_scorecard(read_table(spark, data_dir, "postings"), spec)


def rolling_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling total over 20 business days."""
    return accounts.compute_rolling_totals(read_table(spark, data_dir, "postings"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for account cohorts defined by their first active quarter."""
    return accounts.compute_cohort_retention(read_table(spark, data_dir, "postings"))


def same_weekday_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily total with the matching weekday a year earlier."""
    return patterns.compare_year_over_year(read_table(spark, data_dir, "postings"))


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in posting volume for each holiday and category."""
    return patterns.compute_holiday_lift(read_table(spark, data_dir, "postings"))


def season_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's holiday season running total with the previous season's."""
    return patterns.compute_season_pacing(read_table(spark, data_dir, "postings"))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies (outages and spikes) in each category's daily count."""
    return patterns.detect_daily_anomalies(read_table(spark, data_dir, "postings"))


def parity_restatement(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = REPORTING_SPEC
) -> DataFrame:
    """Summarize the count and amount of postings whose calendar columns change when parity mode is disabled."""
    return migration.summarize_restated_postings(
        read_table(spark, data_dir, "postings"), spec
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account counts at every grain from day to year."""
    return estimates.active_accounts(read_table(spark, data_dir, "postings"))


def approx_season_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts in each holiday season, with estimated counts."""
    return estimates.estimate_heavy_hitters(read_table(spark, data_dir, "postings"))
