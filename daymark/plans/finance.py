"""Reports on balances, agreements and budgets."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daymark.reports import agreements, balances, budgets
from daymark.sources.tables import read_table

PLANNING_HORIZON = dt.date(2026, 12, 31)


def date_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily balances, filling date gaps with null-balance rows."""
    return balances.gap_free_series(read_table(spark, data_dir, "daily_balances"))


def monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's average and closing balance by month."""
    return balances.compute_monthly_balances(
        read_table(spark, data_dir, "daily_balances")
    )


def missing_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive business days missing from each account's balance feed."""
    return balances.find_feed_gaps(read_table(spark, data_dir, "daily_balances"))


def agreement_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each agreement's amount by fiscal month, exact to the cent."""
    return agreements.prorate_by_month(read_table(spark, data_dir, "agreements"))


def billing_schedule(
    spark: SparkSession, data_dir: str, horizon: dt.date = PLANNING_HORIZON
) -> DataFrame:
    """Generate each agreement's billing dates, applying its business-day roll convention."""
    return agreements.generate_billing_dates(
        read_table(spark, data_dir, "agreements"), horizon
    )


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's agreements into continuous coverage intervals."""
    return agreements.merge_coverage_intervals(
        read_table(spark, data_dir, "agreements")
    )


def period_label_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each budget's period label to a date range."""
    return budgets.resolve_periods(read_table(spark, data_dir, "budgets"))


def budget_phasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each budget to daily targets across its unit's business days."""
    return budgets.allocate_daily_targets(
        read_table(spark, data_dir, "budgets"),
        read_table(spark, data_dir, "holiday_rules"),
    )


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each budget with the actuals for its period and report the date it was first exceeded."""
    return budgets.compare_to_actuals(
        read_table(spark, data_dir, "budgets"), read_table(spark, data_dir, "postings")
    )
