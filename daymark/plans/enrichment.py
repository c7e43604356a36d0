"""Queries that join fact tables to the shared calendar or to per-unit calendars."""

from pyspark.sql import DataFrame, SparkSession

from daymark.operators.dimension import enrich
from daymark.operators.settlement import with_joint_settlement
from daymark.operators.unit_facts import (
    audit_coverage,
    with_local_day,
    with_unit_calendar,
)
from daymark.plans.defaults import LEGACY_REPORTING_SPEC, ORDER_YEARS_SPEC
from daymark.reports.orders import compute_lead_times, compute_quarterly_revenue
from daymark.reports.postings import deduplicate_postings
from daymark.sources.tables import read_table
from daymark.spec import CalendarSpec


def enrich_orders(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = ORDER_YEARS_SPEC
) -> DataFrame:
    """Aggregate orders and revenue by fiscal quarter, split into business and non-business days."""
    return compute_quarterly_revenue(read_table(spark, data_dir, "orders"), spec)


def ship_lead_days(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = ORDER_YEARS_SPEC
) -> DataFrame:
    """Compute order-to-shipment lead times in business days by quarter and priority."""
    return compute_lead_times(
        read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "lineitem"),
        spec,
    )


def parity_enrich(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = LEGACY_REPORTING_SPEC
) -> DataFrame:
    """Enrich each posting with legacy flags, year-quarter label, adjacent business days and holiday name."""
    columns = (
        "is_current_date",
        "is_current_year",
        "year_quarter_label",
        "is_business_day",
        "previous_business_day",
        "next_business_day",
        "is_holiday",
        "is_org_holiday",
        "holiday_name",
        "is_holiday_season",
    )
    return enrich(
        read_table(spark, data_dir, "postings"), "posted_at", spec, columns
    ).select("posting_id", *columns)


def own_calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with holiday and business day columns from its unit's calendar."""
    postings, calendars, rules = (
        read_table(spark, data_dir, t)
        for t in ("postings", "calendars", "holiday_rules")
    )
    columns = ("holiday_name", "is_org_holiday", "is_business_day", "next_business_day")
    enriched = with_unit_calendar(postings, "posted_at", calendars, rules, columns)
    return enriched.select("posting_id", "calendar_id", "covered", *columns)


def local_day_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's local timestamp, date and business day flag in its unit's time zone."""
    postings = read_table(spark, data_dir, "postings")
    calendars = read_table(spark, data_dir, "calendars")
    localized = with_local_day(postings, "posted_at", calendars)
    return localized.select(
        "posting_id", "local_ts", "local_date", "day_shift", "is_business_day"
    )


def joint_settlement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's T+2 settlement date, counting only business days common to both parties."""
    postings = read_table(spark, data_dir, "postings")
    rules = read_table(spark, data_dir, "holiday_rules")
    return with_joint_settlement(postings, "posted_at", rules).select(
        "posting_id", "settlement_date", "days_to_settle"
    )


def calendar_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each calendar's deduplicated postings by whether they fall within its date range."""
    postings = deduplicate_postings(
        read_table(spark, data_dir, "postings"), "calendar_id", "posted_at"
    )
    audit = audit_coverage(
        postings, "posted_at", read_table(spark, data_dir, "calendars")
    )
    return audit.withColumnRenamed("row_count", "posting_count")
