"""Row-level calendar attributes for fact tables. All input rows are preserved, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from daymark.operators import attributes, business_days
from daymark.plans.defaults import LEGACY_REPORTING_SPEC, REPORTING_SPEC
from daymark.sources.tables import read_table
from daymark.spec import STANDARD_SPEC, CalendarSpec


def _apply_to_postings(
    spark: SparkSession, data_dir: str, operator, *arguments
) -> DataFrame:
    postings = read_table(spark, data_dir, "postings").select("posting_id", "posted_at")
    return operator(postings, "posted_at", *arguments).drop("posted_at")


def _apply_to_tickets(spark: SparkSession, data_dir: str, operator) -> DataFrame:
    tickets = read_table(spark, data_dir, "tickets").select(
        "ticket_id", "opened_at", "closed_at"
    )
    return operator(tickets, "opened_at", "closed_at").drop("opened_at", "closed_at")


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's serial date key, date, midnight timestamp and numeric date."""
    return _apply_to_postings(spark, data_dir, attributes.with_date_keys)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's year, quarter and month, and its day number within each period."""
    return _apply_to_postings(spark, data_dir, attributes.with_date_parts)


def date_labels(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return each posting's English day, month, quarter and year labels."""
    return _apply_to_postings(spark, data_dir, attributes.with_date_labels, spec)


def week_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's week number within the year, month and quarter."""
    return _apply_to_postings(spark, data_dir, attributes.with_week_numbers)


def weekday_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence number of each posting's weekday within its month, quarter and year."""
    return _apply_to_postings(spark, data_dir, attributes.with_weekday_occurrence)


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of each posting's week, month, quarter and year."""
    return _apply_to_postings(spark, data_dir, attributes.with_period_bounds)


def period_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days in each posting's month and a leap year flag."""
    return _apply_to_postings(spark, data_dir, attributes.with_period_lengths)


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fiscal period columns for each posting."""
    return _apply_to_postings(spark, data_dir, attributes.with_fiscal_periods)


def current_flags(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = REPORTING_SPEC
) -> DataFrame:
    """Return each posting's current-date and current-year flags, with the load timestamp."""
    return _apply_to_postings(spark, data_dir, attributes.with_current_flags, spec)


def holidays(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return the holiday, if any, on each posting's date."""
    return _apply_to_postings(spark, data_dir, attributes.with_holidays, spec)


def business_flags(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return the weekday and business day flags for each posting."""
    return _apply_to_postings(spark, data_dir, attributes.with_business_flags, spec)


def business_neighbors(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Return the previous and next business days for each posting."""
    return _apply_to_postings(
        spark, data_dir, business_days.with_business_neighbors, spec
    )


def holiday_season(
    spark: SparkSession, data_dir: str, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Flag whether each posting falls in the holiday season."""
    return _apply_to_postings(spark, data_dir, attributes.with_holiday_season, spec)


def date_labels_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy date labels, where the year-quarter label comes from the as-of timestamp."""
    return date_labels(spark, data_dir, LEGACY_REPORTING_SPEC)


def current_flags_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy current-date and current-year flags, which are true or null."""
    return current_flags(spark, data_dir, LEGACY_REPORTING_SPEC)


def holidays_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy holiday columns: flags are true or null, and holidays observed on a Friday are missed."""
    return holidays(spark, data_dir, LEGACY_REPORTING_SPEC)


def business_flags_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy business day flags, which treat holidays observed on a Friday as business days."""
    return business_flags(spark, data_dir, LEGACY_REPORTING_SPEC)


def business_neighbors_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy previous and next business days: adjacent weekdays within the month, ignoring holidays."""
    return business_neighbors(spark, data_dir, LEGACY_REPORTING_SPEC)


def holiday_season_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy holiday season flag, which is true or null, with a null season name."""
    return holiday_season(spark, data_dir, LEGACY_REPORTING_SPEC)


def business_day_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each posting's date by the number of business days in its ``settle_days`` column."""
    shifted = business_days.shift_business_days(
        read_table(spark, data_dir, "postings"), "posted_at", "settle_days"
    )
    return shifted.select("posting_id", "settle_days", "shifted_date")


def business_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticket's turnaround time into business days, weekend days and holidays."""
    return _apply_to_tickets(spark, data_dir, business_days.with_days_between)


def period_boundaries_crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day, week, month, quarter and year boundaries between each ticket's open and close times."""
    return _apply_to_tickets(spark, data_dir, attributes.with_boundaries_crossed)
