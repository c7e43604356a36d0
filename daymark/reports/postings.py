"""Filtering, deduplication and aggregation helpers shared by the posting reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from daymark.functions.dates import as_date
from daymark.functions.money import sum_amounts
from daymark.spec import CalendarSpec


def filter_to_calendar_range(postings: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Derive ``calendar_date`` from ``posted_at`` and keep the postings within the calendar range."""
    return postings.withColumn("calendar_date", as_date("posted_at")).filter(
        spec.covers(col("calendar_date"))
    )


def drop_null_accounts(postings: DataFrame) -> DataFrame:
    """Drop rows with a null ``account_id``."""
    return postings.filter(col("account_id").isNotNull())


def left_out(
    postings: DataFrame, spec: CalendarSpec, needs_account: bool = False
) -> DataFrame:
    """Return the postings excluded by :func:`filter_to_calendar_range`, with the reason in ``status``.

    If ``needs_account`` is true, also return those excluded by :func:`drop_null_accounts`.
    """
    posted_date = as_date("posted_at")
    status = when(posted_date.isNull(), "undated").when(
        ~spec.covers(posted_date), "outside_calendar"
    )
    if needs_account:
        status = status.when(col("account_id").isNull(), "no_account")
    return postings.withColumn("status", status).filter(col("status").isNotNull())


def deduplicate_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Select ``posting_id`` and the given columns, and drop duplicate rows.

    Rows with the same id are exact duplicates, so ``distinct`` on a narrow projection is enough. It
    deduplicates within each task before the shuffle, however many duplicates a posting has.
    """
    return postings.select("posting_id", *columns).distinct()


def count_postings_by(postings: DataFrame, *group_keys: str) -> DataFrame:
    """Count the distinct postings in each group as ``posting_count``."""
    return (
        deduplicate_postings(postings, *group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("posting_count"))
    )


def aggregate_postings_by(postings: DataFrame, *group_keys: str) -> DataFrame:
    """Deduplicate postings and compute ``posting_count`` and total ``amount`` per group. Null amounts count as zero."""
    deduplicated = deduplicate_postings(postings, *group_keys, "amount")
    return deduplicated.groupBy(*group_keys).agg(
        count("*").alias("posting_count"), sum_amounts("amount").alias("amount")
    )
