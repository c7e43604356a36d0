"""Batch and streaming loads into stored tables. Streaming queries process all available files, then stop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daymark.jobs.loads import DailyTotals, ingest_feed, load_enriched
from daymark.sources.store import StoredTable
from daymark.sources.tables import read_table, stream_table
from daymark.sources.workspace import new_temp_path
from daymark.spec import STANDARD_SPEC
from daymark.streaming.enrichment import EnrichedStream
from daymark.streaming.overrides import CalendarOverrides
from daymark.streaming.streaks import ActivityStreaks
from daymark.streaming.totals import BusinessDateTotals

_REPORTING_COLUMNS = (
    "fiscal_year_label",
    "fiscal_quarter",
    "is_business_day",
    "next_business_day",
    "holiday_name",
    "is_holiday_season",
)
POSTING_COLUMNS = ("date_key", "week_start", "month_start", *_REPORTING_COLUMNS)
EVENT_COLUMNS = ("date_key", "day_name", "week_of_year", *_REPORTING_COLUMNS)


def enriched_postings_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = POSTING_COLUMNS,
) -> DataFrame:
    """Overwrite the reporting table with deduplicated postings enriched with the selected calendar columns."""
    target = StoredTable(spark, output_dir or new_temp_path(spark, "enriched-postings"))
    postings = read_table(spark, data_dir, "postings").select(
        "posting_id", "account_id", "posted_at", "amount"
    )
    load_enriched(postings, "posted_at", STANDARD_SPEC, columns, target)
    return target.read()


def feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid feed lines, quarantine invalid ones, and return every line's status."""
    base_dir = output_dir or new_temp_path(spark, "feed")
    entries = StoredTable(spark, f"{base_dir}/entries")
    quarantine = StoredTable(spark, f"{base_dir}/quarantine")
    return ingest_feed(read_table(spark, data_dir, "feed_lines"), entries, quarantine)


def daily_totals_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each new yearly batch of postings into the stored daily account totals."""
    job = DailyTotals(spark, output_dir or new_temp_path(spark, "daily-totals"))
    job.apply(read_table(spark, data_dir, "postings"))
    return job.totals.read()


def enrich_events_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Enrich the event stream with calendar columns and append it to a durable sink."""
    events = stream_table(spark, data_dir, "events").select("event_id", "ts")
    job = EnrichedStream(
        events, "ts", columns, output_dir or new_temp_path(spark, "enriched-events")
    )
    job.start().awaitTermination()
    return job.read()


def business_date_totals_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each category's totals by business date from the postings stream."""
    job = BusinessDateTotals(
        spark, output_dir or new_temp_path(spark, "business-date-totals")
    )
    job.start(stream_table(spark, data_dir, "postings")).awaitTermination()
    return job.totals.read()


def calendar_edits_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest override per calendar, date and column from the edits stream."""
    job = CalendarOverrides(
        spark, output_dir or new_temp_path(spark, "calendar-overrides")
    )
    job.start(stream_table(spark, data_dir, "calendar_edits")).awaitTermination()
    return job.overrides.read()


def activity_streaks_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each account's streaks of active business days from the postings stream."""
    job = ActivityStreaks(spark, output_dir or new_temp_path(spark, "activity-streaks"))
    job.start(stream_table(spark, data_dir, "postings")).awaitTermination()
    return job.streaks.read()
