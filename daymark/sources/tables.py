"""Read input tables with explicit schemas from ``<data_dir>/<name>.parquet`` (a file or a folder).

Each table's first column is its id. Most other columns are nullable, and foreign keys may reference missing rows.
"""

from pyspark.sql import DataFrame, SparkSession

from daymark.sources.files import Folder

SCHEMAS = {
    # One row per unit, with its inclusive date range and the as-of timestamp of its last load.
    "calendars": """
        calendar_id bigint, calendar_name string, time_zone string, start_date date, end_date date,
        as_of timestamp_ntz""",
    # Unit-specific holidays in addition to the built-in ones, with the fields of a HolidayRule.
    "holiday_rules": """
        rule_id bigint, calendar_id bigint, rule_order int, holiday_name string, rule_kind string,
        rule_month int, day_from int, day_to int, day_of_week int, first_year int, year_step int,
        closes boolean, is_org boolean""",
    # Manual overrides of individual values in stored calendars. Rows with the same id are exact duplicates.
    "calendar_edits": """
        edit_id bigint, calendar_id bigint, calendar_date date, column_name string, new_value string,
        edited_at timestamp_ntz, reason string""",
    # Financial transactions with event time and arrival time. Rows with the same id are exact duplicates.
    "postings": """
        posting_id bigint, account_id bigint, calendar_id bigint, counter_calendar_id bigint,
        category string, posted_at timestamp_ntz, received_at timestamp_ntz, amount decimal(14,2),
        settle_days int, memo string""",
    # Additional postings that some units report only as counts. Rows with the same id are exact duplicates.
    "posting_batches": "batch_id bigint, calendar_id bigint, posted_on date, posting_count int",
    # Raw CSV and JSON lines from upstream systems, numbered in arrival order.
    "feed_lines": "line_id bigint, file_name string, line_format string, raw_line string",
    # Service requests with their SLA in business days. closed_at is null for open tickets.
    "tickets": """
        ticket_id bigint, account_id bigint, calendar_id bigint, queue_name string, priority int,
        opened_at timestamp_ntz, closed_at timestamp_ntz, allowed_days int, summary string""",
    # Service agreements with their inclusive date range, total price and billing frequency.
    "agreements": """
        agreement_id bigint, account_id bigint, start_date date, end_date date, amount decimal(14,2),
        every_months int, roll_rule string""",
    # A sparse time series of end-of-day balances. A day may be reported again as a correction.
    "daily_balances": """
        reading_id bigint, account_id bigint, balance_date date, balance decimal(14,2),
        reported_at timestamp_ntz""",
    # Budgeted amounts for periods identified by free-text labels.
    "budgets": "budget_id bigint, account_id bigint, calendar_id bigint, period_label string, amount decimal(14,2)",
    # Tasks with their earliest start date and duration in business days, and the dependencies between them.
    "plan_tasks": "task_id bigint, plan_id bigint, ready_date date, work_days int, title string",
    "task_links": "task_id bigint, needs_task_id bigint",
    # Orders, their shipped line items, and site events. Line items and events may contain duplicates.
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_shipdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream. A large backlog is split across multiple micro-batches."""
    if not Folder(spark, data_dir).names(f"{name}.parquet"):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches one.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(pattern)
