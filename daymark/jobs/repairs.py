"""Jobs that keep denormalized calendar columns in fact tables in sync with their calendars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from daymark.functions.dates import as_date
from daymark.operators.edits import ROW_KEY
from daymark.operators.joins import join_measured_lookup, measure_size_bytes
from daymark.operators.unit_facts import with_unit_calendar
from daymark.reports.postings import deduplicate_postings
from daymark.sources.store import StoredTable
from daymark.sources.workspace import checkpoint

# Maps each calendar column stored on a posting to the column that holds its old value in the repair report.
PREVIOUS_VALUE_COLUMNS = {
    "holiday_name": "was_holiday_name",
    "is_org_holiday": "was_org_holiday",
    "is_business_day": "was_business_day",
    "next_business_day": "was_next_business_day",
}


class EnrichedPostings:
    """Deduplicated postings under ``path``, partitioned by year and enriched from their unit's calendar where covered."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark,
            f"{path}/postings",
            partition_by="IF(covered, year(calendar_date), 0)",
        )

    def load(self, postings: DataFrame, calendars: DataFrame, rules: DataFrame) -> None:
        """Overwrite the table with the postings enriched from the unedited calendars."""
        unique_postings = deduplicate_postings(
            postings.withColumn("calendar_date", as_date("posted_at")), *ROW_KEY
        )
        self.table.replace(
            with_unit_calendar(
                unique_postings,
                "calendar_date",
                calendars,
                rules,
                list(PREVIOUS_VALUE_COLUMNS),
            )
        )

    def repair(self, days: DataFrame) -> DataFrame:
        """Update covered postings from their matching row in ``days``, which only needs to contain changed rows.

        Returns each updated posting with its old values and the new ones read back from the table. Only the
        affected year partitions are rewritten, in one atomic commit, so the repair is idempotent.
        """
        days = checkpoint(days.select(*ROW_KEY, *PREVIOUS_VALUE_COLUMNS))
        lookup_bytes = measure_size_bytes(days)
        lookup = days.select(*ROW_KEY, struct(*PREVIOUS_VALUE_COLUMNS).alias("new"))
        is_stale = col("covered") & (col("new") != struct(*PREVIOUS_VALUE_COLUMNS))
        stale_rows = join_measured_lookup(
            self.table.read(), lookup, ROW_KEY, lookup_bytes, "inner"
        ).filter(is_stale)
        stale_rows = checkpoint(
            stale_rows.drop("new").withColumnsRenamed(PREVIOUS_VALUE_COLUMNS)
        )

        partitions = self.table.partitions_of(stale_rows)
        stored_rows = self.table.read(partitions)
        update_exprs = {
            name: when(is_stale, col("new")[name]).otherwise(col(name))
            for name in PREVIOUS_VALUE_COLUMNS
        }
        repaired_rows = (
            join_measured_lookup(stored_rows, lookup, ROW_KEY, lookup_bytes)
            .withColumns(update_exprs)
            .select(*stored_rows.columns)
        )
        self.table.replace_partitions(partitions, repaired_rows)
        current_rows = self.table.read(partitions).select(
            "posting_id", *PREVIOUS_VALUE_COLUMNS
        )
        return stale_rows.select(
            "posting_id", *ROW_KEY, *PREVIOUS_VALUE_COLUMNS.values()
        ).join(current_rows.hint("merge"), "posting_id")
