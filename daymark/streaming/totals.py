"""Compute running totals by business date from a stream of postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from daymark.functions.money import sum_amounts
from daymark.operators.business_days import BusinessDays
from daymark.reports.postings import filter_to_calendar_range, left_out
from daymark.sources.store import StoredTable
from daymark.spec import STANDARD_SPEC, CalendarSpec
from daymark.streaming.log import MergeOnReadLog
from daymark.streaming.runner import is_new_batch, start_foreach_batch
from daymark.streaming.seen import SeenPostings


class BusinessDateTotals:
    """Maintains posting counts and amounts by category and business date under ``path``.

    Postings on non-business days roll forward to the next business day. Each posting is counted exactly once,
    even if late or duplicated. Postings with a null or out-of-range date are written to ``left_out``.
    """

    _SCHEMA = "category string, business_date date, posting_count bigint, rolled_count bigint, amount decimal(24,2)"

    def __init__(
        self, spark: SparkSession, path: str, spec: CalendarSpec = STANDARD_SPEC
    ) -> None:
        self.totals = MergeOnReadLog(
            spark, f"{path}/totals", self._SCHEMA, self._add_up
        )
        self.left_out = StoredTable(spark, f"{path}/left_out")
        self._seen = SeenPostings(spark, f"{path}/seen")
        self._days = BusinessDays(spark, spec)
        self._path = path

    def start(self, postings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start_foreach_batch(postings_df, self.apply, self._path, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch to the output tables, skipping those that already committed it."""
        spec = self._days.spec
        day = col("calendar_date")
        is_business_day = col("is_open")
        with self._seen.first_deliveries(
            batch_df, batch_id, "category", "posted_at", "amount"
        ) as postings_df:
            if is_new_batch(self.left_out, batch_id):
                self.left_out.append(
                    left_out(postings_df, spec).hint("rebalance"), batch_id
                )
            in_range_df = filter_to_calendar_range(postings_df, spec)
            in_range_df = self._days.attach(
                in_range_df,
                day,
                is_open="is_business_day",
                next_open="next_business_day",
            )
            changes_df = in_range_df.select(
                "category",
                when(is_business_day, day)
                .otherwise(col("next_open"))
                .alias("business_date"),
                lit(1).alias("posting_count"),
                (~is_business_day).cast("int").alias("rolled_count"),
                "amount",
            )
            self.totals.add(changes_df, batch_id)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        count_aggs = (
            F.sum(name).alias(name) for name in ("posting_count", "rolled_count")
        )
        return df.groupBy("category", "business_date").agg(
            *count_aggs, sum_amounts("amount").alias("amount")
        )
