"""Compute streaks of consecutive active business days from a stream of postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from daymark.operators.business_days import BusinessDays
from daymark.operators.intervals import with_interval_group_id
from daymark.reports.postings import filter_to_calendar_range, drop_null_accounts
from daymark.spec import STANDARD_SPEC, CalendarSpec
from daymark.streaming.log import MergeOnReadLog
from daymark.streaming.runner import start_foreach_batch
from daymark.streaming.seen import SeenPostings


class ActivityStreaks:
    """Maintains each account's streaks of consecutive business days with postings, under ``path``.

    The stored streaks are the job's state. Each newly active day is a one-day streak that is merged with
    overlapping or adjacent streaks, so a late posting can connect two streaks just as an on-time one extends one.
    A batch writes only the streaks for its own days; reading ``streaks`` merges them with earlier ones.
    """

    _SCHEMA = "account_id bigint, streak_start date, streak_end date, business_days int, posting_count bigint"

    def __init__(
        self, spark: SparkSession, path: str, spec: CalendarSpec = STANDARD_SPEC
    ) -> None:
        self.streaks = MergeOnReadLog(
            spark, f"{path}/streaks", self._SCHEMA, self._join_up
        )
        self._seen = SeenPostings(spark, f"{path}/seen")
        self._days = BusinessDays(spark, spec)
        self._path = path

    def start(self, postings_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start_foreach_batch(postings_df, self.apply, self._path, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the streaks unless already committed. Postings on non-business days are ignored."""
        day = col("calendar_date")
        valid_df = filter_to_calendar_range(
            drop_null_accounts(batch_df), self._days.spec
        )
        with self._seen.first_deliveries(
            valid_df, batch_id, "account_id", "calendar_date"
        ) as postings_df:
            active_days_df = (
                self._days.attach(postings_df, day, is_open="is_business_day")
                .filter("is_open")
                .groupBy(
                    "account_id", day.alias("streak_start"), day.alias("streak_end")
                )
                .agg(lit(1).alias("business_days"), count("*").alias("posting_count"))
            )
            self.streaks.add(active_days_df, batch_id)

    def _join_up(self, streaks_df: DataFrame) -> DataFrame:
        """Merge each account's overlapping or adjacent streaks.

        Each write contributes at most one row per account and business day, which bounds the window size.
        """
        start_ordinal = col("first")
        end_ordinal = start_ordinal + col("business_days") - 1
        with_ordinals_df = self._days.attach(
            streaks_df, col("streak_start"), first="ordinal"
        )
        return (
            with_interval_group_id(
                with_ordinals_df, ["account_id"], start_ordinal, end_ordinal
            )
            .groupBy("account_id", "run")
            .agg(
                F.min("streak_start").alias("streak_start"),
                F.max("streak_end").alias("streak_end"),
                (F.max(end_ordinal) - F.min(start_ordinal) + 1).alias("business_days"),
                F.sum("posting_count").alias("posting_count"),
            )
            .drop("run")
        )
