"""Maintain the current calendar overrides from a stream of manual edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from daymark.operators.edits import EDIT_COLUMNS, edit_fault, latest_edits
from daymark.sources.store import StoredTable
from daymark.streaming.log import MergeOnReadLog
from daymark.streaming.runner import is_new_batch, start_foreach_batch


class CalendarOverrides:
    """Stores the latest valid edit for each calendar cell under ``path``, and invalid edits in ``quarantine``.

    The latest edit is chosen by event time, so arrival order and duplicates do not affect the result.
    """

    _SCHEMA = """
        calendar_id bigint, calendar_date date, column_name string, new_value string, edit_id bigint,
        edited_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.overrides = MergeOnReadLog(
            spark, f"{path}/overrides", self._SCHEMA, self._latest
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine")
        self._path = path

    def start(self, edits_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start_foreach_batch(edits_df, self.apply, self._path, every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert valid edits and quarantine invalid ones, skipping tables that already committed the batch."""
        validated_df = batch_df.withColumn("status", edit_fault())
        is_valid = col("status").isNull()
        if is_new_batch(self.quarantine, batch_id):
            self.quarantine.append(validated_df.filter(~is_valid).distinct(), batch_id)
        self.overrides.add(validated_df.filter(is_valid), batch_id)

    @staticmethod
    def _latest(edits_df: DataFrame) -> DataFrame:
        return latest_edits(edits_df).select(*EDIT_COLUMNS)
