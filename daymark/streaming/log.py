"""Merge-on-read state storage for streaming jobs, so each batch writes only its own changes."""

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daymark.sources.store import StoredTable
from daymark.streaming.runner import is_new_batch

# Number of writes in a tier that triggers compaction into a single write in the next tier.
WRITES_PER_TIER = 8


class MergeOnReadLog:
    """A log table whose appended rows are merged at read time.

    ``reduce`` merges rows into a minimal equivalent set. It must be order-independent and give the same result
    on partially reduced input. Tiered compaction periodically merges writes of similar age, which keeps read
    amplification low while rewriting a row only once per eightfold increase in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = StoredTable(
            spark, path, f"{schema}, tier int", partition_by="tier"
        )
        self._reduce = reduce

    def entries(self) -> DataFrame:
        """Return the stored log entries without merging them."""
        return self.table.read().drop("tier")

    def read(self) -> DataFrame:
        """Merge the log entries and return the current state."""
        return self._reduce(self.entries())

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changes unless already committed before a restart, then compact any full tiers."""
        if is_new_batch(self.table, batch_id):
            self.table.append(
                self._reduce(changes_df).withColumn("tier", lit(0)), batch_id
            )
        for tier in itertools.count():
            if len(self.table.folders([tier])) < WRITES_PER_TIER:
                break
            compacted_df = self._reduce(
                self.table.read([tier]).drop("tier")
            ).withColumn("tier", lit(tier + 1))
            self.table.replace_partitions([tier], compacted_df, batch_id)
