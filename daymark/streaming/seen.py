"""Deduplicate postings across micro-batches, however late a duplicate arrives.

No watermark can bound the redelivery delay, and ``dropDuplicates`` without one would keep every ID ever seen in
executor state. Instead, IDs are stored in a table as bitmaps, 64 IDs per block, and each batch adds only its new IDs.
A batch reads only the ID range it spans and shuffles only the bitmaps it needs.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, lit, pmod, shiftright

from daymark.functions.bits import bit
from daymark.operators.joins import (
    with_join_hint,
    estimate_row_bytes,
    get_shuffle_partitions,
)
from daymark.reports.postings import deduplicate_postings
from daymark.streaming.log import MergeOnReadLog


def _merge_bitmaps(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("block").agg(bit_or("bits").alias("bits"))


class SeenPostings:
    """Track the posting IDs that a streaming job has already processed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.log = MergeOnReadLog(
            spark, path, "block bigint, bits bigint", _merge_bitmaps
        )

    @contextmanager
    def first_deliveries(
        self, batch_df: DataFrame, batch_id: int, *columns: str
    ) -> Iterator[DataFrame]:
        """Yield the batch's new postings, deduplicated, and mark them as seen when the context exits successfully.

        If the job stops before they are marked, replaying the batch yields the same postings again.
        """
        block_col = shiftright("posting_id", 6).alias("block")
        bit_mask = bit(pmod("posting_id", 64))
        seen_df = self._known(batch_df.select(block_col).distinct())
        is_seen = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
        joined_df = (
            deduplicate_postings(batch_df, *columns)
            .select("*", block_col)
            .join(seen_df.hint("merge"), "block", "left")
        )
        new_df = (
            joined_df.filter(~is_seen)
            .drop("block", "bits")
            .coalesce(get_shuffle_partitions(batch_df.sparkSession))
            .persist()
        )
        try:
            yield new_df
            self.log.add(new_df.select(block_col, bit_mask.alias("bits")), batch_id)
        finally:
            new_df.unpersist()

    def _known(self, blocks: DataFrame) -> DataFrame:
        if not self.log.table.exists:
            return self.log.entries()
        min_block, max_block, block_count = blocks.agg(
            F.min("block"), F.max("block"), count("*")
        ).first()
        in_range_df = self.log.entries().filter(
            col("block").between(min_block, max_block)
        )
        return _merge_bitmaps(
            in_range_df.join(
                with_join_hint(blocks, block_count * estimate_row_bytes(blocks.schema)),
                "block",
                "left_semi",
            )
        )
