"""Shared streaming helpers for configuring triggers and detecting replayed batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daymark.sources.store import StoredTable


def create_stream_writer(
    stream_df: DataFrame, path: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``path``, next to the tables it must stay in sync with.

    ``trigger_interval`` is a processing-time interval such as ``"5 minutes"``. With ``None``, the query
    processes all available input and stops.
    """
    writer = stream_df.writeStream.option("checkpointLocation", f"{path}/checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)``. A restart may replay the last batch."""
    return (
        create_stream_writer(stream_df, path, trigger_interval)
        .foreachBatch(process_batch)
        .start()
    )


def is_new_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to ``table``, whose ``progress`` must track batch IDs."""
    if table.progress is not None and table.progress > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream, whose checkpoint must have been lost"
        )
    return table.progress != batch_id
