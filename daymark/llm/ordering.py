"""Global sorting and row numbering without shuffling all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from daymark.sources.workspace import checkpoint


def range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort and checkpoint ``df``, adding the partition id ``part`` and a ``position`` consecutive within it.

    Rows with equal sort keys must be interchangeable so that task retries produce the same result.
    """
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    position_cols = {
        "part": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return checkpoint(ordered.withColumns(position_cols))


def with_rank(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a global 0-based row number as ``rank``. Only one row per partition is collected and broadcast."""
    ordered = range_partition_and_sort(df, *sort_cols)
    partition_stats = ordered.groupBy("part").agg(
        count("*").alias("rows"), F.min("position").alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    partition_offsets = partition_stats.select(
        "part", (rows_before - col("first")).alias("shift")
    )
    rank = (col("position") + col("shift")).alias("rank")
    return ordered.join(broadcast(partition_offsets), "part").select(*df.columns, rank)
