"""Group overlapping or adjacent intervals of business-day ordinals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def with_interval_group_id(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Add ``run``, a group ID shared by overlapping or adjacent intervals with the same key.

    An interval spans ``start`` to ``end`` inclusive; one with no business days is empty, with ``end = start - 1``.
    Each key is sorted in a single task, so callers should pre-aggregate to a few rows per key and day.
    """
    window = Window.partitionBy(*keys).orderBy("_first")
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_first", start)
        .withColumn("_breaks", col("_first") > previous_max_end + 1)
        .withColumn("run", count_if("_breaks").over(window))
        .drop("_first", "_breaks")
    )
