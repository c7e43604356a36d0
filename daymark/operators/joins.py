"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import math
import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from daymark.sources.workspace import checkpoint

# A join key with more fact rows than this is split across multiple salt buckets.
ROWS_PER_PIECE = 250_000
# Only the most frequent keys are salted; any key beyond this limit holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# Number of salt buckets per key for streaming input.
STREAM_PIECES = 16
# Spark's broadcast threshold is meant for compressed file sizes; in-memory rows are larger by this factor.
MEMORY_BYTES_PER_FILE_BYTE = 8
# Large enough for all columns of a calendar spanning about two centuries.
PROVEN_SMALL_BYTES = 64 << 20

_MOST_TASKS = 200_000
_PROBES_PER_PIECE = 100
_WORD_BYTES = 8
_SHORT_TEXT_BYTES = 32


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The most bytes of rows to broadcast, following ``spark.sql.autoBroadcastJoinThreshold``."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return (
        int(number)
        * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
        * MEMORY_BYTES_PER_FILE_BYTE
    )


def estimate_row_bytes(data_type: DataType) -> int:
    """Estimate the in-memory size of a row or value, assuming only numbers, dates and short strings."""
    if isinstance(data_type, StructType):
        return _WORD_BYTES + sum(
            estimate_row_bytes(field.dataType) for field in data_type
        )
    return _SHORT_TEXT_BYTES if isinstance(data_type, StringType) else _WORD_BYTES


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, StringType):
        return octet_length(value)
    if isinstance(data_type, StructType):
        field_sizes = [
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        ]
        fixed_bytes = lit(_WORD_BYTES * (len(field_sizes) + 1))
        return sum(
            (coalesce(size, lit(0)) for size in field_sizes if size is not None),
            fixed_bytes,
        )
    if isinstance(data_type, ArrayType):
        return F.size(value) * estimate_row_bytes(data_type.elementType)
    if isinstance(data_type, MapType):
        return F.size(value) * (
            estimate_row_bytes(data_type.keyType)
            + estimate_row_bytes(data_type.valueType)
        )
    return None


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size from its actual row count and value lengths."""
    column_sizes = [
        _variable_length_bytes(col(field.name), field.dataType) for field in df.schema
    ]
    row_count, *totals = df.agg(
        count("*"), *(F.sum(size) for size in column_sizes if size is not None)
    ).first()
    return row_count * _WORD_BYTES * (len(column_sizes) + 1) + sum(
        total or 0 for total in totals
    )


def with_join_hint(lookup: DataFrame, lookup_bytes: int) -> DataFrame:
    """Add a broadcast or sort-merge join hint based on the lookup's size. Sufficient when keys cannot be skewed."""
    return lookup.hint(
        "broadcast"
        if lookup_bytes <= get_broadcast_threshold(lookup.sparkSession)
        else "merge"
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left, inner, semi or anti join to a ``lookup`` that has one row per key and may grow with the data.

    The lookup is checkpointed and measured, because the planner's size estimate is far too low after an
    ``explode``. It is broadcast if it fits the session's threshold; otherwise the join is salted.
    """
    lookup = checkpoint(lookup)
    return join_measured_lookup(facts, lookup, on, measure_size_bytes(lookup), how)


def join_measured_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_bytes: int,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`join_lookup`, for a lookup that is cheap to re-read and whose size is already known."""
    if lookup_bytes <= get_broadcast_threshold(facts.sparkSession):
        return facts.join(broadcast(lookup), list(on), how)
    return join_salted(facts, lookup, on, how, keys_from=keys_from)


def join_bounded_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    most_rows: int,
    how: str = "left",
) -> DataFrame:
    """Join to a narrow lookup with a known maximum row count, such as the number of days in a calendar.

    If ``most_rows`` guarantees that the lookup is small, it is broadcast without being measured.
    """
    if most_rows * estimate_row_bytes(lookup.schema) <= PROVEN_SMALL_BYTES:
        return facts.join(broadcast(lookup), list(on), how)
    return join_lookup(facts, lookup, on, how)


def _pieces_of_hot_keys(keys: DataFrame, rows_per_piece: int) -> DataFrame:
    """Return the hot keys and the number of salt buckets each one needs.

    Exact counts would require a second shuffle of the facts, so they are estimated from a sample. They only
    affect partitioning: the join still processes every row, and its result does not depend on them.
    """
    fraction = min(_PROBES_PER_PIECE / rows_per_piece, 1.0)
    num_buckets = (
        ceil(count("*") / (rows_per_piece * fraction)).cast("int").alias("pieces")
    )
    bucket_counts = (
        keys.sample(fraction, seed=0).groupBy(*keys.columns).agg(num_buckets)
    )
    return (
        bucket_counts.filter(col("pieces") > 1)
        .orderBy(desc("pieces"))
        .limit(MAX_HOT_KEYS)
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_piece: int = ROWS_PER_PIECE,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that splits each hot key of ``facts``, including null, evenly across salt buckets.

    Only lookup rows for hot keys are replicated. A fact's salt comes from its input partition rather than
    its values, so duplicate rows are also distributed and a retried task assigns each row the same salt.
    If the facts are expensive to compute, pass a cheaper DataFrame with the same keys as ``keys_from``.
    Hot keys cannot be detected in advance for streaming input, so all of its keys are salted.
    """
    if facts.isStreaming:
        left = facts.withColumn("_salt", spark_partition_id() % STREAM_PIECES)
        right = lookup.withColumn(
            "_salt", explode(sequence(lit(0), lit(STREAM_PIECES - 1)))
        )
        return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")
    keys = (facts if keys_from is None else keys_from).select(*on)
    hot_key_columns = [f"_hot_{key}" for key in on]
    hot_keys = checkpoint(
        _pieces_of_hot_keys(keys, rows_per_piece).toDF(*hot_key_columns, "_pieces")
    )
    is_hot_key = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(name)) for key, name in zip(on, hot_key_columns)),
    )
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), is_hot_key, "left")
            .withColumn("_salt", salt)
            .drop("_pieces", *hot_key_columns)
        )

    left = add_salt(facts, spark_partition_id() % num_buckets)
    right = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return left.join(right.hint("merge"), [*on, "_salt"], how).drop("_salt")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, with a minimum of one per core.

    A local session with neither setting uses its core count. A cluster may scale up, so its core count is not enough.
    """
    conf_keys = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    )
    partition_counts = [spark.conf.get(key, None) for key in conf_keys]
    if not spark.sparkContext.master.startswith("local"):
        partition_counts.append(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        [
            spark.sparkContext.defaultParallelism,
            *map(int, filter(None, partition_counts)),
        ]
    )


def tasks_for(spark: SparkSession, items: int, items_per_task: int) -> int:
    """Return a partition count that targets ``items_per_task``: at least one per core, capped at ``_MOST_TASKS``."""
    return min(
        max(spark.sparkContext.defaultParallelism, math.ceil(items / items_per_task)),
        _MOST_TASKS,
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as date ranges about to be exploded.

    The explicit partition count stops adaptive query execution from coalescing them into a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the rows or partitions.

    The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is several times slower.
    """
    return df.coalesce(_MOST_TASKS)
