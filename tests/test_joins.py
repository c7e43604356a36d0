"""Tests that lookup joins match a plain join and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from daymark.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    join_salted,
    join_bounded_lookup,
)
from tests.comparison import collect_sorted_rows

ROW_COUNT = 24_000


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where a third of the rows share one key and another third have a null key."""
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    return spark.range(ROW_COUNT, numPartitions=16).select(join_key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(5000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    salted_df = join_salted(facts, lookup, ["key"], how, rows_per_piece=500)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_keys_across_partitions(facts, lookup, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "32")
    joined_df = join_salted(facts, lookup, ["key"], rows_per_piece=500)
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 8


def test_lookup_is_broadcast_only_if_actual_size_is_small(
    spark, facts, lookup, set_option, capsys
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "32k")
    assert "SortMergeJoin" not in get_explain_output(
        join_lookup(facts, lookup, ["key"]), capsys
    )
    # The planner underestimates this DataFrame as a single row.
    exploded_df = spark.range(1).select(
        explode(sequence(col("id"), col("id") + 50_000)).alias("key")
    )
    assert "SortMergeJoin" in get_explain_output(
        join_lookup(facts, exploded_df, ["key"]), capsys
    )
    assert "SortMergeJoin" in get_explain_output(
        join_bounded_lookup(facts, exploded_df, ["key"], most_rows=10**9), capsys
    )
    long_arrays_df = lookup.limit(10).withColumn("value", sequence(lit(0), lit(10_000)))
    assert "SortMergeJoin" in get_explain_output(
        join_lookup(facts, long_arrays_df, ["key"]), capsys
    )


@pytest.mark.parametrize("setting", ["2097152", "2097152b", "2048K", "2m", "2MB"])
def test_broadcast_threshold_parses_size_units(spark, set_option, setting):
    set_option("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == 16 << 20
