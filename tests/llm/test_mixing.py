"""Test per-source targets against hand-computed values, and the sampled mix against those targets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from daymark.llm import queries
from daymark.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    with_copy_counts,
)
from daymark.llm.ordering import with_rank
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    INVALID_KEY_DOCUMENTS,
    create_dataframe,
    write_table,
)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, tmp_path):
    # Sources sort by code point as B, a, z, é, null, with weights 5, 2, 1, 5, 2. B is capped at 30 of the 1000 words.
    # That raises the target for a to 388, above its cap of 300, so z and null split the remaining 670.
    source_sizes = {"a": 100, "B": 10, "é": 0, "z": 590, None: 300}
    rows = [
        (doc_id, "w " * size or None, None, source)
        for doc_id, (source, size) in enumerate(source_sizes.items())
    ]
    write_table(tmp_path, "documents", rows)
    mix_rows = collect_sorted_rows(
        queries.source_mix(spark, str(tmp_path)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert [row[1:3] for row in mix_rows] == [
        (size, size) for size in source_sizes.values()
    ]
    assert [row[3] for row in mix_rows] == pytest.approx(
        [300, 30, 0, 670 / 3, 2 * 670 / 3]
    )
    assert (
        [row[4] for row in mix_rows[:3]] == [300, 30, 0]
        and mix_rows[3][4] in (0, 590)
        and mix_rows[4][4] in (300, 600)
    )


def test_mix_meets_targets_regardless_of_partitioning(spark, set_option):
    source_expr = (
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN 'warm' END AS source"
    )
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 7)) AS text", source_expr
    )
    weights = named_weights({"hot": 1, "warm": 2, None: 1})
    mixed_df = mix_sources(docs_df, weights).checkpoint()
    word_counts_df = mixed_df.groupBy("source").agg(F.sum(col("doc_id") % 7))
    assert [
        word_count for _, word_count in collect_sorted_rows(word_counts_df)
    ] == pytest.approx([22_500, 45_000, 22_500], rel=0.03)
    assert mixed_df.filter("copies NOT BETWEEN floor(rate) AND ceil(rate)").isEmpty()

    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_sorted_rows(
        mix_sources(docs_df.repartition(5), weights), "doc_id", "copy"
    ) == collect_sorted_rows(mixed_df, "doc_id", "copy")


def test_assigns_copy_counts_to_all_edge_case_rows(spark):
    rows = EDGE_CASE_DOCUMENTS + INVALID_KEY_DOCUMENTS
    actual = with_copy_counts(
        create_dataframe(spark, rows), round_robin_weights(5, 2, 1)
    ).collect()
    assert len(actual) == len(rows) and all(
        0 <= row.copies <= 3 and row.weight == "other" for row in actual
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        round_robin_weights(1, -1)


def test_ranks_are_contiguous_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        with_rank(spark.range(5000), desc("id")).filter("rank = 4999 - id").count()
        == 5000
    )
