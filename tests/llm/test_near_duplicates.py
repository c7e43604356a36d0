"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from daymark.llm import hyperminhash, near_duplicates, queries
from daymark.llm.components import connected_components
from daymark.llm.queries_sql import DUPLICATE_GROUPS_SQL
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    INVALID_KEY_DOCUMENTS,
    create_dataframe,
    generate_text,
    run_sql,
    write_table,
)


def perturb_text(text, num_replacements, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def test_sample_duplicate_groups_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.duplicate_groups(spark, sample_dir),
        run_sql(DUPLICATE_GROUPS_SQL, sample_dir),
    )


def test_oversized_groups_and_threshold_pairs_match_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CELL_TEXTS", 12)
    rng = random.Random(0)
    edit_chain = [generate_text(12, 60)]
    for _ in range(40):
        edit_chain.append(perturb_text(edit_chain[-1], 2, rng))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[generate_text(10, 100)] * 50,
        *(
            perturb_text(generate_text(10, 100), rng.randint(1, 9), rng)
            for _ in range(150)
        ),
        *(
            perturb_text(generate_text(11, 100), rng.randint(2, 5), rng)
            for _ in range(80)
        ),
        *(
            generate_text(seed, word_count)
            for seed in range(20, 60)
            for word_count in (5, 6, 8)
        ),
    ]
    rng.shuffle(texts)
    write_table(
        tmp_path,
        "documents",
        [(index * 10**15 - 7, text) for index, text in enumerate(texts)],
    )
    assert_same_rows(
        queries.duplicate_groups(spark, str(tmp_path)),
        run_sql(DUPLICATE_GROUPS_SQL, str(tmp_path)),
    )


def test_deduplication_keeps_one_row_per_group_regardless_of_id(spark):
    rows = [
        *INVALID_KEY_DOCUMENTS,
        (78, generate_text(6, 61)),
        (79, "a b c"),
        (80, "A b\tc"),
        (81, "a b c d"),
        (82, ""),
        (83, ""),
    ]
    docs_df = create_dataframe(
        spark, [*rows, (84, "a b c d"), (84, "e f"), (85, "e f")]
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "other") for doc_id in (77, 79, 81, 82, 83, None, None)
    ]


@pytest.mark.parametrize("size", [30, 3000, 100_000])
def test_jaccard_estimates_are_unbiased_for_overlapping_and_disjoint_sets(size):
    rng = np.random.default_rng(size)
    hash_pools = [rng.integers(0, 2**64, size * 10 // 9, np.uint64) for _ in range(60)]
    left, right = (
        hyperminhash.sketch([np.sort(hashes[::step][:size]) for hashes in hash_pools])
        for step in (1, -1)
    )
    estimates, _ = hyperminhash.estimate_jaccard(
        left, np.full(60, size), right, np.full(60, size)
    )
    assert estimates.diagonal().mean() == pytest.approx(
        2 * size / len(hash_pools[0]) - 1, abs=0.015
    )
    assert abs(estimates[~np.eye(60, dtype=bool)].mean()) < 8e-5


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 900)),
        (3, 3),
        (None, 5),
        (path[1], path[0]),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["one", "other"]))
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 500) for node in range(501, 901)),
    ]
