"""Test nearest-neighbor search against brute force, and the error bound against observed errors."""

import math

import numpy as np

from daymark.llm import neighbors, queries
from daymark.llm.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import create_dataframe, write_table


def assert_high_recall(results, vectors):
    expected = set()
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        expected |= {
            (query_id, neighbor_id)
            for neighbor_id in np.argsort(distances, kind="stable")[:10]
        }
        ranks, neighbor_ids, scores = zip(
            *(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and sorted(
            zip(scores, neighbor_ids)
        ) == list(zip(scores, neighbor_ids))
        np.testing.assert_allclose(scores, distances[list(neighbor_ids)], rtol=1e-14)
    assert len(expected & {(row[0], row[2]) for row in results}) >= 0.99 * len(expected)


def test_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, sample_dir, "embeddings").collect())
        ]
    )
    assert_high_recall(
        collect_sorted_rows(queries.nearest_vectors(spark, sample_dir)), vectors
    )


def test_recall_across_blocks_with_clusters_outliers_and_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbors, "BLOCK_VALUES", 150_000)
    rng = np.random.default_rng(0)
    vectors = rng.normal(50, 10, (8, 24))[rng.integers(0, 8, 4000)] + rng.normal(
        0, 1, (4000, 24)
    )
    vectors[::3], vectors[100], vectors[7] = (
        vectors[0],
        vectors[100] * 1e4,
        vectors[7] * 1e-9,
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    write_table(tmp_path, "embeddings", list(enumerate(vectors.tolist())))
    assert_high_recall(
        collect_sorted_rows(queries.nearest_vectors(spark, str(tmp_path))), vectors
    )


def test_cosine_estimates_are_unbiased_and_rarely_exceed_error_bound(spark, sample_dir):
    index = neighbors.build_index(read_table(spark, sample_dir, "embeddings"))
    rows = index.table.collect()
    directions, _ = index.quantizer.directions(
        np.array([row.embedding for row in rows])
    )
    signs = (
        np.array([np.unpackbits(np.frombuffer(row.code, np.uint8)) for row in rows])
        * 2.0
        - 1
    )
    cosines, std_errors = neighbors.estimate_cosines(
        directions, signs, np.array([row.alignment for row in rows])
    )
    residuals = cosines - directions @ directions.T
    assert (
        abs(residuals.mean()) < 1e-3
        and std_errors.max() < 0.06
        and (np.abs(residuals) > 3 * std_errors).mean() < 0.004
    )


def test_search_skips_invalid_vectors_and_deduplicates_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_VALUES", 600)
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (3, [4.0, -4.0])] * 2 + [
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = create_dataframe(spark, rows, "embeddings")
    assert collect_sorted_rows(
        neighbors.search(neighbors.build_index(vectors_df), vectors_df)
    ) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 8.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 8.0),
    ]
