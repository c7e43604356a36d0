"""Test that packing preserves all tokens, respects sequence capacity and is about as dense as best-fit decreasing."""

import bisect
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daymark.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    INVALID_KEY_DOCUMENTS,
    create_dataframe,
)


def naive_sequence_count(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def get_sequence_lengths(packed_df, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return sequence_lengths


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(int(rng.lognormvariate(4.5, 1)) + 1, 512),
        lambda rng: rng.randint(120, 300),
        lambda rng: rng.choice([1, 1, 1, 175]),
    ],
    ids=["long-tailed", "middling", "tied"],
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, set_option, draw):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "3")
    rng = random.Random(0)
    lengths = [draw(rng) for _ in range(3000)]
    packed_df = pack_best_fit(
        spark.createDataFrame(pa.table({"id": range(3000), "length": lengths})), 512
    ).checkpoint()
    assert collect_sorted_rows(packed_df, "id", "length") == list(enumerate(lengths))
    assert len(get_sequence_lengths(packed_df, 512)) <= 1.02 * naive_sequence_count(
        lengths, 512
    )


def test_assigns_chunks_by_best_fit_and_breaks_ties_by_rank(spark):
    chunks_df = spark.createDataFrame(
        pa.table({"id": range(6), "length": [6, 7, 8, 2, 3, 3]})
    )
    sequence_ids = dict(
        collect_sorted_rows(pack_best_fit(chunks_df, 10), "id", "sequence_id")
    )
    assert (sequence_ids[3], sequence_ids[4], sequence_ids[5]) == (
        sequence_ids[2],
        sequence_ids[1],
        sequence_ids[0],
    )


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, subwords, plain_ids
):
    rows = EDGE_CASE_DOCUMENTS + INVALID_KEY_DOCUMENTS
    capacity = 301
    docs_df = create_dataframe(spark, rows)
    packed_df = pack_documents(docs_df, subwords, capacity).checkpoint()
    get_sequence_lengths(packed_df, capacity)
    sequences = dict(
        assemble_sequences(packed_df, docs_df, subwords, capacity)
        .select("sequence_id", "ids")
        .collect()
    )
    actual = Counter()
    for chunk in packed_df.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (
            chunk.ids_crc32 == zlib.crc32(ids) and chunk.start == chunk.piece * capacity
        )
        actual[chunk.doc_id, chunk.start, tuple(ids)] += 1
    tokenized_docs = [(doc_id, plain_ids(text)) for doc_id, text, *_ in rows]
    chunk_starts = (
        (doc_id, ids, start)
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), capacity)
    )
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + capacity]))
        for doc_id, ids, start in chunk_starts
    )
