"""Test that the Feistel permutation is a bijection, and that shards preserve all tokens and can be read from any slot."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from daymark.llm.training_order import (
    ShardLayout,
    feistel_slots,
    iter_sequences,
    read_training_order,
    write_training_order,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    INVALID_KEY_DOCUMENTS,
    to_arrow_table,
    create_dataframe,
)

ROWS = [INVALID_KEY_DOCUMENTS[0], *EDGE_CASE_DOCUMENTS, *INVALID_KEY_DOCUMENTS[2:5]]
SIZES = {"sequence_length": 100, "shard_sequences": 300}


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_feistel_permutation_is_bijective(count):
    assert sorted(feistel_slots(np.arange(count), count, "key")) == list(range(count))


def test_permutation_depends_on_key_and_is_uncorrelated_with_input_order():
    indices = np.arange(20_000)
    epoch0_slots, epoch1_slots = (
        feistel_slots(indices, len(indices), key) for key in ("epoch-0", "epoch-1")
    )
    assert (
        np.abs(
            np.corrcoef([indices, epoch0_slots, epoch1_slots, np.roll(epoch0_slots, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    assert (
        feistel_slots(indices[777:780], len(indices), "epoch-0")
        == epoch0_slots[777:780]
    ).all()
    assert 0 <= feistel_slots(np.array([10**15]), 10**15 + 1, "large")[0] <= 10**15


@pytest.fixture(scope="module")
def written(spark, subwords, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    index_df = write_training_order(
        spark,
        create_dataframe(spark, ROWS[::-1]),
        str(shard_dir),
        subwords,
        "key",
        **SIZES,
    )
    return shard_dir, index_df.collect()


def test_shards_store_full_token_stream_at_fixed_stride(written, plain_ids):
    shard_dir, index_rows = written
    token_stream = [
        (doc_id, token_id) for doc_id, text, *_ in ROWS for token_id in plain_ids(text)
    ]
    assert sorted(row.slot for row in index_rows) == list(
        range(-(-len(token_stream) // 100))
    )
    for row in index_rows:
        doc_ids, expected_ids = zip(*token_stream[row.sequence_id * 100 :][:100])
        actual_ids = np.fromfile(
            shard_dir / f"shard-{row.shard:08d}.bin", "<u2", 100, offset=row.byte_offset
        )
        assert actual_ids.tolist() == [*expected_ids, *[1] * (100 - row.n_tokens)]
        assert row.ids_crc32 == zlib.crc32(actual_ids[: row.n_tokens]) and set(
            row.doc_ids
        ) == set(doc_ids)
        assert row.slot == row.shard * 300 + row.byte_offset // 200


def test_reading_resumes_at_any_slot(spark, written):
    shard_dir = str(written[0])
    all_sequences = np.concatenate([ids for _, ids in iter_sequences(shard_dir)])
    assert len(all_sequences) == ShardLayout.read(shard_dir).sequences
    assert collect_sorted_rows(
        read_training_order(spark, shard_dir, 599).selectExpr("slot", "ids[7]")
    ) == [(slot, all_sequences[slot, 7]) for slot in range(599, len(all_sequences))]


def test_shards_are_independent_of_input_partitioning(
    spark, subwords, written, set_option, tmp_path
):
    (tmp_path / "docs").mkdir()
    for name, rows in {"a": ROWS[:5], "b": ROWS[5:]}.items():
        pq.write_table(
            to_arrow_table("documents", rows),
            tmp_path / "docs" / f"{name}.parquet",
            row_group_size=2,
        )
    set_option("spark.sql.files.maxPartitionBytes", "30k")
    write_training_order(
        spark, f"{tmp_path}/docs", f"{tmp_path}/again", subwords, "key", **SIZES
    )
    for shard_path in written[0].glob("*.bin"):
        assert (
            tmp_path / "again" / shard_path.name
        ).read_bytes() == shard_path.read_bytes()


def test_existing_shards_are_not_overwritten(spark, subwords, written):
    with pytest.raises(FileExistsError):
        write_training_order(
            spark, create_dataframe(spark, ROWS), str(written[0]), subwords, "key"
        )
