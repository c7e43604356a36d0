"""Write token ids to binary shards in shuffled training order.

A shard is a headerless file of fixed-length sequences. A slot is a sequence's position in the training order and
maps to a known file and byte offset, so a reader can resume sequential reads from the slot number alone.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from daymark.llm.batches import (
    Batches,
    offsets,
    pack_binary,
    mix64,
    slice_batches,
    unpack_binary,
)
from daymark.llm.storage import resolve_filesystem
from daymark.llm.tokens import Subwords
from daymark.sources.files import Folder
from daymark.sources.workspace import checkpoint, new_temp_path

MANIFEST = "manifest.json"
INDEX_SCHEMA = """
    slot long, sequence_id long, shard int, byte_offset long, n_tokens long, ids_crc32 long, doc_ids array<long>"""

_FEISTEL_ROUNDS = 6
_SEQUENCES_PER_READ = 256
_MAX_WRITERS = 200_000


def feistel_slots(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map indices to slots using a pseudorandom permutation of ``range(count)`` seeded by ``key``.

    A Feistel network permutes the smallest power-of-four domain that covers the range. Out-of-range results are
    permuted again until they fall below ``count`` (cycle walking), which takes under four passes on average.
    """
    half_bits = max(((count - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.blake2b(key.encode(), digest_size=8 * _FEISTEL_ROUNDS).digest(), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    if len(slots) and slots.max() >= count:
        raise ValueError(f"Only numbers below {count} have a slot")
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Manifest metadata needed to read a directory of shards."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    padding_id: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @classmethod
    def read(cls, folder: str) -> "ShardLayout":
        file_system, path = resolve_filesystem(f"{folder}/{MANIFEST}")
        with file_system.open_input_stream(path) as file:
            return cls(**json.loads(file.read()))


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _count_tokens(subwords: Subwords, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        yield batch.drop_columns("text").append_column(
            "tokens", pa.array(np.diff(subwords.encode(batch["text"])[1]))
        )


def _split_into_fragments(
    subwords: Subwords, layout: ShardLayout, split_starts: Broadcast, batches: Batches
) -> Batches:
    """Tokenize a partition, split the tokens at sequence boundaries and tag each fragment with its shard and slot."""
    sequence_length = layout.sequence_length
    next_offsets = {}
    for batch in slice_batches(batches, "text"):
        splits = batch["split"].to_numpy()
        for start_row, end_row in pairwise(
            [0, *np.flatnonzero(splits[1:] != splits[:-1]) + 1, len(splits)]
        ):
            token_ids, doc_offsets = subwords.encode(batch["text"][start_row:end_row])
            start = next_offsets.get(
                splits[start_row], split_starts.value[splits[start_row]]
            )
            next_offsets[splits[start_row]] = start + len(token_ids)
            sequence_ids = np.arange(
                start // sequence_length,
                (start + len(token_ids) - 1) // sequence_length + 1,
            )
            bounds = np.append(
                np.maximum(sequence_ids * sequence_length - start, 0), len(token_ids)
            )
            slots = feistel_slots(sequence_ids, layout.sequences, layout.key)
            doc_ids = batch["doc_id"][start_row:end_row].to_pylist()
            spans = zip(
                np.searchsorted(doc_offsets, bounds[:-1], "right") - 1,
                np.searchsorted(doc_offsets, bounds[1:]),
            )
            yield pa.record_batch(
                {
                    "shard": (slots // layout.shard_sequences).astype(np.int32),
                    "slot": slots,
                    "start": start + bounds[:-1],
                    "ids": pack_binary(token_ids, bounds),
                    "doc_ids": pa.array(
                        [doc_ids[low:high] for low, high in spans], pa.list_(pa.int64())
                    ),
                }
            )


def _write_shard(folder: str, layout: ShardLayout, fragments: pa.Table) -> pa.Table:
    """Write a shard to a temporary file and rename it, so a failed attempt never leaves a partial shard."""
    fragments = fragments.sort_by(
        [("slot", "ascending"), ("start", "ascending")]
    ).combine_chunks()
    token_ids, token_offsets = unpack_binary(fragments["ids"], layout.dtype)
    slots, first_rows = np.unique(fragments["slot"].to_numpy(), return_index=True)
    row_offsets = np.append(first_rows, fragments.num_rows)
    sequences = np.split(token_ids, token_offsets[first_rows[1:]])
    file_system, path = resolve_filesystem(
        _shard_uri(folder, fragments["shard"][0].as_py())
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for sequence in sequences:
            file.write(sequence)
            if len(sequence) < layout.sequence_length:
                file.write(
                    np.full(
                        layout.sequence_length - len(sequence),
                        layout.padding_id,
                        layout.dtype,
                    )
                )
    file_system.move(temp_path, path)
    doc_ids = fragments["doc_ids"].chunk(0)
    return pa.table(
        {
            "slot": slots,
            "sequence_id": fragments["start"].to_numpy()[first_rows]
            // layout.sequence_length,
            "shard": fragments["shard"].take(first_rows),
            "byte_offset": slots % layout.shard_sequences * layout.stride,
            "n_tokens": np.diff(token_offsets[row_offsets]),
            "ids_crc32": np.array(
                [zlib.crc32(sequence) for sequence in sequences], np.int64
            ),
            "doc_ids": pa.ListArray.from_arrays(
                doc_ids.offsets.take(row_offsets), doc_ids.values
            ),
        }
    )


def _read_texts_with_splits(spark: SparkSession, docs: DataFrame | str) -> DataFrame:
    """Read documents with their input split's ``file``, starting ``byte`` and a ``split`` id hashed from both."""
    if isinstance(docs, DataFrame):
        docs_df = docs.select("doc_id", "text")
        docs = new_temp_path(spark, "ordered-documents")
        # The last sort key avoids skew from large groups of duplicate rows, whose order does not matter.
        docs_df.orderBy("doc_id", xxhash64("text"), spark_partition_id()).write.parquet(
            docs
        )
    parquet_df = spark.read.schema(
        spark.read.parquet(docs).select("doc_id", "text").schema
    ).parquet(docs)
    file = col("_metadata.file_path").alias("file")
    byte = col("_metadata.file_block_start").alias("byte")
    return parquet_df.select(
        col("doc_id").cast("long"),
        "text",
        file,
        byte,
        xxhash64(file, byte).alias("split"),
    )


@contextmanager
def _fixed_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits stable across scans. Spark sizes a small table's splits by core count, which can change."""
    conf_key = "spark.sql.files.minPartitionNum"
    with ExitStack() as stack:
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
            stack.callback(spark.conf.unset, conf_key)
        yield


def _compute_split_offsets(
    texts: DataFrame, subwords: Subwords
) -> tuple[dict[int, int], int]:
    """Return each split's start offset in the token stream and the total token count."""
    schema = "file string, byte long, split long, tokens long"
    counts = texts.select("file", "byte", "split", "text").mapInArrow(
        partial(_count_tokens, subwords), schema
    )
    # Safe to collect: one row per file split, and the driver already lists all splits to plan the scan.
    splits = sorted(
        counts.groupBy("file", "byte", "split")
        .agg(F.sum("tokens").alias("tokens"))
        .collect()
    )
    *starts, total_tokens = accumulate((row.tokens for row in splits), initial=0)
    return {row.split: start for row, start in zip(splits, starts)}, total_tokens


def write_training_order(
    spark: SparkSession,
    docs: DataFrame | str,
    target: str,
    subwords: Subwords,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
) -> DataFrame:
    """Tokenize documents, pack them into fixed-length sequences and write shards in an order seeded by ``key``.

    ``docs`` is either a Parquet path, read in file order, or a DataFrame, which is first materialized in
    ``doc_id`` order. In both cases the shards are independent of the cluster configuration. The first pass counts
    tokens per file split. The second uses those counts to assign token ids to slots, so they are shuffled only
    once, into equal slot ranges. The manifest is written last. A non-empty ``target`` raises ``FileExistsError``.

    Returns an index with one row per sequence: ``slot``, ``sequence_id`` (position in the token stream), ``shard``,
    ``byte_offset``, ``n_tokens`` and ``ids_crc32`` (both excluding padding), and the source ``doc_ids``. Only the
    stream's last sequence is padded, using the end token. Null or empty text contributes only the end token. Rows
    with null or duplicate ids are all written, and empty input produces a manifest with no shards.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("Sequences and shards cannot be empty")
    folder = Folder(spark, target)
    if folder.names("*"):
        raise FileExistsError(f"{target} is not empty")
    texts = _read_texts_with_splits(spark, docs)
    root = folder.root
    file_system, path = resolve_filesystem(root)
    file_system.create_dir(path)
    with _fixed_file_splits(spark):
        split_starts, total_tokens = _compute_split_offsets(texts, subwords)
        layout = ShardLayout(
            total_tokens,
            sequence_length,
            shard_sequences,
            subwords.dtype,
            subwords.end_id,
            key,
        )
        fragments = texts.select("doc_id", "split", "text").mapInArrow(
            partial(
                _split_into_fragments,
                subwords,
                layout,
                spark.sparkContext.broadcast(split_starts),
            ),
            "shard int, slot long, start long, ids binary, doc_ids array<long>",
        )
        by_shard = fragments.repartitionById(
            min(max(layout.shards, 1), _MAX_WRITERS), "shard"
        ).groupBy("shard")
        index = checkpoint(
            by_shard.applyInArrow(
                lambda shard: _write_shard(root, layout, shard), INDEX_SCHEMA
            )
        )
    folder.publish_text(MANIFEST, json.dumps(asdict(layout)))
    return index


def iter_sequences(
    folder: str, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield training batches from ``first_slot`` onward as (starting slot, matrix with one sequence per row)."""
    layout = ShardLayout.read(folder)
    slot = first_slot
    end = layout.sequences if end_slot is None else min(end_slot, layout.sequences)
    while slot < end:
        shard, row_offset = divmod(slot, layout.shard_sequences)
        shard_end = min((shard + 1) * layout.shard_sequences, end)
        file_system, path = resolve_filesystem(_shard_uri(folder, shard))
        with file_system.open_input_file(path) as file:
            file.seek(row_offset * layout.stride)
            while num_rows := min(_SEQUENCES_PER_READ, shard_end - slot):
                token_ids = np.frombuffer(
                    file.read(num_rows * layout.stride), layout.dtype
                )
                yield slot, token_ids.reshape(num_rows, layout.sequence_length)
                slot += num_rows


def read_training_order(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read the ``slot`` and padded ``ids`` of each sequence from ``first_slot`` on, without opening earlier shards."""
    folder = Folder(spark, folder).root
    layout = ShardLayout.read(folder)
    shard_size = layout.shard_sequences

    def read_shards(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slot, ids in iter_sequences(
                folder, max(shard * shard_size, first_slot), (shard + 1) * shard_size
            ):
                list_offsets = offsets(
                    np.full(len(ids), layout.sequence_length)
                ).astype(np.int32)
                sequences = pa.ListArray.from_arrays(
                    list_offsets, ids.ravel().astype(np.int32)
                )
                yield pa.record_batch(
                    {"slot": slot + np.arange(len(ids)), "ids": sequences}
                )

    shards = spark.range(min(first_slot // shard_size, layout.shards), layout.shards)
    return shards.mapInArrow(read_shards, "slot long, ids array<int>")
