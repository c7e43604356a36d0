"""Best-fit bin packing of documents into training sequences, in bulk-synchronous iterations.

Each iteration sorts unassigned chunks and gaps (free space in sequences) together by descending size. In that
order, gaps are pushed onto a stack and each chunk pops the top one, the smallest free gap that fits it. The stack
height is a prefix sum, so each partition can be scanned independently given its starting height. A chunk and its
gap are then adjacent rows at the same height. Chunks competing for a gap are assigned in rank order.
"""

import zlib
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    lag,
    lit,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
)

from daymark.llm.batches import (
    Batches,
    offsets,
    segment_ids,
    pack_binary,
    slice_batches,
)
from daymark.llm.ordering import range_partition_and_sort
from daymark.llm.tokens import Subwords
from daymark.operators.joins import join_salted
from daymark.sources.workspace import checkpoint, write_and_reread

_CHUNK_KEY = ("doc_id", "piece", "ids_crc32")


def _cut(
    subwords: Subwords, capacity: int, with_ids: bool, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "text"):
        token_ids, doc_offsets = subwords.encode(batch["text"])
        chunk_counts = -(-np.diff(doc_offsets) // capacity)
        doc_index = segment_ids(chunk_counts)
        chunk_index = np.arange(len(doc_index)) - offsets(chunk_counts)[doc_index]
        chunk_offsets = np.append(
            doc_offsets[doc_index] + chunk_index * capacity, len(token_ids)
        )
        token_ids = token_ids.astype("<u4")
        columns = {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "length": np.diff(chunk_offsets),
            "ids_crc32": np.array(
                [
                    zlib.crc32(chunk)
                    for chunk in np.split(token_ids, chunk_offsets[1:-1])
                ],
                np.int64,
            ),
        }
        yield pa.record_batch(
            {**columns, "ids": pack_binary(token_ids, chunk_offsets)}
            if with_ids
            else columns
        )


def chunk_documents(
    docs: DataFrame, subwords: Subwords, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize each ``text`` and split it into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``length`` and ``ids_crc32`` (checksum of the token ids).
    ``with_ids`` adds the ``ids`` as little-endian uint32. Null or empty text yields one chunk with the end token.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    schema = "doc_id long, piece int, length long, ids_crc32 long" + (
        ", ids binary" if with_ids else ""
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(partial(_cut, subwords, capacity, with_ids), schema)


def _min_new_sequences(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given histograms of chunk and gap sizes.

    Chunks of size >= s only fit in gaps of size >= s, which gives one bound by volume and one by count.
    """
    capacity = len(chunk_counts) - 1
    sizes = np.arange(capacity + 1)

    def suffix_sum(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[::-1])[::-1]

    by_volume = -(-suffix_sum((chunk_counts - gap_counts) * sizes).max() // capacity)
    cum_chunks = suffix_sum(chunk_counts)
    cum_gaps = suffix_sum(gap_counts)
    by_count = [
        -((cum_gaps[s::s].sum() - cum_chunks[s]) // (capacity // s))
        for s in chunk_counts.nonzero()[0]
    ]
    return int(max(0, by_volume, *by_count))


class _Sweep:
    """Stack heights at the start of each run of equal-sized chunks or gaps within a partition.

    There are at most two runs per size plus one per partition, regardless of the row count.
    """

    def __init__(self, ordered: DataFrame, capacity: int) -> None:
        run_aggs = (count("*").alias("rows"), F.min("position").alias("first"))
        runs = (
            ordered.groupBy("part", "size", "is_gap")
            .agg(*run_aggs)
            .toArrow()
            .sort_by("first")
        )
        size, is_gap, run_lengths = (
            runs[name].to_numpy() for name in ("size", "is_gap", "rows")
        )
        counts = np.zeros((2, capacity + 1), np.int64)
        np.add.at(counts, (is_gap.astype(int), size), run_lengths)

        # Divide each gap into slots sized for the largest chunk that fits it, so assigned chunks cannot overflow it.
        sizes = np.arange(capacity + 1)
        largest_fit = np.maximum.accumulate(np.where(counts[0] > 0, sizes, 0))
        slots = np.where(largest_fit > 0, sizes // np.maximum(largest_fit, 1), 0)
        self.new_places = int(slots[capacity])
        # Don't allocate sequences for much smaller chunks yet: they may fit in the gaps left by this iteration.
        can_allocate = sizes > capacity // (self.new_places**2 + 1)
        self.new_sequences = _min_new_sequences(counts[0] * can_allocate, counts[1])
        step = np.where(is_gap, slots[size], -1)
        heights = self.new_sequences * self.new_places + offsets(step * run_lengths)
        # Slots below the minimum subsequent stack height are never popped.
        min_heights = np.minimum.accumulate(heights[::-1])[::-1]
        self.lowest = int(min_heights[0])
        stack_cols = {"step": step, "height": heights[:-1], "lowest": min_heights[1:]}
        self.runs = pa.table(
            {name: runs[name] for name in ("part", "size", "is_gap", "first")}
            | stack_cols
        )


def _match_chunks_to_gaps(stack_ops: DataFrame) -> DataFrame:
    """Return each chunk with the ``sequence_id`` of its assigned gap, or null if no gap is available."""
    height, step = col("height"), col("step")
    bottom = when(step < 0, height - 1).otherwise(greatest(height, "lowest"))
    top = when(step < 0, height - 1).otherwise(height + step - 1)
    levels = stack_ops.filter(bottom <= top).withColumn(
        "level", explode(sequence(bottom, top))
    )
    # Gaps and chunks alternate within a level, so each window partition has at most two rows per size.
    previous_id = lag("sequence_id").over(
        Window.partitionBy("level").orderBy(desc("size"), desc("is_gap"))
    )
    return levels.select("size", previous_id.alias("sequence_id"), "item").filter(
        col("item").isNotNull()
    )


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk. Expects narrow rows with a ``length`` column.

    Each iteration allocates only as many sequences as are provably needed. Ties in length are broken by the other
    columns, so the result is independent of partitioning. Duplicate rows are packed individually.
    A length outside 1 to ``capacity`` raises an error.
    """
    spark = chunks.sparkSession
    length = col("length")
    chunks = chunks.drop("sequence_id", "offset")
    size = when(length.between(1, capacity), length).otherwise(
        raise_error(f"Lengths must be 1 to {capacity}")
    )
    null_sequence_id = lit(None).cast("long").alias("sequence_id")
    state = checkpoint(
        chunks.select(
            size.cast("long").alias("size"), null_sequence_id, struct("*").alias("item")
        )
    )
    has_sequence = col("sequence_id").isNotNull()
    assignments, num_sequences = [], 0
    while True:
        ordered = range_partition_and_sort(
            state.withColumn("is_gap", has_sequence),
            desc("size"),
            desc("sequence_id"),
            "item",
        )
        sweep = _Sweep(ordered, capacity)
        stack_ops = ordered.join(
            broadcast(spark.createDataFrame(sweep.runs)), ["part", "size", "is_gap"]
        )
        stack_ops = stack_ops.withColumn(
            "height", col("height") + col("step") * (col("position") - col("first"))
        )
        new_gaps = spark.range(sweep.new_sequences).select(
            (col("id") + num_sequences).alias("sequence_id"),
            ((sweep.new_sequences - 1 - col("id")) * sweep.new_places).alias("height"),
        )
        constants = {
            "size": capacity,
            "is_gap": True,
            "step": sweep.new_places,
            "lowest": sweep.lowest,
        }
        new_gaps = new_gaps.withColumns(
            {name: lit(value) for name, value in constants.items()}
        )
        stack_ops = stack_ops.unionByName(new_gaps, allowMissingColumns=True)
        matched = write_and_reread(_match_chunks_to_gaps(stack_ops), "packing")
        assignments.append(matched.filter(has_sequence))
        if sweep.lowest >= 0:
            break
        num_sequences += sweep.new_sequences
        usable_gaps = stack_ops.filter(col("step") > 0).select("sequence_id", "size")
        size_deltas = usable_gaps.union(
            assignments[-1].select("sequence_id", -col("size"))
        )
        gaps = (
            size_deltas.groupBy("sequence_id")
            .agg(F.sum("size").alias("size"))
            .filter(col("size") > 0)
        )
        state = matched.filter(~has_sequence).unionByName(
            gaps, allowMissingColumns=True
        )

    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "item")
    offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    return reduce(DataFrame.union, assignments).select(
        "item.*", "sequence_id", offset.alias("offset")
    )


def pack_documents(
    docs: DataFrame, subwords: Subwords, capacity: int = 4096
) -> DataFrame:
    """Pack documents into sequences using best fit, splitting only those longer than ``capacity``.

    Returns one row per chunk: ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Null text is treated as empty. Every row is packed, even if
    its ``doc_id`` is null or duplicated (as happens after mixing). Empty input returns no rows.
    """
    assignments = pack_best_fit(chunk_documents(docs, subwords, capacity), capacity)
    start = (col("piece").cast("long") * capacity).alias("start")
    return assignments.select(
        "doc_id", "piece", start, "length", "ids_crc32", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, docs: DataFrame, subwords: Subwords, capacity: int = 4096
) -> DataFrame:
    """Build the token ``ids`` and chunk start ``offsets`` of each sequence from :func:`pack_documents`."""
    chunk_key = struct(*_CHUNK_KEY).alias("identity")
    tokens = (
        chunk_documents(docs, subwords, capacity, with_ids=True)
        .select(chunk_key, "ids")
        .dropDuplicates(["identity"])
    )
    joined = join_salted(
        packed.select(chunk_key, "sequence_id", "offset"), tokens, ["identity"], "inner"
    )
    grouped = joined.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return grouped.select(
        "sequence_id", col("parts.offset").alias("offsets"), ids.alias("ids")
    )
