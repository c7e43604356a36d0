"""Approximate nearest neighbour search with one-bit quantization (Gao and Long, "RaBitQ").

Each vector is centred, normalized, randomly rotated and quantized to its sign bits. Two correction factors are
stored with the code: the distance to the centroid (radius) and the cosine between the rotated vector and its
code (alignment). They give an unbiased inner product estimate with an error bound. Exact distances are computed
only for vectors that the bound cannot prune.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
)

from daymark.llm.batches import Batches, pack_rows, unpack_binary
from daymark.operators.joins import spread
from daymark.sources.workspace import write_and_reread

# Approximate number of values (vector components plus code bits) in each query or index block compared by a task.
BLOCK_VALUES = 1 << 21

_ESTIMATES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Quantizer:
    """The dataset centroid and a rotation matrix with orthonormal rows that maps vectors into code space."""

    center: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's normalized, rotated residual and its distance to the centroid."""
        residuals = vectors - self.center
        radii = np.linalg.norm(residuals, axis=1)
        return (residuals / np.where(radii > 0, radii, 1)[:, None]).astype(
            np.float32
        ) @ self.rotation, radii


@dataclass(frozen=True)
class BitIndex:
    """A materialized index of ``vec_id``, ``code``, ``radius``, ``alignment`` and ``embedding`` (for reranking)."""

    quantizer: Quantizer
    table: DataFrame
    rows: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )


def _to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _encode(quantizer: Quantizer, batches: Batches) -> Batches:
    for batch in batches:
        directions, radii = quantizer.directions(_to_matrix(batch["embedding"]))
        alignment = np.abs(directions).sum(axis=1, dtype=np.float64) / math.sqrt(
            directions.shape[1]
        )
        code_cols = {
            "code": pack_rows(np.packbits(directions > 0, axis=1)),
            "radius": radii,
            "alignment": np.where(radii > 0, np.minimum(alignment, 1), 1),
        }
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "embedding": batch["embedding"], **code_cols}
        )


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
    """Build a quantized index from the valid ``vec_id`` and ``embedding`` rows.

    Codes have one bit per dimension. Shorter vectors are zero-padded to ``min_bits`` before rotation, which
    tightens the error bound. A row is skipped if its id is null, or if its vector is null, is all zeros,
    contains a null or non-finite value, or does not have the most common dimension.
    """
    valid = _filter_valid_vectors(vectors)
    dimension_counts = valid.groupBy(size("embedding").alias("length")).count()
    dimension, num_rows = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid = valid.filter(size("embedding") == dimension)
    center = np.zeros(dimension)
    for position, mean in (
        valid.select(posexplode("embedding")).groupBy("pos").avg("col").collect()
    ):
        center[position] = mean
    bits = -(-max(dimension, min_bits) // 64) * 64
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimension))
    )[0].T
    quantizer = Quantizer(center, rotation.astype(np.float32))
    schema = f"{valid.schema.toDDL()}, code binary, radius double, alignment double"
    return BitIndex(
        quantizer,
        write_and_reread(
            valid.mapInArrow(partial(_encode, quantizer), schema), "codes"
        ),
        num_rows,
    )


def estimate_cosines(
    directions: np.ndarray, signs: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated cosine similarity of each query-code pair and a standard error bound for each code."""
    bits = signs.shape[1]
    return (
        directions @ signs.T / (alignment * math.sqrt(bits)),
        np.sqrt((1 - alignment**2) / (bits - 1)) / alignment,
    )


def _search_tile(
    quantizer: Quantizer, k: int, confidence: float, queries: pa.Table, block: pa.Table
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and block.num_rows:
        ids, radii, alignment = (
            block[name].to_numpy() for name in ("vec_id", "radius", "alignment")
        )
        embeddings = _to_matrix(block["embedding"].combine_chunks())
        signs = (
            np.unpackbits(unpack_binary(block["code"], np.uint8)[0])
            .reshape(len(ids), -1)
            .astype(np.float32)
            * 2
            - 1
        )
        for batch in queries.to_batches(max(_ESTIMATES_AT_ONCE // len(ids), 1)):
            q_vectors = _to_matrix(batch["embedding"])
            directions, q_radii = quantizer.directions(q_vectors)
            cosines, std_errors = estimate_cosines(directions, signs, alignment)
            for query_id, q_vector, q_radius, cosine in zip(
                batch["vec_id"].to_pylist(), q_vectors, q_radii, cosines
            ):
                candidates = np.flatnonzero(ids != query_id)
                est_sq_dist = radii**2 + q_radius**2 - 2 * q_radius * radii * cosine
                if len(candidates) > k:
                    # Rerank the top estimates to get an upper bound on the k-th nearest distance.
                    top = candidates[
                        np.argpartition(
                            est_sq_dist[candidates], min(4 * k, len(candidates)) - 1
                        )[: 4 * k]
                    ]
                    upper_bound = np.partition(
                        np.square(embeddings[top] - q_vector).sum(axis=1), k - 1
                    )[k - 1]
                    lower_bounds = (
                        est_sq_dist - 2 * q_radius * radii * confidence * std_errors
                    )
                    candidates = np.union1d(
                        top,
                        candidates[
                            lower_bounds[candidates] <= upper_bound * (1 + 1e-9)
                        ],
                    )
                distances = np.sqrt(
                    np.square(embeddings[candidates] - q_vector).sum(axis=1)
                )
                nearest = np.lexsort((ids[candidates], distances))[:k]
                results["query_id"] += [query_id] * len(nearest)
                results["vec_id"] += ids[candidates[nearest]].tolist()
                results["score"] += distances[nearest].tolist()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def search(
    index: BitIndex, queries: DataFrame, k: int = 10, confidence: float = 3.0
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query, excluding rows with the query's own ``vec_id``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact Euclidean distance in double
    precision. Ties go to the smaller id. A row is reranked unless its estimate exceeds the cutoff by
    ``confidence`` standard errors; at 3, even a borderline neighbour is missed only once in 700 times. Blocks
    are hash-partitioned by id rather than by location, so duplicate vectors do not cause skew.

    Invalid queries (see :func:`build_index`) and queries against an empty index return no rows. Duplicate rows
    count once. An id with multiple vectors in the top ``k`` is returned once, with its minimum distance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    quantizer = index.quantizer
    queries = _filter_valid_vectors(queries).filter(
        size("embedding") == len(quantizer.center)
    )
    block_rows = BLOCK_VALUES // sum(quantizer.rotation.shape)
    num_blocks = {
        "query_block": queries.count() // block_rows + 1,
        "index_block": index.rows // block_rows + 1,
    }

    def to_tiles(df: DataFrame, block_col: str, other_col: str) -> GroupedData:
        bucketed = df.distinct().withColumn(
            block_col, pmod(F.hash("vec_id"), lit(num_blocks[block_col]))
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), lit(num_blocks[other_col] - 1)))
        )
        return spread(replicated, *num_blocks).groupBy(*num_blocks)

    tiles = to_tiles(queries, "query_block", "index_block").cogroup(
        to_tiles(index.table, "index_block", "query_block")
    )
    tile_results = tiles.applyInArrow(
        lambda query_block, block: _search_tile(
            quantizer, k, confidence, query_block, block
        ),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    # Spark applies this limit within each task before the shuffle.
    top_k = tile_results.withColumn("rank", dense_rank().over(rank_window)).filter(
        col("rank") <= k
    )
    deduplicated = top_k.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return deduplicated.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
