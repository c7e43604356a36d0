"""HyperMinHash sketches of word shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The high bits of a hash select its bucket. Each bucket stores its minimum hash in a 16-bit register: the number of
leading zeros plus one, then the mantissa bits that follow the first set bit. Zero marks an empty bucket.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from daymark.llm.batches import split_lowercase_words, offsets, segment_ids, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Maximum probability that a pair exactly at the threshold shares no LSH band. It is far lower for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_FLOAT_BITS = 53


def _shingle_sets(
    tokens: np.ndarray, counts: np.ndarray, width: int, extend_shingle: Callable
) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. Non-empty texts under ``width`` words are zero-padded to one."""
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    tokens = np.insert(tokens, np.repeat(offsets(counts)[1:], padding), 0)
    shingles = tokens
    for shift in range(1, width):
        shingles = extend_shingle(shingles[:-1], tokens[shift:])
    shingle_sets = []
    for start, count in zip(
        offsets(counts + padding).tolist(),
        np.maximum(counts + padding - width + 1, 0).tolist(),
    ):
        sorted_ids = np.sort(shingles[start : start + count])
        shingle_sets.append(
            np.concatenate(
                [sorted_ids[:1], sorted_ids[1:][sorted_ids[1:] != sorted_ids[:-1]]]
            )
        )
    return shingle_sets


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as 64-bit hashes that are consistent across tasks."""
    vocabulary, indices, counts = split_lowercase_words(texts)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return _shingle_sets(
        hashes[indices],
        counts,
        width,
        lambda prefix, word: mix64(prefix + (prefix << 5) + word),
    )


def exact_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as collision-free integer ids, comparable only within this call."""
    vocabulary, indices, counts = split_lowercase_words(texts)

    def extend_shingle(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (
            pa.array(prefix.astype(np.int64) * (len(vocabulary) + 1) + word)
            .dictionary_encode()
            .indices.to_numpy()
        )

    return _shingle_sets(indices + 1, counts, width, extend_shingle)


def sketch(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted set of hashes."""
    hashes = np.concatenate(hash_sets)
    register_ids = segment_ids([len(hash_set) for hash_set in hash_sets]) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(register_ids, prepend=-1))
    fraction, exponent = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> (64 - _FLOAT_BITS) | 1).astype(
            np.float64
        )
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint16)
    registers[register_ids[min_indices]] = (
        _FLOAT_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def rows_per_band(threshold: float) -> int:
    """Return the largest LSH band size that satisfies :data:`MAX_FALSE_NEGATIVE_RATE`, or 1 if none does."""
    valid_sizes = [
        rows
        for rows in range(1, BUCKETS + 1)
        if (1 - threshold**rows) ** (BUCKETS // rows) <= MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_sizes, default=1)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` registers into an LSH key.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own probe sequence.
    Otherwise short texts would collide on bands made up entirely of empty buckets.
    """
    probe_order = (
        mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    densified = registers.copy()
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in probe_order:
        densified[row, bucket] = fill_values = registers[row, probe_buckets[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    num_bands = BUCKETS // band_size
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for start in range(0, band_size * num_bands, num_bands):
        keys = mix64(keys + densified[:, start : start + num_bands])
    return keys.view(np.int64)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Estimate how many registers of disjoint sets collide, matching on both leading-zero count and mantissa."""
    bounds = 0.5 ** np.arange(BUCKET_BITS, BUCKET_BITS + _FLOAT_BITS)

    def leading_zeros_pmf(sizes: np.ndarray) -> np.ndarray:
        return np.diff(np.exp(np.outer(sizes, np.log1p(-bounds))))

    return (
        leading_zeros_pmf(left_sizes)
        @ leading_zeros_pmf(right_sizes).T
        * (BUCKETS / (1 << MANTISSA_BITS))
    )


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard similarity and occupied bucket count for each left/right sketch pair."""
    both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    matches = np.array(
        [
            np.bitwise_count(np.packbits(right == row, axis=1).view(np.uint64)).sum(
                axis=1
            )
            for row in left
        ]
    )
    num_occupied = np.maximum(BUCKETS - both_empty, 1)
    return (
        matches - both_empty - expected_collisions(left_sizes, right_sizes)
    ) / num_occupied, num_occupied
