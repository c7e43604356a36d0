"""Arrow and numpy helpers for processing batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, each occurrence's index into them, and the word count per text."""

    distinct: pa.Array
    indices: np.ndarray
    counts: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices holding about ``target_bytes`` of ``column``. Larger values are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.unique(offsets(lengths)[:-1] // target_bytes, return_index=True)[1]
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def split_lowercase_words(texts: pa.Array) -> TokenizedWords:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def pack_binary(values: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``values``, split at ``value_offsets``."""
    buffers = [
        None,
        pa.py_buffer((value_offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(value_offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value."""
    return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's values and offsets, inverting :func:`pack_binary`. Also accepts string columns."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
