"""Helpers for Arrow columns as flat NumPy arrays. A ragged array of n rows is stored as values and n + 1 offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def flat(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values, viewed as ``dtype``, and the row offsets of a string or binary column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``. Inverse of ``flat``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose row i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` in each. An oversized row gets its own batch."""
    for batch in batches:
        for start, stop in chunk_ranges(flat(batch[column])[1], max_bytes):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks, and the next task may need this memory for NumPy instead.
    pa.default_memory_pool().release_unused()


def chunk_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) row ranges with at most ``max_values`` values each. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n row lengths to n + 1 offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def runs(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers in place."""
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes
