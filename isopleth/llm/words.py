"""Compute 64-bit hashes of words and word shingles. Words are split on ASCII whitespace, and ASCII case is ignored."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isopleth.llm.arrays import (
    GOLDEN_GAMMA,
    flat,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the per-text offsets."""
    data, text_offsets = flat(pc.ascii_lower(texts))
    return _run_hashes(
        data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``word_hashes``, but for search terms, which are split on every non-alphanumeric ASCII character."""
    data, text_offsets = flat(pc.ascii_lower(texts))
    return _run_hashes(
        data,
        text_offsets,
        (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10),
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` words in order, and the per-text offsets.

    A text with fewer words produces a single shingle of all its words. A text with no words produces none.
    """
    hashes, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes
    combined = padded[: starts[-1]].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + starts[-1]]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix64(combined[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(
        counts
    )


def string_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each string in ``data`` by summing the hashes of its 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    indices = np.repeat(long_indices, extra_chunk_counts)
    chunk_offsets = concat_ranges(1, extra_chunk_counts) * 8
    np.add.at(
        hashes,
        indices,
        hash_chunks(starts[indices] + chunk_offsets, lengths[indices] - chunk_offsets),
    )
    return hashes


def _run_hashes(
    data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    padded_mask = np.zeros(len(data) + 2, bool)
    padded_mask[1:-1] = is_word_byte
    before, after = padded_mask[:-1], padded_mask[1:]
    is_start = after & ~before
    is_end = before & ~after
    is_start[text_offsets], is_end[text_offsets] = (
        after[text_offsets],
        before[text_offsets],
    )
    starts = np.flatnonzero(is_start)
    return string_hashes(
        data, starts, np.flatnonzero(is_end) - starts
    ), np.searchsorted(starts, text_offsets)
