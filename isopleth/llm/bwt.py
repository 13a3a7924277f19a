"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

A collection has one row per suffix of each string, including the empty suffixes, in sorted order. Every string ends
in a unique terminator that sorts before all symbols, so row i is the empty suffix of string i. The BWT lists the
symbol preceding each row's suffix. A row whose suffix is a whole string has no preceding symbol and is called a head.

The merge follows Holt and McMillan (2014). The longest common prefix (LCP) array is computed during the merge, as in
Egidi and Manzini (2017).
"""

import numpy as np

from isopleth.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


def transform(
    symbols: np.ndarray, lengths: np.ndarray, shard_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated BWTs of several shards and a mask of the head rows.

    ``symbols`` holds the concatenated strings in ascending order of ``shard_ids``. Suffixes are sorted within each
    shard by prefix doubling.
    """
    offsets = lengths_to_offsets(lengths + 1)
    num_rows = int(offsets[-1])
    terminator_positions = offsets[1:] - 1
    text = np.insert(symbols, lengths_to_offsets(lengths)[1:], 0)
    sort_keys = np.unique(text, return_inverse=True)[1] + len(lengths)
    sort_keys[terminator_positions] = np.arange(len(lengths))
    sort_keys += (
        np.repeat(np.unique(shard_ids, return_inverse=True)[1], lengths + 1)
        * 2
        * num_rows
    )
    suffix_array = np.argsort(sort_keys)
    rank = np.empty(num_rows, np.int64)
    prefix_length = 1
    while True:
        ordered_keys = sort_keys[suffix_array]
        rank[suffix_array] = lengths_to_offsets(ordered_keys[1:] != ordered_keys[:-1])
        if rank[suffix_array[-1]] == num_rows - 1:
            break
        sort_keys = rank * num_rows + np.roll(rank, -prefix_length)
        suffix_array = suffix_array[np.argsort(sort_keys[suffix_array], kind="stable")]
        prefix_length = 2 * prefix_length
    is_head = np.zeros(num_rows, bool)
    is_head[rank[offsets[:-1]]] = True
    return text[suffix_array - 1], is_head


class Shards:
    """The concatenated BWTs of several shards. Shard i starts at row ``offsets[i]``."""

    def __init__(self, symbols: np.ndarray, is_head: np.ndarray, offsets: np.ndarray):
        self.symbols = symbols
        alphabet, codes = np.unique(symbols, return_inverse=True)
        # A narrow dtype lets NumPy use radix sort. Code 0 is reserved for heads.
        self.letters = ((codes + 1) * ~is_head).astype(
            np.min_scalar_type(len(alphabet))
        )
        shard_ids = parent_indices(offsets).astype(np.min_scalar_type(len(offsets)))
        # LF mapping: for each row, the row in the same shard whose suffix is one symbol longer.
        self.longer = np.empty(len(symbols), np.int64)
        self.longer[np.lexsort((self.letters, shard_ids))] = np.arange(len(symbols))
        self.empty_rows = concat_ranges(
            offsets[:-1], np.bincount(shard_ids[is_head], minlength=len(offsets) - 1)
        )

    def merge(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all row indices sorted by their first ``depth`` symbols, and the LCP array capped at ``depth``.

        Suffixes are never compared directly. Each pass stably sorts the interleaved BWT by symbol, refining an
        interleave that is correct up to h symbols into one that is correct up to h + 1. The first pass in which
        adjacent rows come from different blocks of equal prefixes marks their first mismatch, which gives their LCP.
        """
        num_strings = len(self.empty_rows)
        interleave = np.concatenate(
            [self.empty_rows, np.delete(np.arange(len(self.letters)), self.empty_rows)]
        )
        lcp = np.zeros(len(interleave), np.int32)
        first_column = np.sort(self.letters)
        is_boundary = (first_column != np.roll(first_column, 1)) | (first_column == 0)
        block_ids = np.zeros(len(interleave), np.int32)
        for _ in range(depth):
            sort_order = np.argsort(self.letters.take(interleave), kind="stable")[
                num_strings:
            ]
            interleave[num_strings:] = self.longer.take(interleave.take(sort_order))
            source_blocks = block_ids.take(sort_order)
            is_boundary[num_strings + 1 :] |= source_blocks[1:] != source_blocks[:-1]
            if is_boundary.all():
                break
            lcp += ~is_boundary
            block_ids = np.cumsum(is_boundary, dtype=np.int32)
        return interleave, lcp

    def invert(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Invert the BWTs given the string ``lengths``, returning the concatenated text and each row's suffix offset.

        Empty suffixes have offset -1.
        """
        offsets = lengths_to_offsets(lengths)
        text = np.empty(offsets[-1], self.symbols.dtype)
        suffix_array = np.full(len(self.symbols), -1)
        rows = self.empty_rows
        positions = offsets[1:]
        string_starts = offsets[:-1]
        while (is_active := positions > string_starts).any():
            rows = rows[is_active]
            positions = positions[is_active] - 1
            string_starts = string_starts[is_active]
            text[positions] = self.symbols[rows]
            rows = self.longer[rows]
            suffix_array[rows] = positions
        return text, suffix_array
