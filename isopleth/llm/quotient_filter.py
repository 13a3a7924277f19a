"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built in bulk and sized to fit in one row."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from isopleth.llm.arrays import lengths_to_offsets, concat_ranges, runs

SCHEMA = "quotient_bits bigint, remainder_bits bigint, occupied binary, run_ends binary, digits binary, slots binary"

_MAX_LOAD_FACTOR = 0.9


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints. The high bits (the quotient) select a home slot; only the remainder is stored.

    Remainders with the same quotient form a sorted run, which starts at the home slot or right after the previous run.
    A remainder that occurs more than once is followed by slots holding the base-256 digits of ``count - 1``. Three
    bitmaps mark the quotients that have a run, the slots that end a run, and the slots that hold counter digits.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    digits: bytes
    slots: bytes

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> Self:
        """Build a filter from one or more sorted, distinct fingerprints of the given bit width and their counts."""
        duplicate_counts = (counts - 1).astype(np.uint64)
        n_digits = sum(
            (duplicate_counts >> 8 * byte_idx > 0).astype(np.int64)
            for byte_idx in range(8)
        )
        packed_offsets = lengths_to_offsets(n_digits + 1)
        quotient_bits = min(
            int(packed_offsets[-1] / _MAX_LOAD_FACTOR).bit_length(),
            fingerprint_bits - 1,
        )
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        positions = (
            np.maximum.accumulate(quotients - packed_offsets[:-1]) + packed_offsets[:-1]
        )
        digit_positions = concat_ranges(positions + 1, n_digits)
        run_ends = (positions + n_digits)[runs(quotients)[1:] - 1]

        slots = np.zeros(run_ends[-1] + 1, "<u8")
        slots[positions] = fingerprints & (2**remainder_bits - 1)
        slots[digit_positions] = (
            np.repeat(duplicate_counts, n_digits)
            >> (8 * concat_ranges(0, n_digits)).astype(np.uint64)
            & 0xFF
        )
        packed_slots = slots.view(np.uint8).reshape(-1, 8)[
            :, : _slot_bytes(remainder_bits)
        ]
        return cls(
            quotient_bits,
            remainder_bits,
            _positions_to_bitmap(quotients),
            _positions_to_bitmap(run_ends),
            _positions_to_bitmap(digit_positions),
            packed_slots.tobytes(),
        )

    @classmethod
    def merged(cls, filters: Iterable[Self]) -> Self:
        """Merge filters of any size, summing their counts. Each has sorted entries, so this merges sorted runs."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        group_starts = runs(fingerprints[order])[:-1]
        fingerprint_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            fingerprint_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the full fingerprints in ascending order, along with their counts."""
        packed_slots = np.frombuffer(self.slots, np.uint8).reshape(
            -1, _slot_bytes(self.remainder_bits)
        )
        slots = (
            np.pad(packed_slots, ((0, 0), (0, 8 - packed_slots.shape[1])))
            .ravel()
            .view("<u8")
        )
        quotients = _bitmap_to_positions(self.occupied)
        stops = _bitmap_to_positions(self.run_ends) + 1
        digit_positions = _bitmap_to_positions(self.digits)
        starts = np.maximum(quotients, np.append(0, stops[:-1]))
        used_positions = concat_ranges(starts, stops - starts)
        is_remainder = ~np.isin(used_positions, digit_positions)
        positions = used_positions[is_remainder]
        high_bits = np.repeat(quotients, stops - starts)[is_remainder].astype(np.uint64)

        counts = np.ones(len(positions), np.int64)
        entry_idx = np.searchsorted(positions, digit_positions) - 1
        np.add.at(
            counts,
            entry_idx,
            slots[digit_positions].astype(np.int64)
            << 8 * (digit_positions - positions[entry_idx] - 1),
        )
        return high_bits << self.remainder_bits | slots[positions], counts


def _slot_bytes(remainder_bits: int) -> int:
    return -(-remainder_bits // 8)


def _positions_to_bitmap(positions: np.ndarray) -> bytes:
    return np.packbits(np.bincount(positions) > 0).tobytes()


def _bitmap_to_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
