"""Arithmetic coding of one block of token ids under an adaptive mixture of order-0, order-1 and order-2 predictions.

The block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance in
lockstep and update a shared model, which is reset for each block. Coding uses integer arithmetic only, so encoded
blocks are portable across machines.
"""

import numpy as np

MAX_VOCABULARY_SIZE = 2**19

_IDS_PER_LANE = 512
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOTS, _PAIR_FACTOR = 2**18, 162_013
_TRUST_BITS, _MOST_TRUST = 3, 7
# Steps after which frequencies and weights are recomputed from all observations so far.
_UPDATE_STEPS = frozenset({1, 4, 16, 64, 192})
# A coder's range is renormalized by one 32-bit word whenever it falls below the minimum.
_FULL_RANGE, _LEAST_RANGE = 2**63 - 1, 2**31


class _MixtureModel:
    """P(id) = w0 * frequency of id + w1 * [id is the order-1 prediction] + w2 * [id is the order-2 prediction].

    Each context stores one prediction, whose confidence rises on a hit and falls on a miss; a miss at zero confidence
    replaces the prediction. The weights are the hit rates observed so far for the same pair of confidence levels.
    """

    def __init__(self, n_lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.entries = np.zeros(vocabulary + _PAIR_SLOTS, np.int32)
        self.slots = np.array([[0], [vocabulary]]).repeat(n_lanes, axis=1)
        self.counts = np.zeros(vocabulary, np.int64)
        self.outcomes = np.zeros((4, 4**_TRUST_BITS), np.int64)
        self.steps, self.unreviewed = 0, []
        self._review()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each lane's id in the mixture CDF, then update the model with the ids."""
        hits = self.guesses == ids
        mass_below = self.spikes * (self.guesses < ids)
        hit_mass = self.spikes * hits
        indices = ids.astype(np.intp)
        start = (
            self.scale * self.cumulative.take(indices) + mass_below[0] + mass_below[1]
        )
        width = self.scale * self.frequencies.take(indices) + hit_mass[0] + hit_mass[1]
        self._learn(ids, indices, hits)
        self._predict()
        return start, width

    def locate(self, cdf_values: np.ndarray) -> np.ndarray:
        """Map each lane's CDF value to an id: subtract the predictions' point masses, then use the order-0 table."""
        if self.id_at is None:
            self.id_at = np.repeat(
                np.arange(self.vocabulary, dtype=np.int32), self.frequencies
            )
        in_order = self.guesses[0] <= self.guesses[1]
        spike_offsets = cdf_values - self.scale * self.cumulative.take(self.guesses)
        spike_offsets[0] -= self.spikes[1] * ~in_order
        spike_offsets[1] -= self.spikes[0] * in_order
        mass_below = np.minimum(np.maximum(spike_offsets, 0), self.spikes)
        return self.id_at.take(
            ((cdf_values - mass_below[0] - mass_below[1]) / self.scale).astype(np.intp),
            mode="clip",
        )

    def _predict(self) -> None:
        entries = self.entries.take(self.slots)
        self.guesses, self.trust = entries >> _TRUST_BITS, entries & _MOST_TRUST
        self.state = (self.trust[0] << _TRUST_BITS) | self.trust[1]
        weights = self.weights.take(self.state)
        self.scale = weights >> 16
        self.spikes = np.stack([weights, weights >> 8]) & 0xFF
        self.spikes <<= _FREQUENCY_BITS

    def _learn(self, ids: np.ndarray, indices: np.ndarray, hits: np.ndarray) -> None:
        hit_flags = hits.astype(np.int32)
        confidence = np.minimum(self.trust + 3 * hit_flags - 1, _MOST_TRUST)
        replace_mask = (
            confidence >> 31
        )  # All bits are set where the confidence has dropped to -1.
        predictions = self.guesses ^ ((self.guesses ^ ids) & replace_mask)
        # When lanes share a context, ``put`` is last-write-wins in both the encoder and the decoder.
        self.entries.put(
            self.slots, (predictions << _TRUST_BITS) | (confidence - replace_mask)
        )
        self.slots[1] = (
            (self.slots[0] * _PAIR_FACTOR + indices) & (_PAIR_SLOTS - 1)
        ) + self.vocabulary
        self.slots[0] = indices

        self.unreviewed.append(
            (ids, ((hit_flags[0] + 2 * hit_flags[1]) << 2 * _TRUST_BITS) | self.state)
        )
        self.steps += 1
        if self.steps in _UPDATE_STEPS:
            observed_ids, outcomes = (
                np.concatenate(column) for column in zip(*self.unreviewed)
            )
            self.counts += np.bincount(observed_ids, minlength=self.vocabulary)
            self.outcomes += np.bincount(
                outcomes, minlength=self.outcomes.size
            ).reshape(4, -1)
            self._review()
        if self.steps in _UPDATE_STEPS or self.steps > max(_UPDATE_STEPS):
            self.unreviewed.clear()

    def _review(self) -> None:
        smoothed_counts = 64 * self.counts + 1
        self.frequencies = (
            1
            + smoothed_counts
            * (2**_FREQUENCY_BITS - self.vocabulary)
            // smoothed_counts.sum()
        ).astype(np.int32)
        self.cumulative = np.cumsum(self.frequencies, dtype=np.int32) - self.frequencies
        self.id_at = None
        _, order1_only, order2_only, both_orders = self.outcomes
        smoothed_totals = self.outcomes.sum(axis=0) + 2
        w1, w2 = (
            (hits << _WEIGHT_BITS) // smoothed_totals
            for hits in (order1_only, order2_only + both_orders)
        )
        self.weights = ((2**_WEIGHT_BITS - w1 - w2) << 16 | w2 << 8 | w1).astype(
            np.int32
        )


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode one or more ids below ``vocabulary`` as each lane's first 64 bits, then 32-bit words in decoding order."""
    n_lanes, n_steps = _lane_shape(len(ids))
    id_matrix = np.append(
        ids, np.zeros(n_lanes * n_steps - len(ids), ids.dtype)
    ).reshape(n_lanes, n_steps)
    model = _MixtureModel(n_lanes, vocabulary)
    range_size = np.full(n_lanes, _FULL_RANGE)
    history = []
    for step_ids in np.ascontiguousarray(id_matrix.T, np.int32):
        start, width = model.interval(step_ids)
        unit = range_size >> _TOTAL_BITS
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < _LEAST_RANGE)
        range_size[renorm_lanes] <<= 32
        history.append((unit * start, renorm_lanes))

    # Sum the interval starts in reverse order so that carries never propagate into a word already emitted.
    code, words = np.zeros(n_lanes, np.int64), []
    for start, renorm_lanes in reversed(history):
        renorm_code = code[renorm_lanes]
        words.append(renorm_code.astype("<u4"))
        code[renorm_lanes] = renorm_code >> 32
        code += start
    return code.astype("<i8").tobytes() + np.concatenate(words[::-1]).tobytes()


def decode(payload: bytes, n_tokens: int, vocabulary: int) -> np.ndarray:
    """Decode ``n_tokens`` ids from a payload produced by ``encode``."""
    n_lanes, n_steps = _lane_shape(n_tokens)
    code = np.frombuffer(payload, "<i8", n_lanes).copy()
    words = np.frombuffer(payload, "<u4", offset=8 * n_lanes)
    model = _MixtureModel(n_lanes, vocabulary)
    range_size = np.full(n_lanes, _FULL_RANGE)
    id_matrix = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in id_matrix:
        unit = range_size >> _TOTAL_BITS
        step_ids[:] = model.locate(
            (code.view(np.uint64) // unit.view(np.uint64)).astype(np.int32)
        )
        start, width = model.interval(step_ids)
        code -= unit * start
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < _LEAST_RANGE)
        range_size[renorm_lanes] <<= 32
        code[renorm_lanes] = code[renorm_lanes] << 32 | words[: len(renorm_lanes)]
        words = words[len(renorm_lanes) :]
    return id_matrix.T.ravel()[:n_tokens].view(np.uint32)


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = -(-n_tokens // _IDS_PER_LANE)
    return n_lanes, -(-n_tokens // n_lanes)
