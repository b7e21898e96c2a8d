"""An adaptive context-mixing range coder for token ids.

The probability of the next id is a weighted sum of three predictions:

* order 0, the frequencies of all ids so far;
* order 1, the majority-vote successor of the previous id;
* order 2, the majority-vote successor of the previous two ids, stored in a hash table.

The weights are selected by a mixer context (the two predictors' confidences and whether they
agree) and adapt to each predictor's hit rate in that context. The model uses only integer
arithmetic and is reset for each block, so any block can be decoded independently, on any machine.

To vectorise with numpy, a block is split into lanes of consecutive ids. The lanes advance together
and share the model, but each has its own range. The block format is little-endian:

====================  ==========================================================
header                ``TRC1``, vocabulary size, number of ids, CRC-32 of the ids
64 bits per lane      the leading bits of the lane's code
32 bits, repeated     remaining bits, in the order the lanes consume them
32 bits               CRC-32 of all preceding bytes
====================  ==========================================================
"""

import struct
import zlib

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets

_MAGIC = b"TRC1"
_HEADER = struct.Struct("<4sIQI")
_LANE_IDS = 512

# A range starts at full size and is shifted left by one word whenever it drops below the minimum.
_FULL_RANGE = 2**62
_LEAST_RANGE = 2**30
_WORD_BITS = 32
# The order-0 frequencies sum to 2**_FREQUENCY_BITS, and the three weights to 2**_WEIGHT_BITS.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
MAX_VOCABULARY = 2 ** (_FREQUENCY_BITS - 1)

_PAIR_BITS, _PAIR_MULTIPLIER = 18, 40503
# A mixer context encodes both predictors' confidences (0 to 3) and whether their predictions agree.
_NUM_MIXER_CONTEXTS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids, which must be in ``[0, vocab_size)``."""
    if vocab_size > MAX_VOCABULARY or (
        len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    grid = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.astype(np.int64, "C")
    )
    model = _MixtureModel(vocab_size, num_lanes)
    ranges = np.full(num_lanes, _FULL_RANGE)
    renorm_history = []
    for row in grid:
        model.predict()
        cum_freq, freq = model.learn(row.copy())
        ranges >>= _TOTAL_BITS
        np.multiply(ranges, cum_freq, out=row)
        ranges *= freq
        renorm_history.append(_renormalize(ranges))
    # A lane's code is the sum of its offsets. Add them in reverse order to propagate all carries.
    code, words = np.zeros(num_lanes, np.int64), []
    for offsets, renorm_lanes in zip(grid[::-1], renorm_history[::-1]):
        renorm_codes = code[renorm_lanes]
        words.append(renorm_codes.astype("<u4"))
        code[renorm_lanes] = renorm_codes >> _WORD_BITS
        code += offsets
    header = _HEADER.pack(_MAGIC, vocab_size, len(ids), ids_checksum(ids))
    body = b"".join([header, code.astype("<i8"), *words[::-1]])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` if either checksum fails."""
    body = memoryview(block)[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if body[: len(_MAGIC)] != _MAGIC or zlib.crc32(body) != checksum:
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, vocab_size, num_ids, expected_checksum = _HEADER.unpack_from(body)
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    code = np.frombuffer(body, "<i8", num_lanes, _HEADER.size).copy()
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + code.nbytes)
    model = _MixtureModel(vocab_size, num_lanes)
    ranges = np.full(num_lanes, _FULL_RANGE)
    grid = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        model.predict()
        ranges >>= _TOTAL_BITS
        grid[step] = decoded_ids = model.ids_at(code // ranges)
        cum_freq, freq = model.learn(decoded_ids)
        code -= ranges * cum_freq
        ranges *= freq
        renorm_lanes = _renormalize(ranges)
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | words[
            : len(renorm_lanes)
        ]
        words = words[len(renorm_lanes) :]
    ids = grid.T.ravel()[:num_ids]
    if ids_checksum(ids) != expected_checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane."""
    num_lanes = max(1, -(-num_ids // _LANE_IDS))
    return num_lanes, -(-num_ids // num_lanes)


def _renormalize(ranges: np.ndarray) -> np.ndarray:
    """Scale up the ranges below the minimum in place and return their lane indices."""
    (renorm_lanes,) = (ranges < _LEAST_RANGE).nonzero()
    ranges[renorm_lanes] <<= _WORD_BITS
    return renorm_lanes


class _SuccessorPredictor:
    """A running majority vote on the next id per context, stored as ``4 * id + confidence``."""

    # Confidence deltas, indexed by current confidence: first four for a miss, last four for a hit.
    _CHANGES = np.array([0, -1, -1, -1, 1, 1, 1, 0])

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts).astype(
            np.int64
        )
        self.guess, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        outcome = self.confidence + (hits << 2)
        updated = self._entries + self._CHANGES.take(outcome)
        updated += (outcome == 0) * ((ids << 2) - updated)
        self._table[self._contexts] = updated.astype(np.int32)


class _MixtureModel:
    """The mixture distribution of the next id in each lane.

    The width of an id's interval is its order-0 frequency times the order-0 weight, plus the full
    probability mass of each predictor that predicts it.
    """

    def __init__(self, vocab_size: int, num_lanes: int):
        self._order1 = _SuccessorPredictor(vocab_size)
        self._order2 = _SuccessorPredictor(2**_PAIR_BITS)
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._counts = np.zeros(vocab_size, np.int64)
        # Hit counts per mixer context: neither predictor, order 1 only, order 2 only, and both.
        self._outcomes = np.tile([8, 1, 1, 0], _NUM_MIXER_CONTEXTS)
        self._new_ids = []
        self._new_outcomes = []
        self._steps = 0
        self._refresh_frequencies()
        self._refresh_weights()

    def predict(self) -> None:
        """Mix the distributions for the next step."""
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            (self._before_last * _PAIR_MULTIPLIER + self._last) & (2**_PAIR_BITS - 1)
        )
        self._situation = (
            (order1.confidence << 3)
            + (order2.confidence << 1)
            + (order1.guess == order2.guess)
        )
        self._mass1 = self._masses1.take(self._situation)
        self._mass2 = self._masses2.take(self._situation)
        self._weight0 = (2**_TOTAL_BITS - self._mass1 - self._mass2) >> _FREQUENCY_BITS

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the given points."""
        if self._owners is None:
            self._owners = np.arange(len(self._counts), dtype=np.int32).repeat(
                self._frequencies
            )
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        start1 = self._weight0 * self._below.take(pred1) + self._mass2 * (pred2 < pred1)
        start2 = self._weight0 * self._below.take(pred2) + self._mass1 * (
            pred1 <= pred2
        )
        # Subtract the predictors' mass to map each point onto the order-0 distribution.
        predictor_mass = np.minimum(np.maximum(points, start1) - start1, self._mass1)
        predictor_mass += np.minimum(np.maximum(points, start2) - start2, self._mass2)
        return self._owners.take((points - predictor_mass) // self._weight0).astype(
            np.int64
        )

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with observed ids; return their pre-update interval start and width."""
        order1, order2 = self._order1, self._order2
        hits1 = (order1.guess == ids).astype(np.int64)
        hits2 = (order2.guess == ids).astype(np.int64)
        cum_freq = self._weight0 * self._below.take(ids)
        cum_freq += self._mass1 * (order1.guess < ids) + self._mass2 * (
            order2.guess < ids
        )
        freq = self._weight0 * self._frequencies.take(ids)
        freq += self._mass1 * hits1 + self._mass2 * hits2

        order1.learn(ids, hits1)
        order2.learn(ids, hits2)
        self._before_last, self._last = self._last, ids
        self._new_ids.append(ids)
        self._new_outcomes.append((self._situation << 2) + (hits2 << 1) + hits1)
        self._steps += 1
        if self._steps in (1, 4, 16) or self._steps % 128 == 64:
            self._counts += np.bincount(
                np.concatenate(self._new_ids), None, len(self._counts)
            )
            self._new_ids = []
            self._refresh_frequencies()
        if self._steps in (1, 2, 4) or self._steps % 8 == 0:
            self._outcomes += np.bincount(
                np.concatenate(self._new_outcomes), None, 4 * _NUM_MIXER_CONTEXTS
            )
            self._new_outcomes = []
            self._refresh_weights()
        return cum_freq, freq

    def _refresh_frequencies(self) -> None:
        """Scale the counts to frequencies, giving every id a frequency of at least 1."""
        remaining_mass = 2**_FREQUENCY_BITS - len(self._counts)
        smoothed_counts = 256 * self._counts + 1
        self._frequencies = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        )
        self._below, self._owners = lengths_to_offsets(self._frequencies), None

    def _refresh_weights(self) -> None:
        """Weight each predictor by its hit rate. The order-0 weight is always positive."""
        neither, only1, only2, both = self._outcomes.reshape(-1, 4).T
        total = neither + only1 + only2 + both
        max_weight = 2**_WEIGHT_BITS - 1
        self._masses1 = (only1 * max_weight // total) << _FREQUENCY_BITS
        self._masses2 = ((only2 + both) * max_weight // total) << _FREQUENCY_BITS
