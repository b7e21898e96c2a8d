"""NumPy implementation of a hashed maximum-entropy language model with a class-factored softmax.

Each token maps to a slot, and slots are grouped into equally sized classes. The model predicts the
next token's class and then its slot within that class. At both levels, the logits are the unigram
log probabilities plus one weight row per context feature, selected by feature hashing. With all
weights 0, the model reduces to the unigram model.
"""

from collections.abc import Iterator

import numpy as np

from tillroll.llm.arrays import combine

# Lookback distances of each context feature: the bigram, the trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_TOKENS_PER_STEP = 512
_UNUSED_MASS = 1e-12
_MAX_LOGIT = 60


class MaxEnt:
    """A model over slots with the given unigram masses. ``len(masses)`` must be a perfect square."""

    def __init__(self, masses: np.ndarray, table_bits: int):
        self._width = round(len(masses) ** 0.5)
        self._table_bits = table_bits
        masses_by_class = np.maximum(masses, _UNUSED_MASS).reshape(
            self._width, self._width
        )
        priors = np.vstack([masses_by_class.sum(axis=1), masses_by_class])
        self._priors = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def zero_weights(self) -> np.ndarray:
        """Return a zeroed weight matrix that stacks one table per feature and softmax level."""
        return np.zeros(
            ((2 * len(FEATURES)) << self._table_bits, self._width), np.float32
        )

    def log10_probabilities(
        self, weights: np.ndarray, slot_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return log10 P(slot | context) for each token. ``offsets`` delimits the texts."""
        log_probs = np.zeros(len(slot_ids))
        for token_slice, rows, prior_ids, labels in self._steps(slot_ids, offsets):
            exp_logits = self._odds(weights.take(rows, axis=0), prior_ids)
            normalizers = exp_logits @ np.ones(self._width, np.float32)
            log_probs[token_slice] += np.log10(
                exp_logits[np.arange(len(labels)), labels] / normalizers
            )
        return log_probs

    def train(
        self,
        weights: np.ndarray,
        slot_ids: np.ndarray,
        offsets: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run one pass of stochastic gradient ascent, updating ``weights`` in place.

        When tokens in a mini-batch share a weight row, only the last update is applied. This is far
        cheaper than accumulating them and keeps rows of very frequent contexts from overshooting.
        """
        row_view = weights.view(f"V{weights.strides[0]}").ravel()
        for _, rows, prior_ids, labels in self._steps(slot_ids, offsets):
            active_weights = weights.take(rows, axis=0)
            update = self._odds(active_weights, prior_ids)
            update *= (-learning_rate / (update @ np.ones(self._width, np.float32)))[
                :, None
            ]
            update[np.arange(len(labels)), labels] += learning_rate
            active_weights += update
            row_view.put(rows, active_weights.view(row_view.dtype))

    def _odds(self, active_weights: np.ndarray, prior_ids: np.ndarray) -> np.ndarray:
        logits = self._priors.take(prior_ids, axis=0)
        for feature_weights in active_weights:
            logits += feature_weights
        return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)

    def _steps(self, slot_ids: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield mini-batches of (token slice, weight row indices, prior indices, labels).

        Batches are strided across all texts so that no single text dominates a batch.
        """
        positions = np.arange(len(slot_ids)) - np.repeat(offsets[:-1], np.diff(offsets))
        contexts = np.zeros((len(FEATURES), len(slot_ids)), np.int64)
        for context, distances in zip(contexts, FEATURES):
            for distance in distances:
                context *= self._width**2 + 1
                context += (np.roll(slot_ids, distance) + 1) * (positions >= distance)
        class_ids, member_ids = np.divmod(slot_ids, self._width)
        table_starts = (np.arange(2 * len(FEATURES)) << self._table_bits).reshape(
            2, -1, 1
        )
        stride = -(-len(slot_ids) // _TOKENS_PER_STEP)
        for starts, prior_ids, labels in zip(
            table_starts, (0 * class_ids, 1 + class_ids), (class_ids, member_ids)
        ):
            rows = starts + (
                combine(contexts, prior_ids) >> (64 - self._table_bits)
            ).view(np.int64)
            for batch_index in range(stride):
                token_slice = slice(batch_index, None, stride)
                yield token_slice, rows[:, token_slice].copy(), prior_ids[
                    token_slice
                ], labels[token_slice]
