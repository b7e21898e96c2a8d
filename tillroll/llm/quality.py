"""A weakly supervised document quality classifier.

Overlapping heuristic labelling functions vote on each document or abstain. Expectation-maximisation
estimates their accuracies from their agreement across the corpus (Dawid and Skene, 1979), which
gives each document a probability of being good. These soft labels train a logistic regression on
hashed features, which also scores documents where the labelling functions abstain or disagree.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tillroll.llm.arrays import combine, hash_ngrams, list_array, runs
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.words import WHITE_SPACE, Words, slices
from tillroll.workers import Batches, map_batches, ship_package

GOOD, BAD = 1, -1

# Maps each labelling function's name to its (vote, predicate). The predicate receives a document's
# word count and the fraction of its words that have each ``_WordFeatures`` flag.
LABELLING_FUNCTIONS: dict[str, tuple[int, Callable[[SimpleNamespace], np.ndarray]]] = {
    "plain_words": (GOOD, lambda doc: (doc.plain >= 0.8) & (doc.repeated_phrase < 0.3)),
    "fresh_prose": (
        GOOD,
        lambda doc: doc.plain - doc.repeated_phrase - doc.echo >= 0.6,
    ),
    "sentences": (
        GOOD,
        lambda doc: (doc.sentence_end >= 0.02)
        & (doc.marked + doc.shouted + doc.repeated_line + doc.repeated_phrase < 0.3),
    ),
    "few_plain_words": (BAD, lambda doc: (doc.words >= 20) & (doc.plain < 0.6)),
    "shouting": (BAD, lambda doc: (doc.words >= 5) & (doc.shouted > 0.5)),
    "symbols": (BAD, lambda doc: (doc.words >= 10) & (doc.marked > 0.35)),
    "no_letters": (BAD, lambda doc: (doc.words >= 20) & (doc.letterless > 0.35)),
    "numbers": (BAD, lambda doc: (doc.words >= 20) & (doc.numeric > 0.5)),
    "stutter": (BAD, lambda doc: (doc.words >= 10) & (doc.echo > 0.3)),
    "repeated_phrases": (BAD, lambda doc: doc.repeated_phrase > 0.5),
    "repeated_lines": (BAD, lambda doc: doc.repeated_line > 0.5),
    "little_new": (
        BAD,
        lambda doc: (doc.words >= 20) & (doc.plain - doc.repeated_phrase < 0.4),
    ),
    "run_on": (BAD, lambda doc: (doc.words >= 100) & (doc.sentence_end < 0.005)),
    "choppy": (BAD, lambda doc: (doc.words >= 20) & (doc.sentence_end > 0.6)),
}

# Character class bit flags. Non-ASCII bytes are treated as letters of unknown case.
_LOWER, _UPPER, _FOREIGN, _DIGIT, _STOP, _PAUSE, _SYMBOL, _LINE_BREAK = (
    2**bit for bit in range(8)
)
_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_lowercase.encode(), _LOWER),
    **dict.fromkeys(string.ascii_uppercase.encode(), _UPPER),
    **dict.fromkeys(range(128, 256), _FOREIGN),
    **dict.fromkeys(string.digits.encode(), _DIGIT),
    **dict.fromkeys(b".!?", _STOP),
    **dict.fromkeys(b",;:'\"-()", _PAUSE),
    **dict.fromkeys(WHITE_SPACE, 0),
    ord("\n"): _LINE_BREAK,
}
_CHAR_CLASS_TABLE = bytes(_CHAR_CLASSES.get(byte, _SYMBOL) for byte in range(256))

_FEATURE_BITS = 16
_SHORT_WORD_BYTES = 3
# Added to the word count when normalising features, so very short documents give weak evidence.
_SMOOTHING_WORDS = 10
_INITIAL_ACCURACY = 0.8


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labelling function's accuracy."""

    prior: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, num_iterations: int = 100
    ) -> "LabelModel":
        """Estimate the prior and accuracies from vote patterns and their counts.

        Accuracies exclude abstentions and are clipped to at least 0.5, which prevents the good and
        bad classes from swapping.
        """
        model = cls(0.5, np.full(votes.shape[1], _INITIAL_ACCURACY))
        for _ in range(num_iterations):
            p_good = model.posterior(votes)
            correct = (counts * p_good) @ (votes == GOOD) + (counts * (1 - p_good)) @ (
                votes == BAD
            )
            accuracies = (correct + 2 * _INITIAL_ACCURACY) / (counts @ (votes != 0) + 2)
            model = cls(
                (counts @ p_good + 1) / (counts.sum() + 2), accuracies.clip(0.5, 0.999)
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        return _sigmoid(_logit(self.prior) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over hashed features, with the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is good. Null and blank texts score 0."""
        word_features = _WordFeatures(texts)
        rows, features, values = word_features.features()
        margins = np.bincount(rows, self.weights[features] * values, len(texts))
        return _sigmoid(_logit(self.labels.prior) + margins) * (
            word_features.counts > 0
        )

    def score(self, text: Column) -> Column:
        """Apply :meth:`scores` to a text column using an Arrow UDF."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            chunks = slices([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(self.scores(chunk["text"]) for chunk in chunks)])
            )

        ship_package(SparkSession.active())
        # Mark as nondeterministic so Spark does not duplicate the expensive UDF call in filters.
        return quality_score.asNondeterministic()(text.cast("string"))


def fit_quality_model(docs: DataFrame, sample_size: int = 20_000) -> QualityModel:
    """Fit the label model on all documents and the classifier on at most ``sample_size`` of them.

    Only the distinct vote patterns and the sample's features are collected to the driver. Sampling
    uses a hash of the id and text, so it does not depend on the partitioning.
    """
    texts = select_id_and_text(docs)
    vote_counts = (
        map_batches(texts, _apply_labelling_functions, "votes array<tinyint>")
        .groupBy("votes")
        .count()
    )
    vote_counts = sorted(vote_counts.collect())
    counts = np.array([count for _, count in vote_counts], float)
    votes = np.array([votes for votes, _ in vote_counts]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = LabelModel.fit(votes, counts)

    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sampled_df = texts.withColumn("lot", sample_key).where(
        col("lot") <= sample_size / max(counts.sum(), 1)
    )
    schema = (
        "lot double, votes array<tinyint>, features array<int>, values array<float>"
    )
    sample = (
        map_batches(sampled_df, _build_training_examples, schema)
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()
    )
    return QualityModel(label_model, _fit_weights(sample, label_model))


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and a ``kept`` flag for every row, regardless of its id.

    Null and blank texts score 0. Other columns are ignored.
    """
    scored_df = docs.select("doc_id", model.score(col("text")).alias("quality_score"))
    return scored_df.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`classify_quality` keeps, unchanged and without a shuffle."""
    return docs.where(model.score(col("text")) >= threshold)


class _WordFeatures:
    """Language-independent features of each word in a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.counts = words.counts
        self._rows = words.text_numbers()
        self._hashes = words.hashes()
        char_classes = np.frombuffer(
            words.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
        )
        self._lengths = words.ends - words.starts
        # Bitmask of the character classes in each word and its trailing whitespace.
        self._held = np.bitwise_or.reduceat(char_classes, words.starts)
        self._first = char_classes[words.starts]
        self._last = char_classes[words.ends - 1]
        repeated_end_punct = (self._last & char_classes[words.ends - 2]) == _STOP

        doc_word_hashes = combine(self._rows, self._hashes)
        trigram_hashes = hash_ngrams(doc_word_hashes, 3)
        crosses_boundary = np.append(self._rows, [-1, -1])[2:] != self._rows
        no_letters = (self._held & (_LOWER | _UPPER | _FOREIGN)) == 0
        is_all_caps = ((self._held & (_LOWER | _UPPER)) == _UPPER) & (self._lengths > 1)
        has_symbols = ((self._held & _SYMBOL) > 0) | repeated_end_punct
        has_digits = (self._held & _DIGIT) > 0
        self._flags = {
            "plain": ~(no_letters | is_all_caps | has_symbols | has_digits),
            "letterless": no_letters,
            "shouted": is_all_caps,
            "marked": has_symbols,
            "numeric": has_digits,
            "sentence_end": self._last == _STOP,
            "echo": (doc_word_hashes == np.roll(doc_word_hashes, -2))
            & ~crosses_boundary,
            "repeated_phrase": pd.Index(trigram_hashes).duplicated()
            & ~crosses_boundary,
            "repeated_line": self._in_repeated_line(doc_word_hashes),
        }

    def _in_repeated_line(self, doc_word_hashes: np.ndarray) -> np.ndarray:
        ends_line = (self._held & _LINE_BREAK) > 0
        starts, lengths = runs(np.cumsum(ends_line) - ends_line, self._rows)
        return np.repeat(
            pd.Index(np.add.reduceat(doc_word_hashes, starts)).duplicated(), lengths
        )

    def votes(self) -> np.ndarray:
        """Return the vote matrix (texts by labelling functions), with 0 for abstentions."""
        num_texts = len(self.counts)
        divisor = np.maximum(self.counts, 1)
        fractions = {
            name: np.bincount(self._rows[flag], minlength=num_texts) / divisor
            for name, flag in self._flags.items()
        }
        doc_stats = SimpleNamespace(words=self.counts, **fractions)
        votes = [
            vote * predicate(doc_stats)
            for vote, predicate in LABELLING_FUNCTIONS.values()
        ]
        return np.column_stack(votes).astype(np.int8)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (text index, hashed feature, value) arrays, ordered by text.

        The features are word shapes, shape bigrams, repetition types and short words, which are
        mostly function words or markup.
        """
        class_masks = (self._held & (_LINE_BREAK - 1)).astype(np.int64)
        shapes = (class_masks << 16) | (self._first.astype(np.int64) << 8) | self._last
        bigram_idx = np.flatnonzero(self._rows[1:] == self._rows[:-1])
        is_short = self._lengths <= _SHORT_WORD_BYTES
        flags = self._flags
        repetition = (
            flags["echo"] + 2 * flags["repeated_phrase"] + 4 * flags["repeated_line"]
        )
        feature_groups = [
            (self._rows, shapes),
            (
                self._rows[bigram_idx],
                (class_masks[bigram_idx] << 8) | class_masks[bigram_idx + 1],
            ),
            (self._rows, repetition + 8 * flags["plain"]),
            (self._rows[is_short], self._hashes[is_short]),
        ]
        flat_indices = [
            (rows << _FEATURE_BITS)
            | (combine(keys, group) >> (64 - _FEATURE_BITS)).view(np.int64)
            for group, (rows, keys) in enumerate(feature_groups, 1)
        ]
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, features = np.divmod(flat_indices, 2**_FEATURE_BITS)
        return rows, features, counts / (self.counts[rows] + _SMOOTHING_WORDS)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _apply_labelling_functions(batches: Batches) -> Batches:
    for batch in slices(batches):
        yield pa.record_batch(
            {"votes": _matrix_to_list_array(_WordFeatures(batch["text"]).votes())}
        )


def _build_training_examples(batches: Batches) -> Batches:
    for batch in slices(batches):
        word_features = _WordFeatures(batch["text"])
        rows, features, values = word_features.features()
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "votes": _matrix_to_list_array(word_features.votes()),
                "features": list_array(features.astype(np.int32), offsets),
                "values": list_array(values.astype(np.float32), offsets),
            }
        )


def _fit_weights(
    sample: pa.Table, label_model: LabelModel, num_iterations: int = 150
) -> np.ndarray:
    """Fit a logistic regression to the soft labels using gradient descent with momentum.

    The label model's prior sets the intercept. Documents with no votes do not affect the gradient.
    """
    votes, features, values = (
        sample[name].combine_chunks() for name in ("votes", "features", "values")
    )
    votes = votes.flatten().to_numpy().reshape(-1, len(LABELLING_FUNCTIONS))
    rows = features.value_parent_indices().to_numpy()
    features = features.flatten().to_numpy().astype(np.intp)
    values = values.flatten().to_numpy()
    targets = label_model.posterior(votes)
    has_votes = votes.any(axis=1)
    weights = np.zeros(2**_FEATURE_BITS)
    velocity = np.zeros(2**_FEATURE_BITS)
    for _ in range(num_iterations):
        margins = np.bincount(rows, weights[features] * values, len(votes))
        errors = (
            (_sigmoid(_logit(label_model.prior) + margins) - targets)
            * has_votes
            / max(has_votes.sum(), 1)
        )
        velocity = 0.95 * velocity + np.bincount(
            features, errors[rows] * values, len(weights)
        )
        weights -= 4.0 * velocity
    return weights
