"""Train a maximum-entropy language model on a corpus and use it to score documents.

Texts are tokenized into ASCII-lowercased words followed by an end token. The most frequent tokens
each get a dedicated :mod:`tillroll.llm.maxent` slot. All others are hashed into shared slots and
split the slot's probability in proportion to their add-one smoothed counts (an out-of-vocabulary
word has count 0). This keeps the softmax small while the vocabulary table grows with the corpus.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each of a few stages,
many tasks take gradient steps on their own partitions, and Spark averages their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    log10,
    pmod,
    xxhash64,
)

from tillroll.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    list_array,
    mix_bits,
)
from tillroll.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from tillroll.llm.maxent import MaxEnt
from tillroll.llm.words import Words, slices
from tillroll.storage.scratch import materialize, release
from tillroll.workers import Batches, map_batches

_END_TOKEN = b""
_MAX_TOKEN_BYTES = 64
_COUNTING_SLICE_BYTES = 4 * 2**20
_MIN_STRIPES = 256
_TRAINERS_PER_STRIPE = 64
# Weights are quantized to int16 multiples of this step so that averaging is order-independent.
_WEIGHT_QUANTIZATION_STEP = 2.0**-11
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, count_score double, slot_score double, rare array<binary>"


@dataclass(frozen=True)
class TokenSlots:
    """Token-to-slot mapping: the top tokens by frequency, their counts, and the number of slots."""

    frequent: pa.Array
    counts: np.ndarray
    size: int

    @property
    def n_own(self) -> int:
        """Number of slots dedicated to a single token."""
        return self.size // 2

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not a frequent token."""
        return pc.index_in(tokens, value_set=self.frequent).fill_null(-1).to_numpy()

    def of(self, tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return each token's slot. Shared slots use a hash of the first two bytes and the last."""
        data, offsets = flatten_to_bytes(tokens)
        data = np.pad(data, (0, 2)).astype(np.int32)
        lengths = np.diff(offsets)
        hash_keys = (data[offsets[:-1]] + (data[offsets[1:] - 1] << 8)) * (lengths > 0)
        hash_keys += (data[offsets[:-1] + 1] << 16) * (lengths > 1)
        shared_slots = self.n_own + (
            mix_bits(hash_keys) % np.uint64(self.size - self.n_own)
        ).astype(np.int64)
        return np.where((ranks >= 0) & (ranks < self.n_own), ranks, shared_slots)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``vocabulary`` holds the count ``n`` of every ``token``."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    slots: TokenSlots
    masses: np.ndarray
    maxent: MaxEnt
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    classes: int = 32,
    table_bits: int = 14,
    stages: int = 4,
    learning_rate: float = 0.08,
    tokens_per_trainer: int = 2_500_000,
    frequent_tokens: int = 2**17,
) -> LanguageModel:
    """Build the vocabulary and train the model for one epoch over the documents.

    The model has ``classes ** 2`` slots and ``2 ** table_bits`` weight rows per feature and softmax
    level. Only the weights and the top ``frequent_tokens`` tokens are broadcast. The result is
    independent of the input partitioning. A null text yields only the end token. Null and
    duplicate ids are handled as in :func:`deduplicate_by_doc_id`; other columns are ignored.
    """
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    partial_counts = map_batches(texts, _count_tokens, "token binary, n bigint")
    vocabulary = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    n_tokens, n_distinct = vocabulary.agg(
        coalesce(F.sum("n"), lit(0)), F.count("*")
    ).first()
    slots = TokenSlots(*_get_top_tokens(vocabulary, frequent_tokens), classes**2)
    masses = _compute_slot_masses(vocabulary, slots)
    maxent = MaxEnt(masses, table_bits)

    weights = maxent.zero_weights()
    num_trainers = 1 + n_tokens // (stages * tokens_per_trainer)
    stripes = min(max(_MIN_STRIPES, num_trainers // _TRAINERS_PER_STRIPE), len(weights))
    # Each trainer emits a full model, and the number of trainers affects the average. Assign
    # documents to partitions explicitly, deriving the partition count from the token count alone.
    doc_hash = xxhash64("doc_id")
    trainer_id = pmod(F.hash("doc_id"), lit(num_trainers))
    for stage in range(stages):
        stage_texts = texts.filter(pmod(doc_hash, lit(stages)) == stage)
        partitioned = stage_texts.repartitionById(
            num_trainers, trainer_id
        ).sortWithinPartitions(doc_hash)
        rate = learning_rate / (1 + stage / 2)
        weights = _train_and_average_weights(
            partitioned, slots, maxent, weights, rate, stripes
        )
    return LanguageModel(
        vocabulary, n_tokens, n_distinct, slots, masses, maxent, weights
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's tokens.

    Returns ``doc_id``, ``n_tokens``, the in-vocabulary token count ``n_known``, the model's
    ``score``, and the ``base_score`` of an add-one smoothed unigram baseline. Nulls and duplicate
    ids are handled as in :func:`train_language_model`.

    Frequent tokens are looked up in a broadcast variable. Only rare tokens are joined with the
    vocabulary, which avoids skewed join keys.
    """
    sc = docs.sparkSession.sparkContext
    model_broadcast = sc.broadcast(
        (model.slots, model.masses, model.maxent, model.weights)
    )
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    scored = materialize(
        map_batches(
            texts, partial(_score_batches, model_broadcast), _PARTIAL_SCORE_SCHEMA
        )
    )
    model_broadcast.destroy()
    rare_token_scores = (
        scored.select("doc_id", explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_score")
        )
    )
    log_count_sum = col("count_score") + col("rare_score")
    normalizer = col("n_tokens") * log10(lit(model.n_tokens + model.n_distinct + 1))
    return (
        scored.withColumn("n_frequent", col("n_tokens") - F.size("rare"))
        .join(rare_token_scores, "doc_id", "left")
        .fillna(0, ["n_rare", "rare_score"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + col("n_rare")).alias("n_known"),
            (log_count_sum - normalizer).alias("base_score"),
            (log_count_sum + col("slot_score")).alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of tokens and the offsets that delimit each text.

    An oversized word is replaced by a space plus its digest, which cannot collide with a real word.
    """
    words = Words.of(pc.ascii_lower(texts))
    strings = words.strings()
    too_long = words.ends - words.starts > _MAX_TOKEN_BYTES
    placeholders = [
        b" " + sha256(word).digest() for word in strings.filter(too_long).to_pylist()
    ]
    indices = np.where(
        too_long, len(strings) + np.cumsum(too_long), np.arange(len(strings))
    )
    token_lookup = pa.concat_arrays([strings, pa.array([_END_TOKEN, *placeholders])])
    tokens = token_lookup.take(np.insert(indices, words.bounds[1:], len(strings)))
    return tokens, lengths_to_offsets(words.counts + 1)


def _count_tokens(batches: Batches) -> Batches:
    for batch in slices(batches, _COUNTING_SLICE_BYTES):
        yield pa.record_batch(
            _tokenize(batch["text"])[0].value_counts().flatten(), ["token", "n"]
        )


def _get_top_tokens(vocabulary: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the ``limit`` most frequent tokens and their counts.

    Tokens are prefiltered by a minimum count derived from a histogram of the counts, so that not
    every partition sends its own top-k. For N tokens, the histogram has fewer than sqrt(2 N) rows.
    """
    histogram = (
        vocabulary.groupBy("n").count().orderBy(desc("n")).limit(limit).toArrow()
    )
    reaches_limit = np.cumsum(histogram["count"].to_numpy()) >= limit
    min_count = int(histogram["n"].to_numpy()[reaches_limit].max(initial=0))
    candidates = vocabulary.filter(col("n") >= min_count)
    top_tokens = candidates.orderBy(desc("n"), "token").limit(limit).toArrow()
    return top_tokens["token"].combine_chunks(), top_tokens["n"].to_numpy()


def _compute_slot_masses(vocabulary: DataFrame, slots: TokenSlots) -> np.ndarray:
    """Sum the add-one smoothed counts per slot. Shared slots get an extra 1 for unknown words."""
    slot_lookup = TokenSlots(
        pa.concat_arrays([slots.frequent[: slots.n_own]]), np.zeros(0), slots.size
    )

    def sum_partition_masses(batches: Batches) -> Batches:
        masses = np.zeros(slot_lookup.size, np.int64)
        for batch in batches:
            slot_ids = slot_lookup.of(batch["token"], slot_lookup.ranks(batch["token"]))
            np.add.at(masses, slot_ids, batch["n"].to_numpy() + 1)
        yield pa.record_batch({"slot": np.arange(slot_lookup.size), "mass": masses})

    masses = (np.arange(slots.size) >= slots.n_own).astype(float)
    totals = (
        map_batches(vocabulary, sum_partition_masses, "slot bigint, mass bigint")
        .groupBy("slot")
        .sum("mass")
    )
    for slot, mass in totals.collect():
        masses[slot] += mass
    return masses


def _train_and_average_weights(
    texts: DataFrame,
    slots: TokenSlots,
    maxent: MaxEnt,
    weights: np.ndarray,
    rate: float,
    stripes: int,
) -> np.ndarray:
    """Train one model per partition, starting from ``weights``, and return the averaged weights.

    The weights are split into ``stripes`` to parallelize the averaging across tasks.
    """
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (slots, maxent, weights)
    )
    schema = "stripe int, weights binary"
    trained = map_batches(
        texts, partial(_train_partition, model_broadcast, rate, stripes), schema
    )
    averaged = materialize(
        trained.groupBy("stripe").applyInArrow(_average_stripe, schema)
    )
    means = averaged.toArrow().sort_by("stripe")["weights"].combine_chunks()
    release(averaged)
    model_broadcast.destroy()
    if len(means) == 0:
        return weights
    return flatten_to_bytes(means)[0].view("<i2").reshape(weights.shape) * np.float32(
        _WEIGHT_QUANTIZATION_STEP
    )


def _train_partition(
    shared: Broadcast, rate: float, stripes: int, batches: Batches
) -> Batches:
    slots, maxent, initial_weights = shared.value
    weights = None
    for batch in slices(batches):
        weights = initial_weights.copy() if weights is None else weights
        tokens, offsets = _tokenize(batch["text"])
        maxent.train(weights, slots.of(tokens, slots.ranks(tokens)), offsets, rate)
    if weights is not None:
        weights /= _WEIGHT_QUANTIZATION_STEP
        quantized = (
            weights.round(out=weights)
            .clip(-(2**15), 2**15 - 1, out=weights)
            .astype("<i2")
        )
        offsets = np.arange(stripes + 1) * quantized.size // stripes
        weight_stripes = binary_array(quantized.ravel(), offsets * quantized.itemsize)
        yield pa.record_batch(
            {"stripe": np.arange(stripes, dtype=np.int32), "weights": weight_stripes}
        )


def _average_stripe(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total, count = 0, 0
    for batch in batches:
        quantized = (
            flatten_to_bytes(batch["weights"])[0].view("<i2").reshape(len(batch), -1)
        )
        total = total + quantized.sum(axis=0, dtype=np.int64)
        count = count + len(batch)
    mean = np.round(total / count).astype("<i2").tobytes()
    yield pa.record_batch({"stripe": pa.array(key), "weights": [mean]})


def _score_batches(shared: Broadcast, batches: Batches) -> Batches:
    slots, masses, maxent, weights = shared.value
    # The last entry is for rare tokens (rank -1), whose counts are added after the join.
    log_counts = np.append(np.log10(slots.counts + 1), 0)
    log_masses = np.log10(np.maximum(masses, 1))
    for batch in slices(batches):
        tokens, offsets = _tokenize(batch["text"])
        ranks = slots.ranks(tokens)
        slot_ids = slots.of(tokens, ranks)
        rare_indices = np.flatnonzero(ranks < 0)
        slot_scores = (
            maxent.log10_probabilities(weights, slot_ids, offsets)
            - log_masses[slot_ids]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "count_score": np.add.reduceat(log_counts[ranks], offsets[:-1]),
                "slot_score": np.add.reduceat(slot_scores, offsets[:-1]),
                "rare": list_array(
                    tokens.take(rare_indices), np.searchsorted(rare_indices, offsets)
                ),
            }
        )
