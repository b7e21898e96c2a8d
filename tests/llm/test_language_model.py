import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, get_texts_by_id, documents, generate_text
from tests.support import assert_rows
from tillroll.llm.language_model import score_documents, train_language_model
from tillroll.llm.maxent import MaxEnt

SMALL_MODEL_PARAMS = {
    "classes": 8,
    "table_bits": 10,
    "stages": 2,
    "frequent_tokens": 50,
}


def tokens(text):
    return [*text.encode().lower().split(), None]


def test_token_counts_and_base_scores_match_reference(spark):
    train_rows = [*((n, generate_text(n, n)) for n in range(60)), *EDGE_CASE_ROWS]
    eval_rows = [
        *train_rows,
        (100, f"{generate_text(100, 40)} unseen {'z' * 3000} {'z' * 2999}"),
    ]
    model = train_language_model(documents(spark, train_rows), **SMALL_MODEL_PARAMS)
    counts = Counter(
        token for text in get_texts_by_id(train_rows).values() for token in tokens(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.masses.sum() == counts.total() + len(counts) + 32

    actual = {
        row.doc_id: row
        for row in score_documents(documents(spark, eval_rows), model).collect()
    }
    assert actual.keys() == get_texts_by_id(eval_rows).keys()
    for doc_id, text in get_texts_by_id(eval_rows).items():
        freqs, row = [counts[token] for token in tokens(text)], actual[doc_id]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1)) for n in freqs
        )
        assert (row.n_tokens, row.n_known) == (len(freqs), sum(n > 0 for n in freqs))
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        assert -math.inf < row.score < 0


def test_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(1)

    def generate_words():
        phrase_ids = rng.choices(range(10), k=30)
        return [f"w{phrase_id}{suffix}" for phrase_id in phrase_ids for suffix in "abc"]

    rows = [(n, " ".join(generate_words())) for n in range(1500)]
    params = {**SMALL_MODEL_PARAMS, "tokens_per_trainer": 30_000}
    model = train_language_model(documents(spark, rows), **params)
    retrained_model = train_language_model(documents(spark, rows[::-1], 5), **params)
    assert (model.weights == retrained_model.weights).all()

    words = generate_words()
    held_out = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    ordered, shuffled = sorted(
        score_documents(documents(spark, held_out), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > 0.5 * ordered.base_score
    assert shuffled.score < shuffled.base_score


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    masses = np.arange(1.0, 17)
    model = MaxEnt(masses, table_bits=6)
    sequences = np.column_stack([np.tile([3, 9, 4], (16, 1)), np.arange(16)]).ravel()

    def last_token_probs(weights):
        return (
            10
            ** model.log10_probabilities(weights, sequences, np.arange(0, 65, 4))[3::4]
        )

    assert last_token_probs(model.zero_weights()) == pytest.approx(
        masses / masses.sum(), rel=1e-5
    )
    weights = rng.normal(size=model.zero_weights().shape).astype(np.float32)
    assert last_token_probs(weights).sum() == pytest.approx(1, rel=1e-5)


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []), **SMALL_MODEL_PARAMS)
    assert_rows(score_documents(documents(spark, []), model), [])
    scored_df = score_documents(documents(spark, [(1, "a b")]), model)
    assert_rows(scored_df.drop("score"), [(1, 3, 0, 0.0)])
