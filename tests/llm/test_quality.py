import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows
from tillroll.llm.quality import (
    LabelModel,
    classify_quality,
    fit_quality_model,
    drop_low_quality,
)
from tillroll.llm.queries import read_corpus_table, score_quality


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_classifier_agrees_with_held_out_labels(spark, larger_dir):
    labels = read_corpus_table(spark, larger_dir, "labels")
    predictions = score_quality(spark, larger_dir).join(labels, "doc_id").collect()
    assert np.mean([row.kept for row in predictions if row.quality == 1]) >= 0.99
    assert np.mean([not row.kept for row in predictions if row.quality == 0]) >= 0.95


def test_drops_low_quality_and_blank_texts_regardless_of_id(spark):
    good_rows = [(n, generate_text(n, 3 + n)) for n in range(120)]
    # Deliberately corrupt synthetic texts to create low-quality examples.
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text[:60]}\n" * 30,
    ]
    corrupted_rows = [
        (200 + n, corruptions[n % 4](generate_text(n, 80))) for n in range(24)
    ]
    docs = documents(spark, good_rows + corrupted_rows + EDGE_CASE_ROWS)
    model = fit_quality_model(docs, sample_size=140)
    predictions = classify_quality(docs, model)
    assert predictions.count() == docs.count()
    rejected_ids = [9001, 9002, 9003, 9009, *(doc_id for doc_id, _ in corrupted_rows)]
    assert_rows(
        predictions.filter("NOT kept").select("doc_id"),
        [(doc_id,) for doc_id in rejected_ids],
    )
    filtered_df = drop_low_quality(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == docs.count() - len(rejected_ids)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_input_and_null_text(spark, rows):
    docs = documents(spark, rows)
    assert_rows(
        classify_quality(docs, fit_quality_model(docs)), [(1, 0.0, False)] * len(rows)
    )
