"""Test word-level and byte-level substring deduplication against brute-force references."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    replace_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows, make_df
from tillroll.llm.arrays import mix_bits
from tillroll.llm.multikey_sort import multikey_quicksort, build_sort_keys
from tillroll.llm.recompression import compute_window_symbols
from tillroll.llm.substring_dedup import remove_repeated_windows
from tillroll.llm.suffix_dedup import (
    _MATCH_SCHEMA,
    _resolve_duplicate_spans,
    _WindowMatcher,
    remove_repeated_bytes,
)
from tillroll.session import temporary_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
PART_SIZE_PATCH_TARGET = "tillroll.llm.suffix_dedup._STRETCHES_OPENED_AT_ONCE"


def build_repetitive_rows() -> list[tuple]:
    """Build exact and near duplicates, shared passages, and periodic and low-entropy texts."""
    rng = random.Random(5)
    passage = generate_text(1, 45)
    base = generate_text(2, 300)
    texts = [
        base,
        base,
        replace_words(base, 100, 130, 200),
        base.replace(" ", "\n \t"),
        f"{base} {base}",
    ]
    texts += [
        f"{generate_text(10 + n, n % 40)} {passage[n % 9 :]} {generate_text(500 + n, 9)}"
        for n in range(300)
    ]
    texts += [
        "a " * 35,
        "b " * 36,
        "c " * 34,
        "x y " * 90,
        "y x " * 20,
        "p q r " * 70,
        "z" * 120,
    ]
    texts += [
        " ".join(rng.choices("01", [9, 1], k=rng.randrange(300))) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def reference_window_dedup(rows, window):
    words_by_id = {
        doc_id: split_words(text) for doc_id, text in get_texts_by_id(rows).items()
    }

    def get_ngrams(words):
        return [
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for words in words_by_id.values() for ngram in get_ngrams(words)
    )
    for doc_id, words in words_by_id.items():
        starts = [
            pos for pos, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed = {pos + offset for pos in starts for offset in range(window)}
        retained_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, len(words), len(removed), " ".join(retained_words)


def reference_suffix_dedup(rows, length):
    seen = set()
    for doc_id, text in sorted(get_texts_by_id(rows).items()):
        data = text.encode()
        substrings = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        removed = np.zeros(len(data), bool)
        for pos, substring in enumerate(substrings):
            if substring in seen:
                removed[pos : pos + length] = True
        seen.update(substrings)
        span_count = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        retained_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        yield doc_id, len(data), int(removed.sum()), span_count, retained_bytes


@pytest.mark.parametrize("window", [3, 35])
def test_window_dedup_matches_brute_force(spark, window):
    result_df = remove_repeated_windows(
        documents(spark, build_repetitive_rows()), window
    ).drop("spans")
    assert_rows(result_df, reference_window_dedup(build_repetitive_rows(), window))


@pytest.mark.parametrize("length", [8, 11, 50, 200])
def test_suffix_dedup_matches_brute_force(spark, length):
    result_df = remove_repeated_bytes(documents(spark, build_repetitive_rows()), length)
    summary_df = result_df.select(
        "doc_id", "n_bytes", "n_removed", size("spans"), "kept"
    )
    assert_rows(summary_df, reference_suffix_dedup(build_repetitive_rows(), length))


@pytest.mark.parametrize(
    "rows",
    [build_repetitive_rows(), [], [(1, None), (2, "")]],
    ids=["tangled", "no rows", "no text"],
)
def test_span_removal_does_not_reshuffle_texts(spark, capsys, rows):
    with temporary_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        result_df = remove_repeated_bytes(documents(spark, rows))
        summary_df = result_df.select(
            "doc_id", "n_bytes", "n_removed", size("spans"), "kept"
        )
        assert_rows(summary_df, reference_suffix_dedup(rows, 50))
        result_df.explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_few_spans_use_broadcast_join_without_bucketing(spark, capsys):
    remove_repeated_bytes(
        documents(spark, [(n, generate_text(1, 45)) for n in range(3)])
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Bucketed" not in plan


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_dedup_handles_tables_without_text(spark, remove, rows):
    result_df = remove(documents(spark, rows)).select("doc_id", "n_removed", "spans")
    assert_rows(result_df, [(doc_id, 0, []) for doc_id, _ in rows])


@pytest.mark.parametrize("alphabet", [2, 3, 50])
def test_window_symbols_are_context_independent(alphabet):
    rng = np.random.default_rng(alphabet)
    windows = rng.integers(alphabet, size=(2000, 35))

    def compute_symbols():
        padding = rng.integers(alphabet, size=(2000, 40))
        return compute_window_symbols(
            mix_bits(np.hstack([windows, padding]).ravel() + 1), 35
        )[0][::75]

    assert (compute_symbols() == compute_symbols()).all()


def test_most_adjacent_windows_share_a_symbol():
    _, occurrences = compute_window_symbols(mix_bits(np.arange(1, 50_000)), 35)
    assert len(set(occurrences)) < len(occurrences) / 6


def compute_anchors(texts, length=50):
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    return np.concatenate(list(_WindowMatcher(length).anchors(iter([batch]))))


def test_anchor_density_is_below_one_per_sixteen_bytes():
    text = generate_text(3, 30_000).encode()
    assert len(compute_anchors([text])) < len(text) / 16


@pytest.mark.parametrize("alphabet", [1, 2, 256])
def test_window_anchors_are_context_independent(alphabet):
    texts = np.random.default_rng(alphabet).integers(
        alphabet, size=(2000, 110), dtype=np.uint8
    )
    window_anchors = compute_anchors([text[30:80].tobytes() for text in texts])
    text_anchors = compute_anchors([text.tobytes() for text in texts])
    covering_anchors = text_anchors[
        (text_anchors["start"] <= 30) & (text_anchors["end"] >= 80)
    ]
    assert covering_anchors["key"].tolist() == window_anchors["key"].tolist()


def run_single_bucket_sort(rows):
    texts = get_texts_by_id(rows)
    matcher = _WindowMatcher(50)
    starts = np.zeros(len(texts), np.int32)
    batch = pa.record_batch(
        {"doc_id": list(texts), "start": starts, "text": list(texts.values())}
    )
    return pa.Table.from_batches(matcher.sort_bucket(matcher.suffixes(iter([batch]))))


def test_chunked_bucket_sort_preserves_unresolved_window_count(monkeypatch):
    rows = [
        (1, generate_text(4, 900)),
        (2, replace_words(generate_text(4, 900), *range(0, 900, 9))),
    ]
    baseline = run_single_bucket_sort(rows)["undecided"].drop_null()
    monkeypatch.setattr(PART_SIZE_PATCH_TARGET, 5)
    assert len(run_single_bucket_sort(rows)["undecided"].drop_null()) == len(baseline)


@pytest.mark.parametrize("part_size", [2, 7, 100])
def test_finds_all_duplicates_when_anchor_group_exceeds_part_size(
    monkeypatch, part_size
):
    monkeypatch.setattr(PART_SIZE_PATCH_TARGET, part_size)
    rows = build_repetitive_rows()
    first_ids = {}
    removed = set()
    for match in run_single_bucket_sort(rows).sort_by("doc_id").to_pylist():
        doc_id, start, end, unresolved_window = match.values()
        if (
            unresolved_window is None
            or first_ids.setdefault(unresolved_window, doc_id) < doc_id
        ):
            removed.update((doc_id, pos) for pos in range(start, end))
    expected = {
        doc_id: count for doc_id, _, count, *_ in reference_suffix_dedup(rows, 50)
    }
    assert Counter(doc_id for doc_id, _ in removed) == Counter(expected)


def test_unresolved_windows_use_sort_merge_join(spark, capsys):
    rows = [(1, 0, 50, b"a"), (2, 5, 55, b"a"), (3, 0, 50, b"b"), (4, 0, 70, None)]
    resolved_df = _resolve_duplicate_spans(make_df(spark, _MATCH_SCHEMA, rows))
    assert_rows(resolved_df, [(2, 5, 55), (4, 0, 70)])
    resolved_df.explain()
    assert re.search(r"SortMergeJoin \[undecided#\d+\]", capsys.readouterr().out)


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_multikey_quicksort_matches_builtin_sort(count):
    strings = (
        np.random.default_rng(1)
        .choice([0, 0, 0, 0, 1, 255], (count, 21))
        .astype(np.uint8)
    )
    actual = strings[multikey_quicksort(build_sort_keys(strings))]
    assert actual.tolist() == sorted(strings.tolist())
