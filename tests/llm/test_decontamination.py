import random

import pytest
import regex

from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tests.support import assert_rows, make_df
from tillroll.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    substring_edit_distance,
    drop_contaminated,
)


def items(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def brute_force_matches(docs, benchmark):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").casefold())

    for item_id, item in benchmark:
        for doc_id, text in docs:
            distance = reference_edit_distance(tokenize(item), tokenize(text))
            size = len(tokenize(item))
            if size >= 5 and distance <= size // 5:
                yield doc_id, item_id, distance, size


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(300):
        pattern = rng.choices("abc", k=rng.randint(1, 90))
        text = rng.choices("abcd", k=rng.randrange(120))
        assert substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("block_bytes", [500, 2**20])
def test_benchmark_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(2)
    benchmark = [
        (n, generate_text(n, size)) for n, size in enumerate([4, 5, 14, 30, 70])
    ]
    docs = [(-1, benchmark[3][1].upper().replace(" ", "!!—\n"))]
    for doc_id in range(150):
        words = rng.choice(benchmark)[1].split()
        for _ in range(rng.randint(0, len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        docs.append(
            (doc_id, f"{generate_text(doc_id + 9, doc_id % 7)} {' '.join(words)}")
        )
    benchmark += [(None, benchmark[2][1]), (8, None), (9, "")]
    actual = find_benchmark_matches(
        documents(spark, docs), items(spark, benchmark), block_bytes=block_bytes
    )
    expected = list(brute_force_matches(docs, benchmark))
    assert 40 < len(expected) < 150
    assert_rows(actual, expected)


def test_edit_threshold_is_inclusive_and_edge_case_rows_are_checked(spark):
    item = generate_text(1, 20)
    rows = [
        (1, replace_words(item, 1, 5, 9, 13)),
        (2, replace_words(item, 1, 5, 9, 13, 17)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    matches = find_benchmark_matches(
        docs, items(spark, [(1, item), (1, item), (2, generate_text(9010, 50))])
    )
    report = build_contamination_report(docs, matches)
    assert_rows(report.filter("contaminated"), [(1, True, 1, 4), (None, True, 1, 0)])
    assert report.count() == len({doc_id for doc_id, _ in rows})
    clean_df = drop_contaminated(docs, matches)
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[0] not in (1, None)],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert_rows(
        find_benchmark_matches(documents(spark, EDGE_CASE_ROWS), items(spark, [])), []
    )
    assert_rows(
        find_benchmark_matches(
            documents(spark, []), items(spark, [(1, generate_text(1, 9))])
        ),
        [],
    )
