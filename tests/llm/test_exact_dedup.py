from collections import defaultdict

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    digest,
    documents,
    split_words,
)
from tests.support import assert_rows
from tillroll.llm.exact_dedup import group_exact_duplicates


def brute_force_exact_duplicates(rows):
    texts = get_texts_by_id(rows)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append(doc_id)
    for content, ids in groups.items():
        keep_id = min(ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest(content))
            for doc_id in ids
        )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (3, "a\tb"), (2, "a b"), (4, "A b"), (5, "a b")]
    actual = group_exact_duplicates(documents(spark, rows)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_rows(actual, [(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)])


def test_distinguishes_texts_that_share_blocks(spark):
    # Every short binary string, twice: covers prefixes, swapped blocks and blocks that span parts.
    texts = [f"{n:b}"[1:] for n in range(1, 2**8)]
    rows = list(enumerate(texts + [f"{text} " for text in texts] + ["0" * 7] * 300))
    assert_rows(
        group_exact_duplicates(documents(spark, rows), block_bytes=2),
        brute_force_exact_duplicates(rows),
    )


def test_handles_edge_case_rows(spark):
    actual = group_exact_duplicates(documents(spark, EDGE_CASE_ROWS), block_bytes=2**16)
    assert_rows(actual, brute_force_exact_duplicates(EDGE_CASE_ROWS))


def test_handles_empty_input(spark):
    assert_rows(group_exact_duplicates(documents(spark, [])), [])


def test_matches_blocks_with_common_prefix_across_partitions(spark):
    rows = [(doc_id, f"{'header' * 20}{doc_id % 7}") for doc_id in range(200)]
    assert_rows(
        group_exact_duplicates(documents(spark, rows)),
        brute_force_exact_duplicates(rows),
    )
