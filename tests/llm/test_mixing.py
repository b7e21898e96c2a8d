from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests.llm.corpora import EDGE_CASE_ROWS, get_texts_by_id, documents, split_words
from tests.support import assert_rows, make_df, collect_rows
from tillroll.llm.mixing import assign_cyclic_weights, mix_sources, permute_index

# Sources of 1,000, 6,000, 2,000 and 3,000 words. Each word is unique and prefixed with its doc ID.
SOURCES = ["B"] * 10 + ["a"] * 60 + ["é"] * 20 + [None] * 30
ROWS = [
    (n, " ".join(f"{n}:{pos}" for pos in range(100)), name)
    for n, name in enumerate(SOURCES)
]


def build_mix_plan(docs, **options):
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    return mix_sources(
        docs, weights, 1.5, 2, block_words=64, shard_blocks=50, **options
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, ROWS))


def test_redistributes_budget_from_capped_sources(mix):
    # Of the 18,000-word budget, B is capped at 2,000, then é at 4,000 and null at 6,000.
    usage = mix.usage().groupBy("source", "source_size", "target").agg(F.sum("taken"))
    expected = [
        ("B", 1000, 2000),
        ("a", 6000, 6000),
        ("é", 2000, 4000),
        (None, 3000, 6000),
    ]
    assert_rows(
        usage, [(name, size, float(target), target) for name, size, target in expected]
    )


def test_blocks_and_documents_match_reported_usage(spark):
    docs = documents(spark, ROWS)
    weights = make_df(
        spark, "source string, weight double", [("B", 1), ("a", 2), ("é", 0)]
    )
    mix = mix_sources(docs, weights, 0.4, 2, block_words=64, shard_blocks=50)
    usage_by_id = {
        row.doc_id: row.taken for row in mix.usage().filter("taken > 0").collect()
    }
    assert (
        sum(usage_by_id.values()) == 4800
        and sum(usage_by_id[n] for n in range(10)) == 1600
    )
    assert max(usage_by_id) < 70 and len(usage_by_id) < 70

    blocks = [row.words for row in mix.blocks(docs).collect()]
    word_counts = Counter(word for words in blocks for word in words)
    assert sum(len(words) != 64 for words in blocks) == 2
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == usage_by_id
    )
    assert set(word_counts.values()) == {1, 2}

    sampled_df = mix.taken_documents(docs)
    assert sampled_df.columns == docs.columns
    assert (
        Counter(word for row in sampled_df.collect() for word in row.text.split())
        == word_counts
    )


def test_first_shard_is_full_and_contains_all_sources(mix):
    first_shard = mix.spans.filter("shard = 0").join(mix.documents, "doc_id").collect()
    assert {row.slot for row in first_shard} == set(range(50))
    assert {row.source for row in first_shard} == set(SOURCES)


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    spans = sorted(collect_rows(mix.spans))
    assert (
        sorted(collect_rows(build_mix_plan(documents(spark, ROWS[::-1], 7)).spans))
        == spans
    )
    assert (
        sorted(collect_rows(build_mix_plan(documents(spark, ROWS), seed=1).spans))
        != spans
    )


def test_permute_index_is_bijective(spark):
    indexes_df = spark.range(1, 40).select(
        "id", explode(sequence(lit(0), col("id") - 1))
    )
    permuted_df = indexes_df.select("id", permute_index(col("col"), col("id"), lit(7)))
    assert_rows(permuted_df, collect_rows(indexes_df))
    assert collect_rows(permuted_df) != collect_rows(indexes_df)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "no words", "no rows"]
)
def test_handles_edge_case_inputs(spark, rows):
    usage = build_mix_plan(documents(spark, rows)).usage().collect()
    sizes = {
        doc_id: len(split_words(text)) for doc_id, text in get_texts_by_id(rows).items()
    }
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(sizes.items())
    assert abs(sum(row.taken for row in usage) - 1.5 * sum(sizes.values())) <= 0.5
    assert all(row.size <= row.taken <= 2 * row.size for row in usage)
