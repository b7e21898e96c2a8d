import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    split_words,
)
from tests.support import make_arrow_table
from tillroll.storage.scratch import materialize

BENCHMARK_ITEM = generate_text(777, 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_arrow_table(
        "item_id bigint, text string", [(1, BENCHMARK_ITEM), (None, None)]
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [(n, generate_text(n, 100), f"source{n % 2}") for n in range(40)]
    # Synthetic cases: low-quality texts, an exact duplicate, a near duplicate and a benchmark leak.
    rows += [(50 + n, generate_text(n, 90).replace(" ", "$$$ ")) for n in range(4)]
    rows += [
        (60, generate_text(1, 100)),
        (61, replace_words(generate_text(2, 100), 50)),
    ]
    rows += [
        (70, f"{generate_text(70, 80)} {replace_words(BENCHMARK_ITEM, 9)}"),
        *EDGE_CASE_ROWS,
    ]
    outputs = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
    assert all(output.columns == outputs[0].columns for output in outputs[:-1])

    raw, filtered, deduped, decontaminated, mixed, tokens = (
        output.collect() for output in outputs
    )

    def get_dropped_ids(before, after):
        return {row.doc_id for row in before} - {row.doc_id for row in after}

    def count_words(docs):
        return sum(len(split_words(row.text)) for row in docs)

    assert get_dropped_ids(raw, filtered) == {50, 51, 52, 53, 9001, 9002, 9003}
    assert get_dropped_ids(filtered, deduped) == {60, 61, 2**63 - 1, None}
    assert get_dropped_ids(deduped, decontaminated) == {70}
    assert count_words(mixed) == pytest.approx(1.5 * count_words(decontaminated), abs=2)
    rows_by_offset = sorted(tokens, key=lambda row: row.start)
    assert [row.doc_id for row in rows_by_offset] == sorted(row.doc_id for row in mixed)


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
