"""Check the deduplication queries against their reference SQL run in DuckDB."""

import duckdb
import pytest

from tests.support import assert_rows, collect_rows
from tillroll.llm import definitions, queries


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.find_exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (queries.find_near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.cut_repeated_words, definitions.REPEATED_WORDS_SQL),
        (queries.cut_repeated_bytes, definitions.REPEATED_BYTES_SQL),
    ],
    ids=["exact", "near", "words", "bytes"],
)
def test_query_matches_reference_sql(spark, generated_dir, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{generated_dir}/documents.parquet").create_view(
        "documents"
    )
    actual = query(spark, generated_dir).toArrow()
    expected = connection.sql(statement).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_rows(expected))
