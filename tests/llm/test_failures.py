"""Check that mid-task failures and retries do not affect results."""

import pytest
from pyspark import TaskContext

from tests.llm.corpora import documents, generate_text
from tests.support import assert_rows, collect_rows
from tillroll.llm.queries import stored_tokens
from tillroll.llm.substring_dedup import remove_repeated_windows


@pytest.mark.parametrize("operator", [stored_tokens, remove_repeated_windows])
def test_read_task_retries_do_not_change_results(spark, operator):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    docs = documents(spark, [(n, generate_text(n % 20, 60)) for n in range(30)]).select(
        "doc_id", "text"
    )
    assert_rows(
        operator(docs.mapInArrow(fail_once, docs.schema)), collect_rows(operator(docs))
    )
