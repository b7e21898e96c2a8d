"""Check that every job with a SQL definition matches DuckDB's result for that query."""

import pytest

from tests.support import assert_matches_sql
from tillroll.definitions import list_sql_reports, load_sql_definition
from tillroll.jobs import JOBS, TRIAL_RUNS


@pytest.mark.parametrize("name", list_sql_reports())
def test_job_matches_sql_definition(spark, name, data_dir):
    job = (JOBS | TRIAL_RUNS)[name]
    assert_matches_sql(job(spark, data_dir), load_sql_definition(name), data_dir)
