"""Test that all jobs are idempotent and can share one persistent warehouse."""

import inspect

import pytest

from tests.support import assert_rows, collect_rows
from tillroll.jobs import JOBS
from tillroll.plans.daily import daily_etl_run
from tillroll.storage import files
from tillroll.storage.warehouse import Warehouse

WAREHOUSE_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def root(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    daily_etl_run(
        spark, awkward_dir, warehouse=Warehouse(spark, warehouse_dir, "production")
    )
    return warehouse_dir


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_job_is_idempotent(spark, awkward_dir, root, name):
    def run_job():
        return JOBS[name](
            spark, awkward_dir, warehouse=Warehouse(spark, root, "production")
        )

    first_run_rows = collect_rows(run_job())
    assert_rows(run_job(), first_run_rows)


@pytest.mark.parametrize(
    "name, table",
    [
        ("merge_corrections", "sales.corrected_transactions"),
        ("refresh_summary_from_changes", "sales.corrected_summary"),
        ("restate_late_days", "sales.daily_region_totals"),
    ],
)
def test_corrected_rows_stay_visible_throughout_failed_rerun(
    spark, awkward_dir, warehouse, monkeypatch, name, table
):
    JOBS[name](spark, awkward_dir, warehouse=warehouse)
    corrected_rows = collect_rows(spark.table(table))
    original_write_text = files.write_text

    def fail_on_commit(spark, path, text):
        assert_rows(spark.table(table), corrected_rows)
        if table.replace(".", "/") in path:
            raise OSError("made-up failure")
        original_write_text(spark, path, text)

    monkeypatch.setattr(files, "write_text", fail_on_commit)
    with pytest.raises(OSError, match="made-up"):
        JOBS[name](spark, awkward_dir, warehouse=warehouse)
    assert_rows(warehouse.read(table), corrected_rows)
    assert warehouse.superseded_locations(table) == []
