import json

import pytest

from tests.support import assert_rows, make_transactions_df, make_sale
from tillroll.context import RunContext
from tillroll.plans.custom_task import run_task
from tillroll.plans.extract import run_extract
from tillroll.storage import documents, files
from tillroll.storage.warehouse import Warehouse

TASK_MODULE_SOURCE = """
def main(spark, table):
    return {"rows": spark.table(table).count()}

def regions(spark):
    return spark.sql("SELECT DISTINCT region FROM sales.raw_transactions")

def one_chart(spark):
    return {"type": "metric", "value": 0}

def two_charts(spark):
    return [one_chart(spark), {"type": "table", "data": []}]

def incomplete_chart(spark):
    return {"type": "bar", "data": []}

def undrawable_chart(spark):
    return {"type": "metric", "value": float("nan")}

def context(spark):
    names = ["spark.workflow.environment", "spark.workflow.taskName"]
    return [conf.get(name) for conf in (spark.conf, spark.sparkContext.getConf()) for name in names]

def two_tables(spark):
    return {"sales.first": spark.range(1), "analytics.second": spark.range(2), "note": "done"}
"""


@pytest.fixture
def task_file(tmp_path):
    path = tmp_path / "team_tasks.py"
    path.write_text(TASK_MODULE_SOURCE)
    return str(path)


def test_task_reads_tables_from_its_own_environment(spark, tmp_path, task_file):
    row_counts = {"production": 3, "development": 1}
    warehouses = {env: Warehouse(spark, str(tmp_path), env) for env in row_counts}
    for env, row_count in row_counts.items():
        run_extract(
            warehouses[env], make_transactions_df(spark, *[make_sale()] * row_count)
        )
    for env, row_count in row_counts.items():
        report = run_task(
            warehouses[env], "count", task_file, args=["sales.raw_transactions"]
        )
        assert (report["environment"], report["result"]) == (env, {"rows": row_count})


def test_returned_dataframe_is_written_to_table(spark, warehouse, task_file):
    run_extract(warehouse, make_transactions_df(spark, make_sale(), make_sale()))
    assert run_task(warehouse, "regions", task_file, "regions")["records_output"] == 1
    assert_rows(warehouse.read("analytics.regions"), [("north",)])
    run_task(warehouse, "regions", task_file, "regions", table="sales.raw_transactions")
    assert_rows(spark.table("sales.raw_transactions"), [("north",)])


def test_task_writes_multiple_tables_and_reports_result(spark, warehouse, task_file):
    report = run_task(warehouse, "both", task_file, "two_tables")
    assert report["tables"] == {"sales.first": 1, "analytics.second": 2}
    assert report["result"] == {"note": "done"}
    assert_rows(spark.table("analytics.second"), [(0,), (1,)])


def test_document_is_readable_by_reported_url_path(spark, warehouse, task_file):
    report = run_task(
        warehouse.of_repo(7), "chart", task_file, "one_chart", viz_id="a/b"
    )
    assert report["url_path"] == "/v/7/development/a/b"
    reader = Warehouse(spark, warehouse.root, "production", catalog_prefix=None)
    (document,) = documents.read_current_document(reader, report["url_path"]).first()
    assert json.loads(document) == {"charts": [{"type": "metric", "value": 0}]}
    with pytest.raises(LookupError):
        documents.read_current_document(reader, "/v/8/development/a/b")


def test_run_context_is_set_during_task_and_cleared_after(spark, tmp_path, task_file):
    prod_warehouse = Warehouse(spark, str(tmp_path), "production")
    context_values = run_task(prod_warehouse, "probe", task_file, "context")["result"]
    assert context_values == ["production", "probe"] * 2
    assert spark.sparkContext.getConf().get("spark.workflow.environment") is None
    assert RunContext.of(spark) == RunContext()


@pytest.mark.parametrize(
    "entrypoint, regions",
    [("undrawable_chart", "a"), ("regions", "ab"), ("regions", "a"), ("regions", "")],
)
def test_publish_requires_exactly_one_valid_document(
    spark, warehouse, task_file, entrypoint, regions
):
    run_extract(
        warehouse,
        make_transactions_df(spark, *[make_sale(region=name) for name in regions]),
    )
    with pytest.raises(ValueError):
        run_task(warehouse, "chart", task_file, entrypoint, viz_id="team")
    assert not documents.is_published(warehouse, "team")


def test_publish_wraps_charts_in_envelope_and_rejects_incomplete_charts(
    spark, warehouse, task_file
):
    for entrypoint, expected_types in [
        ("one_chart", ["metric"]),
        ("two_charts", ["metric", "table"]),
    ]:
        path = run_task(warehouse, "chart", task_file, entrypoint, viz_id="team")[
            "document"
        ]
        charts = json.loads(files.read_text(spark, path))["charts"]
        assert [chart["type"] for chart in charts] == expected_types
    with pytest.raises(ValueError, match="xKey"):
        run_task(warehouse, "chart", task_file, "incomplete_chart", viz_id="team")
    assert len(json.loads(files.read_text(spark, path))["charts"]) == 2


def test_unknown_entrypoint_error_includes_function_name(warehouse, task_file):
    with pytest.raises(LookupError, match="no function absent"):
        run_task(warehouse, "task", task_file, "absent")


def test_example_tasks_report_and_chart_refunds(spark, warehouse):
    refunds = [
        make_sale(region="a", orders=-1, revenue=-2.5),
        make_sale(region="b", orders=-1, revenue=-5.0),
    ]
    run_extract(warehouse, make_transactions_df(spark, make_sale(), *refunds))
    module_name = "tillroll.examples.refunds"
    table = run_task(warehouse, "refunds", module_name, args=["region"])["table"]
    report = run_task(warehouse, "sum", module_name, "totals", [table])
    assert report["result"] == {"orders": 2, "revenue": 7.5}
    path = run_task(
        warehouse, "chart", module_name, "chart", [table, "region"], "refunds"
    )["document"]
    (chart,) = json.loads(files.read_text(spark, path))["charts"]
    assert chart["data"] == [
        {"region": "b", "revenue": 5},
        {"region": "a", "revenue": 2.5},
    ]
