import json
from datetime import date

import pytest

from tests.support import (
    assert_rows,
    at,
    connect_duckdb,
    make_transactions_df,
    collect_rows,
    make_sale,
)
from tillroll.definitions import load_sql_definition
from tillroll.functions import money
from tillroll.operators.extraction import ExtractionWindow
from tillroll.plans.daily import JobFailed, daily_tasks, run_job
from tillroll.plans.extract import DAILY_TRANSACTIONS, run_extract, run_incremental
from tillroll.plans.transform import run_transform
from tillroll.plans.visualize import publish_sales_dashboard, run_visualize
from tillroll.storage import files
from tillroll.storage.warehouse import Warehouse

DAY = date(2024, 3, 6)
SALES = [
    make_sale(region="north", category="tea", orders=1, revenue=10.0),
    make_sale(region="north", category="tea", orders=3, revenue=50.0),
    make_sale(region="north", category="jam", orders=3, revenue=10.0),
    make_sale(region="south", category="tea", orders=2, revenue=90.5),
    make_sale(region=None, category="tea", orders=0, revenue=1.0),
]


def published_charts(warehouse, report):
    return json.loads(files.read_text(warehouse.spark, report["document"]))["charts"]


def test_extract_transform_visualize_end_to_end(spark, warehouse):
    extract_report = run_extract(warehouse, make_transactions_df(spark, *SALES))
    expected = {
        "status": "success",
        "records_extracted": 5,
        "table": "sales.raw_transactions",
    }
    assert extract_report.items() >= (expected | {"execution_id": "local-run"}).items()
    assert spark.catalog.databaseExists("analytics")

    transform_report = run_transform(warehouse)
    assert (transform_report["records_input"], transform_report["records_output"]) == (
        5,
        4,
    )
    assert transform_report["metrics"] == {
        "total_revenue": 161.5,
        "total_orders": 9,
        "unique_regions": 2,
    }
    assert_rows(
        money.cast_decimals_to_double(spark.table("sales.sales_summary")),
        [
            ("north", "tea", 4, 60.0, 15.0),
            ("north", "jam", 3, 10.0, 3.33),
            ("south", "tea", 2, 90.5, 45.25),
            (None, "tea", 0, 1.0, None),
        ],
    )

    revenue, orders, bar_chart, table = published_charts(
        warehouse, run_visualize(warehouse, DAY)
    )
    metric = {"type": "metric", "label": "As of 2024-03-06"}
    assert revenue == metric | {"title": "Total Revenue", "value": 161.5, "unit": "USD"}
    assert orders == metric | {"title": "Total Orders", "value": 9}
    columns = ["region", "revenue", "orders"]
    data = [
        dict(zip(columns, row))
        for row in [("south", 90.5, 2), ("north", 70, 7), (None, 1, 0)]
    ]
    assert table == {
        "type": "table",
        "title": "Region Breakdown",
        "columns": columns,
        "data": data,
    }
    assert [tuple(entry.values()) for entry in bar_chart.pop("series")] == [
        ("revenue", "Revenue ($)", "#3b82f6"),
        ("orders", "Orders", "#10b981"),
    ]
    titles = {"title": "Revenue by Region", "subtitle": "As of 2024-03-06 UTC time"}
    assert bar_chart == {"type": "bar", **titles, "xKey": "region", "data": data}


def test_dashboard_total_sums_rounded_region_revenue(spark, warehouse):
    run_extract(
        warehouse,
        make_transactions_df(
            spark, *[make_sale(region=name, revenue=0.005) for name in "abc"]
        ),
    )
    assert run_transform(warehouse)["metrics"]["total_revenue"] == 0.015
    assert (
        published_charts(warehouse, run_visualize(warehouse, DAY))[0]["value"] == 0.03
    )


def test_dashboard_matches_region_rollup(spark, data_dir):
    rollup = sorted(
        connect_duckdb(data_dir).sql(load_sql_definition("region_rollup")).fetchall()
    )
    data = [dict(zip(["region", "revenue", "orders"], row[1:])) for row in rollup]
    charts = sorted(collect_rows(publish_sales_dashboard(spark, data_dir)))
    layout = [(1, "metric"), (2, "metric"), (3, "bar"), (4, "table")]
    assert [chart[:2] for chart in charts] == layout
    totals = [pytest.approx(sum(row[i] for row in rollup), abs=0.001) for i in (2, 3)]
    assert [chart[6] for chart in charts] == [*totals, None, None]
    assert [json.loads(chart[7]).get("data") for chart in charts] == [
        None,
        None,
        data,
        data,
    ]


def test_extract_overwrites_target_table(spark, warehouse):
    for _ in range(2):
        assert (
            run_extract(warehouse, make_transactions_df(spark, *SALES), "landed")[
                "table"
            ]
            == "sales.landed"
        )
    assert spark.table("sales.landed").count() == len(SALES)


def test_reports_include_run_context(spark, tmp_path):
    session = spark.newSession()
    context = dict(
        executionId="x/1", pipelineName="night", taskName="load", environment="qa"
    )
    for key, value in context.items():
        session.conf.set(f"spark.workflow.{key}", value)
    report = run_extract(
        Warehouse(session, str(tmp_path)), make_transactions_df(session, make_sale())
    )
    fields = "execution_id", "job_name", "task_name", "environment"
    assert [report[field] for field in fields] == list(context.values())
    assert (
        json.loads((tmp_path / "qa/runs/night/x%2F1/reports/extract.json").read_text())
        == report
    )


class RecordingTasks(dict):
    def __init__(self, failing=None):
        super().__init__({name: lambda _, name=name: self.run(name) for name in "abc"})
        self.failing, self.ran = failing, []

    def run(self, name):
        self.ran.append(name)
        if name == self.failing:
            raise OSError("made-up failure")


def test_failure_blocks_downstream_tasks_and_resume_starts_at_failed_task(
    spark, warehouse
):
    with pytest.raises(JobFailed) as exc_info:
        run_job(warehouse, RecordingTasks(failing="b"))
    assert exc_info.value.outcomes == {"a": "success", "b": "failed", "c": "blocked"}
    tasks = RecordingTasks()
    run_job(Warehouse(spark, warehouse.root), tasks, resume=True)
    assert tasks.ran == ["b", "c"]


def test_rerunning_task_invalidates_downstream_tasks(warehouse):
    tasks = RecordingTasks()
    run_job(warehouse, tasks)
    run_job(warehouse, tasks, only="b")
    run_job(warehouse, tasks, resume=True)
    assert tasks.ran == ["a", "b", "c", "b", "c"]


def test_single_task_error_names_missing_input_table(spark, warehouse):
    with pytest.raises(JobFailed) as exc_info:
        run_job(
            warehouse, daily_tasks(make_transactions_df(spark), DAY), only="visualize"
        )
    assert "no table sales.sales_summary" in str(exc_info.value.__cause__)


def test_extraction_window_is_previous_utc_day():
    window = ExtractionWindow(at("2024-02-29"), at("2024-03-01"))
    assert ExtractionWindow.before(at("2024-03-01")) == window
    assert ExtractionWindow.before(at("2024-03-01 23:59:59")) == window
    assert ExtractionWindow.before(at("2024-03-02 01:00+02:00")) == window


def test_incremental_run_overwrites_only_its_daily_partition(spark, warehouse):
    first, second = (
        make_sale(id=day, received_at=at(f"2024-03-0{day}")) for day in (1, 2)
    )
    run_incremental(
        warehouse, make_transactions_df(spark, first, second), at("2024-03-03 02:00")
    )
    run_incremental(
        warehouse, make_transactions_df(spark, first, second), at("2024-03-02 02:00")
    )
    report = run_incremental(
        warehouse,
        make_transactions_df(spark, first | {"id": 9}),
        at("2024-03-02 17:00"),
    )
    assert (report["window_start"], report["records_extracted"]) == (
        "2024-03-01T00:00:00",
        1,
    )
    stored_df = spark.table(DAILY_TRANSACTIONS).select("id", "load_day")
    assert_rows(stored_df, [(9, date(2024, 3, 1)), (2, date(2024, 3, 2))])
