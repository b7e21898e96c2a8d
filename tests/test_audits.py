"""Example-based tests for revenue reconciliation and run monitoring reports."""

from tests.support import (
    assert_rows,
    at,
    change,
    make_transactions_df,
    make_df,
    make_sale,
)
from tillroll.monitoring.dependencies import find_early_starts
from tillroll.monitoring.reliability import find_stale_urls, compute_task_reliability
from tillroll.quality.reconciliation import build_revenue_bridge


def minute(offset):
    return None if offset is None else at(f"2024-03-05 02:{offset:02}")


def make_task_runs_df(spark, *runs):
    """Build runs from (execution, task, status, start minute, end minute), logging each twice."""
    rows = [
        (
            run_id,
            1,
            execution_id,
            "daily",
            task,
            "production",
            minute(start),
            minute(end),
            status,
        )
        for run_id, (execution_id, task, status, start, end) in enumerate(runs)
    ]
    return make_df(spark, "task_runs", rows * 2)


def make_task_definitions_df(spark, **tasks):
    rows = [
        {"repo_id": 1, "job_name": "daily", "task_name": name, **tasks[name]}
        for name in tasks
    ]
    return make_df(spark, "task_definitions", rows)


def test_revenue_bridge_fully_reconciles(spark):
    transactions_df = make_transactions_df(
        spark,
        make_sale(id=1, revenue=1.0),
        make_sale(id=1, revenue=2.0, received_at=at("2024-03-06")),
        make_sale(id=2, revenue=40.0),
        make_sale(id=3, revenue=300.0, orders=0),
        *[make_sale(id=None, revenue=5000.0)] * 2,
    )
    region_change = change(1, 2, "2024-04-01", region="south", revenue=45.0)
    assert_rows(
        build_revenue_bridge(
            transactions_df, make_df(spark, "transaction_changes", [region_change])
        ),
        [("north", 10343, 1, -40, 300, 10002), ("south", 0, 0, 45, 0, 45)],
    )


def test_reliability_distinguishes_successful_recovered_and_failed_executions(spark):
    runs_df = make_task_runs_df(
        spark,
        ("a", "extract", "success", 0, 1),
        ("b", "extract", "failed", 0, 1),
        ("b", "extract", "success", 2, 5),
        ("c", "extract", "failed", 0, 9),
        ("d", "extract", "running", 0, None),
        (None, "extract", "failed", 0, 1),
    )
    assert_rows(
        compute_task_reliability(runs_df),
        [(1, "daily", "extract", 4, 1, 1, 1, 2 / 3, 300.0)],
    )


def test_flags_only_starts_before_dependency_success_in_same_execution(spark):
    runs_df = make_task_runs_df(
        spark,
        ("in-time", "extract", "success", 0, 5),
        ("overlapping", "extract", "success", 0, 6),
        ("regardless", "extract", "failed", 0, 1),
        *[
            (name, "chart", "success", 5, 9)
            for name in ("in-time", "overlapping", "regardless")
        ],
        ("alone", "chart", "success", 5, 9),
    )
    definitions_df = make_task_definitions_df(
        spark, extract={}, chart={"depends_on": ["extract", "chart"]}
    )
    early_starts_df = find_early_starts(runs_df, definitions_df).select(
        "execution_id", "dependency_succeeded_at"
    )
    assert_rows(early_starts_df, [("overlapping", minute(6)), ("regardless", None)])


def test_dashboard_is_stale_without_valid_payload_from_latest_run(spark):
    names = "current", "broken", "silent"
    definitions_df = make_task_definitions_df(
        spark, **{name: {"viz_id": name} for name in names}
    )
    runs_df = make_task_runs_df(
        spark, *[("a", name, "success", 5, 9) for name in names]
    )
    # The last payload is intentionally truncated.
    payloads = [("current", 8, "{}"), ("broken", 1, "{}"), ("broken", 8, "{")]
    rows = [
        (n, 1, "production", viz_id, minute(m), text)
        for n, (viz_id, m, text) in enumerate(payloads)
    ]
    stale_df = find_stale_urls(
        definitions_df, runs_df, make_df(spark, "chart_payloads", rows)
    )
    assert_rows(
        stale_df.select("viz_id", "published_at"),
        [("broken", minute(1)), ("silent", None)],
    )
