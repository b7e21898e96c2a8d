"""Check reports against hand-computed results on small inputs covering ties and boundaries."""

from datetime import date, timedelta

import pytest

from tests.support import assert_rows, at, make_sale, write_tables
from tillroll.jobs import JOBS

NAN = float("nan")


@pytest.fixture
def report(spark, tmp_path):
    def run(name, rows, table="raw_transactions"):
        return JOBS[name](spark, write_tables(tmp_path, **{table: rows}))

    return run


def sales(revenue_by_day: dict[str, float], **overrides) -> list[dict]:
    return [
        make_sale(date=day, revenue=float(revenue), **overrides)
        for day, revenue in revenue_by_day.items()
    ]


def test_growth_uses_exact_one_and_twelve_month_lags(report):
    rows = sales(
        {"2023-01-31": 100, "2023-11-01": 0, "2023-12-01": 50, "2024-01-01": 75}
    )
    assert_rows(
        report("monthly_region_growth", rows).drop("region"),
        [
            ("2023-01", 100.0, None, None, None, None),
            ("2023-11", 0.0, None, None, None, None),
            ("2023-12", 50.0, 0.0, None, None, None),
            ("2024-01", 75.0, 50.0, 100.0, 0.5, -0.25),
        ],
    )


def test_trailing_sums_span_calendar_days(report):
    # 28, 27, 7 and 6 days before the last day.
    rows = sales(
        {"2023-12-06": 1, "2023-12-07": 2, "2023-12-27": 4, "2023-12-28": 8.02}
    )
    result_df = report("rolling_region_revenue", rows + sales({"2024-01-03": 16}))
    expected = ("north", date(2024, 1, 3), 16.0, 24.02, 30.02, 16.0, 16.0, 7.51)
    assert_rows(result_df.filter("year(sale_date) = 2024"), [expected])


def test_bridge_volume_effect_uses_prior_year_price(report):
    rows = sales({"2023-05-01": 20}, orders=2) + sales({"2024-05-01": 60}, orders=5)
    rows += sales({"2023-05-01": 7}, category="old") + sales(
        {"2024-05-01": 3}, category="new"
    )
    expected = ("north", 2024, 27.0, 63.0, 30.0, 10.0, 3.0, 7.0)
    assert_rows(
        report("price_volume_bridge", rows + sales({"2021-05-01": 9})), [expected]
    )


def test_trend_treats_missing_months_as_zero_and_requires_three_months(report):
    rows = sales({"2023-12-01": 6, "2024-02-01": 12})
    rows += sales({"2024-01-01": 1, "2024-02-01": 2}, category="short")
    assert_rows(
        report("revenue_trend_fit", rows), [("north", "tea", "2023-12", 3, 3.0, 3.0)]
    )


def test_alerts_require_more_than_double_or_less_than_half_of_baseline(report):
    today, rows = date(2024, 3, 29), []
    baseline_revenues = {str(today - timedelta(weeks=n)): 10 for n in range(1, 5)}
    for region, revenue in {
        "double": 20,
        "more": 20.01,
        "half": 5,
        "silent": None,
    }.items():
        rows += sales(
            baseline_revenues | ({str(today): revenue} if revenue else {}),
            region=region,
        )
    expected = [
        ("more", today, 20.01, 10.0, "spike"),
        ("silent", today, 0.0, 10.0, "drop"),
    ]
    assert_rows(report("daily_revenue_alerts", rows), expected)


def test_top_categories_break_ties_by_name_and_report_prior_ranks_outside_top_three(
    report,
):
    rows = [make_sale(date="2024-01-01", category=name) for name in "dcba"]
    rows += sales({"2024-02-01": 1, "2024-04-01": 1}, category="d")
    result_df = report("top_categories_per_region", rows).drop(
        "region", "orders", "revenue"
    )
    january_rows = [("2024-01", rank, name, None) for rank, name in enumerate("abc", 1)]
    assert_rows(
        result_df, [*january_rows, ("2024-02", 1, "d", 4), ("2024-04", 1, "d", None)]
    )


def test_abc_class_uses_cumulative_share_of_preceding_pairs(report):
    shares = {"a": 80.0, "b": 15.0, "d": 2.5, "c": 2.5, "refunded": -9.0}
    rows = [
        make_sale(category=name, revenue=revenue) for name, revenue in shares.items()
    ]
    assert_rows(
        report("revenue_concentration", rows).drop("region", "revenue"),
        [
            (1, "a", 0.8, "A"),
            (2, "b", 0.95, "B"),
            (3, "c", 0.975, "C"),
            (4, "d", 1.0, "C"),
        ],
    )


def test_best_seller_threshold_includes_exactly_one_thousandth_of_orders(report):
    rows = [
        make_sale(category=name, orders=n)
        for name, n in {"a": 9983, "b": 10, "c": 7}.items()
    ]
    expected = [("north", "a", 9983, 10_000), ("north", "b", 10, 10_000)]
    assert_rows(report("approx_best_sellers", rows), expected)


def test_empty_quarter_is_null_not_zero(report):
    rows = sales({"2024-03-31": 5, "2024-04-01": 0}) + sales(
        {"2024-12-31": 5}, category="ale"
    )
    assert_rows(
        report("category_quarter_crosstab", rows),
        [
            (2024, "ale", 1, None, None, None, 5.0, 5.0),
            (2024, "tea", 2, 5.0, 0.0, None, None, 5.0),
        ],
    )


def test_subtotals_use_ratios_of_sums_and_count_distinct_regions(report):
    rows = [
        make_sale(revenue=1.0),
        make_sale(category="ale", revenue=0.0),
        make_sale(region="south", orders=6),
    ]
    assert_rows(
        report("sales_subtotals", rows).filter("level >= 6").drop("month", "region"),
        [
            (6, "ale", 1, 0.0, 0.0, 1),
            (6, "tea", 7, 11.0, 1.57, 2),
            (7, None, 8, 11.0, 1.38, 2),
        ],
    )


def test_gaps_are_detected_from_region_first_day_to_global_last_day(report):
    rows = sales({"2024-02-27": 1, "2024-03-01": 1}) + sales(
        {"2024-03-02": 1}, region="south"
    )
    assert_rows(
        report("missing_day_gaps", rows + sales({"2024-04-01": 1}, region=None)),
        [
            ("north", date(2024, 2, 28), date(2024, 2, 29), 2, False),
            ("north", date(2024, 3, 2), date(2024, 3, 2), 1, True),
        ],
    )


def test_lag_percentile_thresholds_are_inclusive(report):
    arrival_times = [
        "2024-03-04",
        *["2024-03-05 23:59"] * 17,
        "2024-03-06",
        "2024-03-14",
    ]
    rows = [make_sale(received_at=at(timestamp)) for timestamp in arrival_times]
    assert_rows(
        report("arrival_lag_profile", rows), [("north", 20, 1, 2, 20.0, 1, 9, 9)]
    )


def test_column_profile_distinguishes_nulls_from_blanks_and_nans(report):
    values = [(" ", NAN), ("\t", NAN), ("😀😀", 0.0), ("", -0.0), (None, None)]
    result_df = report(
        "raw_column_profile", [make_sale(region=r, revenue=v) for r, v in values]
    )
    assert_rows(
        result_df.filter("column_name IN ('region', 'revenue')").drop("month"),
        [
            ("region", 5, 1, 4, 2, None, None, 2),
            ("revenue", 5, 1, 2, 2, 0.0, 0.0, None),
        ],
    )


def test_outliers_differ_from_lower_median_by_more_than_tenfold(report):
    rows = [
        make_sale(revenue=revenue) for revenue in (0.99, 1.0, 10.0, 50.0, 100.0, 100.01)
    ]
    assert_rows(
        report("order_value_outliers", rows).select(
            "order_value", "category_median", "direction"
        ),
        [(0.99, 10.0, "low"), (100.01, 10.0, "high")],
    )


def test_cost_report_deduplicates_attempts_and_has_null_end_time_while_running(report):
    def make_attempt(run_id, status, end_time, cost):
        times = {
            "started_at": at("2024-01-01 10:00"),
            "finished_at": end_time and at(end_time),
        }
        return {
            "run_id": run_id,
            "task_name": "load",
            "status": status,
            "cost_usd": cost,
            **times,
        }

    runs = [make_attempt(1, "failed", "2024-01-01 10:01", 2.0)] * 2
    runs += [
        make_attempt(2, "success", "2024-01-01 09:00", 0.5),
        make_attempt(3, "running", None, NAN),
    ]
    assert_rows(
        report("execution_cost_report", runs, "task_runs").drop("repo_id"),
        [("local-run", 3, 1, 1, at("2024-01-01 10:00"), None, 60.0, 2.5, 2.0)],
    )


def test_environment_comparison_reflects_label_normalization_and_is_null_safe(report):
    rows = [make_sale(region=region) for region in ("north", " NORTH", "SÜD", None)]
    assert_rows(
        report("compare_environment_summaries", rows).select("region", "verdict"),
        [
            ("north", "changed"),
            (" NORTH", "only_production"),
            ("SÜD", "only_production"),
            ("süd", "only_development"),
            (None, "same"),
        ],
    )
