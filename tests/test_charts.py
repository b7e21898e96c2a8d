import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, lower

from tests.support import (
    assert_rows,
    at,
    connect_duckdb,
    make_transactions_df,
    make_df,
    collect_rows,
    make_sale,
    query_valid_sales,
)
from tillroll.charts import payloads, regions, sales, specs
from tillroll.definitions import load_sql_definition
from tillroll.operators.validation import valid_sales
from tillroll.storage import documents, files


def compute_expected_totals(rows):
    revenue = sum(row["amount"] for row in rows).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return {"revenue": float(revenue), "orders": sum(row["orders"] for row in rows)}


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(sorted(groups.items()))


def test_region_dashboards_match_python_reference(spark, data_dir):
    actual = sorted(collect_rows(regions.publish_region_dashboards(spark, data_dir)))
    expected = group_rows(query_valid_sales(data_dir), "region")
    assert [row[0] for row in actual] == list(expected)
    for region, *metrics, document in actual:
        rows = expected[region]
        by_month = group_rows(rows, "month")
        months = [
            {"month": m, "revenue": compute_expected_totals(r)["revenue"]}
            for m, r in by_month.items()
        ]
        categories = [
            {"category": c, **compute_expected_totals(r)}
            for c, r in group_rows(rows, "category").items()
        ]
        assert metrics == [
            *compute_expected_totals(rows).values(),
            len(months),
            len(categories),
        ]
        revenue, orders, line, table = json.loads(document)["charts"]
        assert [revenue["value"], orders["value"]] == metrics[:2]
        assert (line["type"], line["xKey"], line["data"]) == ("line", "month", months)
        assert table["data"] == sorted(categories, key=lambda entry: -entry["revenue"])


def test_publish_writes_one_document_per_region_spelling_and_replaces_old_ones(
    spark, warehouse
):
    for names in (["closed"], ["north", "North", "north ", "", "../x", "y" * 3000]):
        transactions_df = make_transactions_df(
            spark, *[make_sale(region=name) for name in names]
        )
        regions.run_region_dashboards(warehouse, valid_sales(transactions_df))
    documents_df = documents.read_collection(warehouse, regions.REGION_COLLECTION)
    assert documents_df.select(lower("viz_id")).distinct().count() == len(names)
    assert len(documents_df.inputFiles()) == len(names)
    stored_df = warehouse.read(regions.REGION_DASHBOARDS).select("dashboard_json")
    assert_rows(documents_df.select("document"), collect_rows(stored_df))


def test_monthly_revenue_is_published_as_single_chart(spark, warehouse):
    rows = make_sale(date="2024-10-01", revenue=None), make_sale(
        date="2024-02-29", revenue=0.125
    )
    path = sales.publish_monthly_revenue(
        warehouse, sales.aggregate_revenue_by_month(make_transactions_df(spark, *rows))
    )
    chart = json.loads(files.read_text(spark, path))
    months = [
        {"month": "2024-02", "revenue": 0.125},
        {"month": "2024-10", "revenue": 0},
    ]
    assert chart.pop("data") == months
    assert chart.pop("series") == [vars(specs.REVENUE)]
    assert chart == {"type": "bar", "title": "Monthly Revenue", "xKey": "month"}


def test_pie_omits_remainder_slice_when_all_categories_fit(spark):
    rows = (
        make_sale(category="Other", revenue=30.0),
        make_sale(),
        make_sale(category="x", revenue=-1.0),
    )
    expected = [(1, "Other", False, 1, 30.0, 0.75), (2, "tea", False, 1, 10.0, 0.25)]
    assert_rows(sales.compute_pie_slices(make_transactions_df(spark, *rows)), expected)


def test_only_newer_valid_payload_replaces_stored_document(spark, warehouse):
    # The second payload is intentionally truncated.
    for publish_id, day, text in [
        (1, 5, '{"n": 1}'),
        (2, 6, '{"n"'),
        (3, 4, '{"n": 3}'),
    ]:
        row = publish_id, 7, "production", "team", at(f"2024-01-0{day}"), text
        payloads.run_chart_publishing(
            warehouse, make_df(spark, "chart_payloads", [row])
        )
    stored_df = warehouse.read(payloads.PUBLISHED_CHARTS).select(
        "url_path", "newer_unusable"
    )
    assert_rows(stored_df, [("/v/7/production/team", 1)])
    document_df = documents.read_current_document(warehouse, "/v/7/production/team")
    assert_rows(document_df, [('{"charts":[{"n": 1}]}',)])


def test_rejects_unknown_plot_type(spark):
    with pytest.raises(ValueError, match="scatter"):
        specs.build_plot("scatter", array(), "x", [specs.REVENUE])


def test_trend_dashboard_shows_daily_line_and_category_pie(spark, data_dir):
    def query_expected(name, *fields):
        table = (
            connect_duckdb(data_dir)
            .sql(load_sql_definition(name))
            .to_arrow_table()
            .sort_by("position")
        )
        return json.loads(json.dumps(table.select(fields).to_pylist(), default=str))

    charts = sorted(collect_rows(sales.publish_trend_dashboard(spark, data_dir)))
    line, pie = (json.loads(chart[-1]) for chart in charts)
    assert (line["type"], line["xKey"]) == ("line", "sale_date")
    daily_rows = query_expected(
        "daily_revenue_line", "sale_date", "revenue", "orders", "row_count"
    )
    counts = [day.pop("row_count") for day in daily_rows]
    expected_points = [
        day for i, day in enumerate(daily_rows) if any(counts[max(i - 1, 0) : i + 2])
    ]
    assert line["data"] == expected_points
    assert (pie["type"], pie["xKey"]) == ("pie", "slice_label")
    assert pie["data"] == query_expected(
        "category_pie_slices", "slice_label", "revenue"
    )


def test_outlier_date_adds_three_points_to_daily_line(spark, warehouse):
    path = sales.publish_trends(
        warehouse,
        make_transactions_df(spark, make_sale(), make_sale(date="9999-12-31")),
    )
    line, _ = json.loads(files.read_text(spark, path))["charts"]
    revenue_by_date = {point["sale_date"]: point["revenue"] for point in line["data"]}
    assert revenue_by_date == {
        "2024-03-05": 10,
        "2024-03-06": 0,
        "9999-12-30": 0,
        "9999-12-31": 10,
    }
