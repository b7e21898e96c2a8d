"""Test approximate reports and models against brute-force results or by holdout accuracy."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows,
    connect_duckdb,
    make_transactions_df,
    make_df,
    collect_rows,
    make_sale,
    query_valid_sales,
)
from tillroll.analytics.distinct import approx_distinct_transactions
from tillroll.analytics.order_values import (
    approx_order_value_quantiles,
    regional_price_index,
)
from tillroll.definitions import with_common_ctes
from tillroll.models import forecast, imputation
from tillroll.models.prices import PriceModel
from tillroll.models.segments import region_segments, segment_regions
from tillroll.operators.validation import filter_valid_dates, valid_sales
from tillroll.sources.tables import read_transactions

CUTOFF = date(2024, 12, 4)


def build_region_category_matrix(rows, measure):
    """Return the region names and a region-by-category matrix of the summed measure."""
    regions, categories = (
        sorted({row[key] for row in rows}) for key in ("region", "category")
    )
    sums = np.zeros((len(regions), len(categories)))
    for row in rows:
        sums[regions.index(row["region"]), categories.index(row["category"])] += float(
            row[measure]
        )
    return regions, sums


def test_approx_distinct_transactions_are_within_five_percent(spark, data_dir):
    ids_by_group = defaultdict(list)
    transactions_df = read_transactions(spark, data_dir).dropna(subset="id")
    for transaction_id, _, region, *_, received_at in collect_rows(transactions_df):
        month = f"{received_at:%Y-%m}"
        groups = [
            ("region_month", region, month),
            ("region", region, None),
            ("month", None, month),
        ]
        for group in [*groups, ("all", None, None)]:
            ids_by_group[group].append(transaction_id)
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(approx_distinct_transactions(spark, data_dir))
    }
    assert actual == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for group, ids in ids_by_group.items()
    }


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    values = defaultdict(list)
    for row in sorted(query_valid_sales(data_dir), key=lambda row: row["order_value"]):
        for group in (row["region"], None):
            values[group].append(float(row["order_value"]))
    actual = collect_rows(approx_order_value_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        group: len(v) for group, v in values.items()
    }
    for region, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            sorted_values = values[region]
            positions = range(
                bisect_left(sorted_values, estimate),
                bisect_right(sorted_values, estimate),
            )
            assert (
                min(abs(position + 1 - quantile * count) for position in positions)
                <= 0.005 * count + 1
            )


def test_price_index_matches_numpy_reference(spark, data_dir):
    rows = [row for row in query_valid_sales(data_dir) if row["amount"] > 0]
    (regions, orders), (_, revenue) = build_region_category_matrix(
        rows, "orders"
    ), build_region_category_matrix(rows, "amount")
    price_index = np.ones(len(regions))
    for _ in range(20 if rows else 0):
        volume = orders @ ((revenue.T / price_index).sum(1) / orders.sum(0))
        price_index = revenue.sum(1) / (volume * revenue.sum() / volume.sum())
    columns = orders.sum(1).astype(int), revenue.sum(1), price_index
    expected = zip(regions, *[column.tolist() for column in columns])
    assert_rows(regional_price_index(spark, data_dir), expected)


def test_regions_are_assigned_to_nearest_centroid(spark, data_dir):
    actual = sorted(collect_rows(region_segments(spark, data_dir)))
    regions, orders = build_region_category_matrix(
        query_valid_sales(data_dir), "orders"
    )
    assert [row[:2] for row in actual] == list(zip(regions, orders.sum(1)))
    category_mixes = orders / orders.sum(1, keepdims=True)
    segments = np.array([row[2] for row in actual])
    segment_ids = list(dict.fromkeys(segments))
    assert segment_ids == list(
        range(1, min(5, len(set(map(tuple, category_mixes)))) + 1)
    )
    centroids = [
        np.average(category_mixes[segments == n], 0, orders.sum(1)[segments == n])
        for n in segment_ids
    ]
    for mix, (*_, segment, distance) in zip(category_mixes, actual):
        distances = np.linalg.norm(centroids - mix, axis=1)
        assert distance == pytest.approx(distances[segment - 1], abs=1e-12)
        assert distance <= distances.min() + 1e-6


def test_regions_with_same_category_mix_share_a_segment(spark):
    order_counts = {"a": (1, 2), "b": (7, 1), "c": (100, 200)}
    rows = [
        make_sale(region=r, category=c, orders=n)
        for r in order_counts
        for c, n in zip("xy", order_counts[r])
    ]
    expected = [("a", 3, 1, 0.0), ("b", 8, 2, 0.0), ("c", 300, 1, 0.0)]
    assert_rows(segment_regions(make_transactions_df(spark, *rows)), expected)


def test_forecast_includes_actual_and_naive_revenue(spark, data_dir):
    revenue = Counter()
    for row in query_valid_sales(data_dir):
        revenue[row["region"], row["sale_date"]] += row["amount"]
    date_pairs = [
        (CUTOFF + timedelta(n), CUTOFF + timedelta(n % 7 - 7)) for n in range(28)
    ]
    expected = [
        (region, day, float(revenue[region, day]), float(revenue[region, baseline_day]))
        for region in {region for region, day in revenue if day < CUTOFF}
        for day, baseline_day in date_pairs
    ]
    actual_df = forecast.forecast_region_revenue(spark, data_dir)
    assert_rows(actual_df.drop("forecast_revenue"), expected)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(actual_df))


def test_forecast_outperforms_naive_baseline(spark, warehouse, larger_dir):
    sales_df = valid_sales(read_transactions(spark, larger_dir))
    report = forecast.run_backtest(warehouse, sales_df, CUTOFF)
    rows = collect_rows(warehouse.read(forecast.REVENUE_FORECAST))
    naive_error, model_error = (
        sum(abs(row[column] - row[2]) for row in rows) for column in (3, 4)
    )
    assert report["absolute_error"] == pytest.approx(
        {"forecast": model_error, "naive": naive_error}
    )
    assert model_error <= 0.9 * naive_error


def test_forecast_is_deterministic_and_does_not_leak_future_data(spark, generated_dir):
    sales_df = valid_sales(read_transactions(spark, generated_dir))
    history_df = sales_df.filter(col("sale_date") < lit(CUTOFF)).repartition(5)
    full_forecast_df = forecast.forecast(
        forecast.aggregate_daily_sales(sales_df), CUTOFF
    )
    history_forecast_df = forecast.forecast(
        forecast.aggregate_daily_sales(history_df), CUTOFF
    )
    assert sorted(collect_rows(full_forecast_df)) == sorted(
        collect_rows(history_forecast_df)
    )


def test_forecast_is_flat_for_steady_regions_and_zero_for_closed_regions(spark):
    open_days = {
        "steady": range(1, 600),
        "young": range(1, 29),
        "closed": range(15, 600),
    }
    rows = [
        (r, CUTOFF - timedelta(n), 1000, 5000.0)
        for r in open_days
        for n in open_days[r]
    ]
    daily_df = make_df(
        spark,
        "region string, sale_date date, transactions bigint, revenue double",
        rows,
    )
    for region, _, predicted in collect_rows(forecast.forecast(daily_df, CUTOFF)):
        assert predicted == pytest.approx(
            0 if region == "closed" else 5000, rel=0.02
        ), region


def test_forecast_is_robust_to_single_day_duplicate_spike(spark):
    counts = {n: 10**6 if n == 10 else 1000 for n in range(1, 600)}
    rows = [
        ("north", CUTOFF - timedelta(n), count, 5.0 * count)
        for n, count in counts.items()
    ]
    daily_df = make_df(
        spark,
        "region string, sale_date date, transactions bigint, revenue double",
        rows,
    )
    for *_, predicted in collect_rows(forecast.forecast(daily_df, CUTOFF)):
        assert predicted == pytest.approx(5000, rel=0.1)


def query_rows_to_predict(data_dir, revenue_expr, missing_condition, filter_condition):
    query = f"""
        SELECT id, date, region, category, orders, {revenue_expr}, if({missing_condition}, 'missing', 'test')
        FROM priced
        WHERE region IS NOT NULL AND orders > 0 AND sale_date IS NOT NULL AND {filter_condition}
            AND ({missing_condition} OR sale_date >= DATE '2024-10-01')
    """
    return connect_duckdb(data_dir).sql(with_common_ctes(query)).fetchall()


def test_missing_and_holdout_rows_get_positive_revenue_estimates(spark, data_dir):
    actual_df = imputation.estimate_missing_revenue(spark, data_dir)
    condition = "category IS NOT NULL AND (amount > 0 OR amount IS NULL)"
    expected = query_rows_to_predict(
        data_dir, "amount::DOUBLE", "amount IS NULL", condition
    )
    assert_rows(actual_df.drop("estimated_revenue"), expected)
    assert all(0 < row[-1] < math.inf for row in collect_rows(actual_df))


def test_missing_and_holdout_rows_get_category_suggestions(spark, data_dir):
    actual_df = imputation.suggest_missing_category(spark, data_dir)
    condition = "revenue > 0 AND isfinite(revenue)"
    expected = query_rows_to_predict(data_dir, "revenue", "category IS NULL", condition)
    assert_rows(actual_df.drop("suggested_category"), expected)
    known_categories = {
        row["category"]
        for row in query_valid_sales(data_dir)
        if row["date"] < "2024-10-01"
    }
    assert {row[-1] for row in collect_rows(actual_df)} <= known_categories


def test_revenue_estimates_halve_baseline_error(spark, warehouse, generated_dir):
    transactions_df = read_transactions(spark, generated_dir)
    report = imputation.run_revenue_estimates(
        warehouse, transactions_df, imputation.LAST_QUARTER
    )
    test_rows = collect_rows(
        warehouse.read(imputation.REVENUE_ESTIMATES).filter("role = 'test'")
    )
    train_rows = [
        r
        for r in query_valid_sales(generated_dir)
        if r["date"] < "2024-10-01" and r["amount"] > 0
    ]
    avg_order_value = sum(row["revenue"] for row in train_rows) / sum(
        row["orders"] for row in train_rows
    )
    model_error = median(abs(row[7] / row[5] - 1) for row in test_rows)
    baseline_error = median(
        abs(row[4] * avg_order_value / row[5] - 1) for row in test_rows
    )
    errors = {"model": model_error, "baseline": baseline_error}
    assert report["median_relative_error"] == pytest.approx(errors, 0.02)
    assert model_error <= baseline_error / 2


def test_category_suggestions_double_baseline_accuracy(spark, warehouse, generated_dir):
    transactions_df = read_transactions(spark, generated_dir)
    report = imputation.run_category_suggestions(
        warehouse, transactions_df, imputation.LAST_QUARTER
    )
    test_rows = collect_rows(
        warehouse.read(imputation.CATEGORY_SUGGESTIONS).filter("role = 'test'")
    )
    train_rows = [
        r
        for r in query_valid_sales(generated_dir)
        if r["date"] < "2024-10-01" and r["amount"] > 0
    ]
    ((majority_class, _),) = Counter(
        sorted(row["category"] for row in train_rows)
    ).most_common(1)
    model_accuracy = sum(row[7] == row[3] for row in test_rows) / len(test_rows)
    baseline_accuracy = sum(majority_class == row[3] for row in test_rows) / len(
        test_rows
    )
    assert report["accuracy"] == pytest.approx(
        {"model": model_accuracy, "baseline": baseline_accuracy}
    )
    assert model_accuracy >= 2 * baseline_accuracy


def test_price_model_is_deterministic_and_handles_unseen_labels(spark, generated_dir):
    sales_df = valid_sales(read_transactions(spark, generated_dir)).filter(
        "revenue > 0"
    )
    unseen_rows = [
        make_sale(region="new", category="new", date="9999-12-31"),
        make_sale(revenue=1e300),
    ]
    scoring_df = sales_df.unionByName(
        filter_valid_dates(make_transactions_df(spark, *unseen_rows))
    )
    predictions = []
    for train_df in (sales_df, sales_df.repartition(7)):
        model = PriceModel.fit(train_df, CUTOFF)
        predicted = collect_rows(
            model.suggest_category(model.estimate_revenue(scoring_df))
        )
        assert all(0 < row[-2] < math.inf and row[-1] is not None for row in predicted)
        predictions.append(sorted(json.dumps(row, default=str) for row in predicted))
    assert predictions[0] == predictions[1]
