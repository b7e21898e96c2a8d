"""Impute missing revenue and category values in transactions.

Both jobs train on rows before a cutoff, predict for rows with a missing value (role 'missing'),
and are evaluated on complete rows on or after the cutoff (role 'test').
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, nvl, percentile_approx, when

from tillroll.functions import money
from tillroll.models.prices import PriceModel
from tillroll.operators.validation import filter_valid_dates
from tillroll.sources.tables import TRANSACTION_COLUMNS, read_transactions
from tillroll.storage import reports
from tillroll.storage.warehouse import Warehouse

REVENUE_ESTIMATES = "analytics.revenue_estimates"
CATEGORY_SUGGESTIONS = "analytics.category_suggestions"

LAST_QUARTER = date(2024, 10, 1)

_OUTPUT_COLUMNS = (*TRANSACTION_COLUMNS, "role")


def _split_train_predict(
    df: DataFrame, is_missing: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set and a prediction set, adding ``role`` to the latter."""
    # ISO dates sort lexicographically, and a filter on the string column is pushed down to the scan.
    before_cutoff = col("date") < cutoff.isoformat()
    role = when(is_missing, "missing").otherwise("test")
    return df.filter(~is_missing & before_cutoff), df.filter(
        is_missing | ~before_cutoff
    ).withColumn("role", role)


def run_revenue_estimates(
    warehouse: Warehouse, transactions: DataFrame, cutoff: date
) -> reports.Report:
    """Write revenue estimates and report their median relative error on the test set.

    The report includes a baseline that uses the mean order value for every order.
    """
    has_labels = col("region").isNotNull() & col("category").isNotNull()
    units = money.units(col("revenue"))
    valid_df = filter_valid_dates(transactions.filter(has_labels & (col("orders") > 0)))
    train_df, predict_df = _split_train_predict(
        valid_df.filter(nvl(units, lit(1)) > 0), units.isNull(), cutoff
    )
    model = PriceModel.fit(train_df, cutoff)
    estimates = model.estimate_revenue(predict_df).select(
        *_OUTPUT_COLUMNS, "estimated_revenue"
    )
    actual_revenue = money.exact(col("revenue")).cast("double")
    warehouse.replace(
        REVENUE_ESTIMATES, estimates.withColumn("revenue", actual_revenue)
    )

    baseline = col("orders") * lit(model.mean_order_value)
    predictions = {"model": col("estimated_revenue"), "baseline": baseline}
    error_aggs = [
        percentile_approx(F.abs(prediction / col("revenue") - 1), 0.5, 1000).alias(name)
        for name, prediction in predictions.items()
    ]
    test_df = warehouse.read(REVENUE_ESTIMATES).filter(col("role") == "test")
    median_error = test_df.agg(*error_aggs).first().asDict()
    return reports.emit(
        warehouse, "estimate_revenue", median_relative_error=median_error
    )


def run_category_suggestions(
    warehouse: Warehouse, transactions: DataFrame, cutoff: date
) -> reports.Report:
    """Write category suggestions and report their accuracy on the test set.

    The report includes a baseline that always predicts the most frequent category.
    """
    revenue = col("revenue")
    has_valid_amounts = (col("orders") > 0) & (revenue > 0) & (revenue < float("inf"))
    valid_df = filter_valid_dates(
        transactions.filter(col("region").isNotNull() & has_valid_amounts)
    )
    train_df, predict_df = _split_train_predict(
        valid_df, col("category").isNull(), cutoff
    )
    model = PriceModel.fit(train_df, cutoff)
    suggestions = model.suggest_category(predict_df).select(
        *_OUTPUT_COLUMNS, "suggested_category"
    )
    warehouse.replace(CATEGORY_SUGGESTIONS, suggestions)

    baseline = lit(model.commonest_category)
    predictions = {"model": col("suggested_category"), "baseline": baseline}
    accuracy_aggs = [
        avg((prediction == col("category")).cast("int")).alias(name)
        for name, prediction in predictions.items()
    ]
    test_df = warehouse.read(CATEGORY_SUGGESTIONS).filter(col("role") == "test")
    return reports.emit(
        warehouse,
        "suggest_category",
        accuracy=test_df.agg(*accuracy_aggs).first().asDict(),
    )


def estimate_missing_revenue(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_QUARTER,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Estimate revenue for transactions where it is missing or invalid, and for the test set."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_revenue_estimates(warehouse, read_transactions(spark, data_dir), cutoff)
    return warehouse.read(REVENUE_ESTIMATES)


def suggest_missing_category(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_QUARTER,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Suggest a category for transactions without one, and for the test set."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_category_suggestions(warehouse, read_transactions(spark, data_dir), cutoff)
    return warehouse.read(CATEGORY_SUGGESTIONS)
