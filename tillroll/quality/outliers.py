"""Detect transactions with implausible revenue per order, such as cents sent as dollars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillroll.functions import money
from tillroll.operators.percentiles import (
    build_histogram,
    find_percentile_bins,
    compute_exact_percentiles,
)
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import TRANSACTION_COLUMNS, read_transactions
from tillroll.storage import scratch

_MEDIAN = {"median": 50}


def find_median_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Return sales whose order value is over ``factor`` times above or below the category median.

    The first scan narrows each median down to a range of values. The second keeps only the sales in
    that range, needed for the exact median, and the outlier candidates. No sales rows are shuffled.
    """
    value, lowest, highest, median = map(col, ("value", "lowest", "highest", "median"))
    cents = money.order_value_cents(col("revenue"), col("orders"))
    order_values = sales.select(
        *TRANSACTION_COLUMNS, cents.alias("value"), lit(1).alias("weight")
    )
    histogram = build_histogram(
        order_values, "category", lowest=F.min(value), highest=F.max(value)
    )
    median_bins = find_percentile_bins(histogram, "category", _MEDIAN)

    is_outlier_candidate = (value > lowest * factor) | (value * factor < highest)
    candidates = scratch.materialize(
        order_values.join(median_bins.filter(highest > 0), "category")
        .filter(value.between(lowest, highest) | is_outlier_candidate)
        .select(*order_values.columns)
    )
    medians = scratch.materialize(
        compute_exact_percentiles(candidates, median_bins, "category", _MEDIAN)
    )
    direction = when(value > median * factor, "high").when(
        value * factor < median, "low"
    )
    return (
        candidates.join(medians.filter(median > 0), "category")
        .filter(direction.isNotNull())
        .select(
            *TRANSACTION_COLUMNS,
            (value / 100).alias("order_value"),
            (median / 100).alias("category_median"),
            direction.alias("direction"),
        )
    )


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales with an order value above 10x or below 0.1x their category's median."""
    return find_median_outliers(valid_sales(read_transactions(spark, data_dir)))
