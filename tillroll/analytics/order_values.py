"""Order value distributions by category and region, and regional price levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from tillroll.functions import money
from tillroll.operators.percentiles import (
    build_histogram,
    find_percentile_bins,
    compute_exact_percentiles,
)
from tillroll.operators.summary import average_order_value, sum_totals_by
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_transactions
from tillroll.storage import scratch

_ITERATIONS_PER_PLAN = 5


def _order_value() -> Column:
    return money.order_value_cents(col("revenue"), col("orders")).alias("value")


def compute_category_percentiles(
    sales_df: DataFrame, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute each category's average order value and exact percentiles, weighted by orders."""
    percentiles = {f"p{percent}": percent for percent in percents}
    values_df = sales_df.select(
        "category", _order_value(), col("orders").alias("weight"), "revenue"
    )
    histogram_df = scratch.materialize(
        build_histogram(values_df, "category", revenue=money.total(col("revenue")))
    )
    totals_df = histogram_df.groupBy("category").agg(
        F.sum("weight").alias("total_orders"), F.sum("revenue").alias("total_revenue")
    )
    percentile_cents_df = compute_exact_percentiles(
        values_df,
        find_percentile_bins(histogram_df, "category", percentiles),
        "category",
        percentiles,
    )
    return totals_df.join(percentile_cents_df, "category").select(
        "category",
        "total_orders",
        average_order_value(),
        *[(col(name) / 100).alias(name) for name in percentiles],
    )


def compute_region_quantiles(
    sales_df: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quantiles of per-row order value by region and overall (null region).

    Each quantile is an observed order value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        sales_df.select("region", _order_value())
        .rollup("region")
        .agg(count("*").alias("row_count"), quantiles.alias("cents"))
        .select(
            "region",
            "row_count",
            *[
                (col("cents")[i] / 100).alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ],
        )
    )


def compute_price_levels(sales_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute regional price levels adjusted for category mix, using the Geary-Khamis method.

    A category's price is its revenue per order, deflated by each region's price level. A region's
    level is its revenue divided by its volume (its orders valued at those category prices). The
    two are updated alternately on a DataFrame with one row per region and category.
    """
    category_window = Window.partitionBy("category")
    region_window = Window.partitionBy("region")
    revenue = col("takings")
    orders = col("orders")
    level = col("level")
    price = F.sum(revenue / level).over(category_window) / F.sum(orders).over(
        category_window
    )
    new_level = F.sum(revenue).over(region_window) / F.sum(orders * col("price")).over(
        region_window
    )

    positive_sales_df = sales_df.filter(money.units(col("revenue")) > 0)
    initial_columns = {"takings": col("revenue").cast("double"), "level": lit(1.0)}
    region_category_df = sum_totals_by(
        positive_sales_df, "region", "category"
    ).withColumns(initial_columns)
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            region_category_df = scratch.materialize(region_category_df)
        region_category_df = region_category_df.withColumn("price", price).withColumn(
            "level", new_level
        )

    # Normalize so that volumes sum to total revenue. Each iteration preserves a common scale
    # factor, so normalizing once at the end is equivalent to normalizing every iteration.
    regions_df, metrics = scratch.materialize_with_metrics(
        region_category_df.groupBy("region").agg(
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").alias("total_revenue"),
            F.max(level).alias("level"),
        ),
        scale=F.sum(col("total_revenue") / level) / F.sum("total_revenue"),
    )
    return regions_df.withColumn("price_index", level * lit(metrics["scale"])).drop(
        "level"
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average and exact percentiles of order value for each category."""
    return money.cast_decimals_to_double(
        compute_category_percentiles(valid_sales(read_transactions(spark, data_dir)))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper quantiles of order value, per region and overall."""
    return compute_region_quantiles(valid_sales(read_transactions(spark, data_dir)))


def regional_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's price index, where 1 is the price level of all regions combined."""
    return money.cast_decimals_to_double(
        compute_price_levels(valid_sales(read_transactions(spark, data_dir)))
    )
