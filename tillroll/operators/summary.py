"""Sales summary aggregations and derived metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from tillroll.functions import money
from tillroll.operators.ordering import with_position

SUMMARY_KEYS = ("region", "product_category")


def sum_totals_by(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``orders`` and ``revenue``, grouped by ``keys``."""
    revenue = money.total(col("revenue"))
    return sales.groupBy(*keys).agg(
        F.sum("orders").alias("orders"), revenue.alias("revenue")
    )


def average_order_value() -> Column:
    """Return a summary row's ``avg_order_value`` as a ratio of sums, not a mean of ratios."""
    return money.per_order(col("total_revenue"), col("total_orders")).alias(
        "avg_order_value"
    )


def summarize(
    transactions: DataFrame, *leading_keys: str, **extra_measures: Column
) -> DataFrame:
    """Aggregate row count, orders, revenue and average order value per region and category.

    All rows are included, and null labels form their own group. ``leading_keys`` are prepended to
    the grouping keys.
    """
    keys = [*leading_keys, *SUMMARY_KEYS]
    measures = {
        "row_count": count("*"),
        "total_orders": F.sum("orders"),
        "total_revenue": money.total(col("revenue")),
    }
    return (
        transactions.withColumnRenamed("category", "product_category")
        .groupBy(*keys)
        .agg(
            *[
                measure.alias(name)
                for name, measure in (measures | extra_measures).items()
            ]
        )
        .select(*keys, *measures, average_order_value(), *extra_measures)
    )


def compute_overall_metrics(summary: DataFrame) -> DataFrame:
    """Return one row with total revenue, total orders and region count, each defaulting to 0."""
    return summary.agg(
        zeroifnull(F.sum("total_revenue")).alias("total_revenue"),
        zeroifnull(F.sum("total_orders")).alias("total_orders"),
        count_distinct("region").alias("unique_regions"),
    )


def compute_region_totals(summary: DataFrame) -> DataFrame:
    """Return display totals per region (``revenue`` rounded to cents) and ``exact_revenue``."""
    exact_revenue = F.sum("total_revenue")
    return summary.groupBy("region").agg(
        zeroifnull(money.round_to_cents(exact_revenue)).alias("revenue"),
        zeroifnull(F.sum("total_orders")).alias("orders"),
        exact_revenue.alias("exact_revenue"),
    )


def region_rank_order() -> list[Column]:
    """Return the ascending sort key for :func:`compute_region_totals`.

    Regions sort by highest revenue first, then by name, with nulls last.
    """
    revenue = col("exact_revenue")
    region = col("region")
    return [revenue.isNull(), -revenue, region.isNull(), region]


def rank_regions(summary: DataFrame) -> DataFrame:
    """Return rounded revenue and orders per region, ranked by unrounded revenue descending."""
    return with_position(compute_region_totals(summary), region_rank_order()).drop(
        "exact_revenue"
    )
