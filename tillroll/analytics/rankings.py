"""Sales rankings by region and category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when, zeroifnull

from tillroll.functions import days, money
from tillroll.operators.ordering import with_running_totals
from tillroll.operators.summary import sum_totals_by
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_transactions
from tillroll.storage import scratch


def rank_top_categories(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N categories by revenue per region and month, with the prior month's rank."""
    month = days.month_start(col("sale_date")).alias("month")
    rank_window = Window.partitionBy("region", "month").orderBy(
        desc("revenue"), "category"
    )
    previous_month_window = (
        Window.partitionBy("region", "category")
        .orderBy(days.month_number(col("month")))
        .rangeBetween(-1, -1)
    )
    return (
        sum_totals_by(sales, "region", month, "category")
        .withColumn("position", row_number().over(rank_window).cast("bigint"))
        .withColumn("previous_position", F.max("position").over(previous_month_window))
        .filter(col("position") <= top_n)
        .withColumn("month", days.month_label(col("month")))
        .select(
            "region",
            "month",
            "position",
            "category",
            "orders",
            "revenue",
            "previous_position",
        )
    )


def compute_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank region-category pairs with positive revenue and assign each an ABC class.

    Class A covers the first 80% of cumulative revenue, and class B the next 15%.
    """
    revenue = col("revenue")
    pair_totals, metrics = scratch.materialize_with_metrics(
        sum_totals_by(sales, "region", "category").drop("orders").filter(revenue > 0),
        total=F.sum(revenue),
    )
    total = lit(metrics["total"]).cast(money.TOTAL_TYPE)
    ranked = with_running_totals(
        pair_totals,
        [revenue.desc(), "region", "category"],
        {"position": lit(1), "so_far": revenue},
    )
    prior_total_x100 = (col("so_far") - revenue) * 100
    revenue_class = when(prior_total_x100 < total * 80, "A").when(
        prior_total_x100 < total * 95, "B"
    )
    return ranked.select(
        "position",
        "region",
        "category",
        "revenue",
        (col("so_far").cast("double") / total.cast("double")).alias("cumulative_share"),
        revenue_class.otherwise("C").alias("revenue_class"),
    )


def find_heavy_hitters(sales: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Return the region-category pairs with at least ``1 / support_divisor`` of all orders.

    Map-side partial aggregation shuffles no more data than a heavy-hitter sketch would, so the
    estimates are computed as exact sums.
    """
    pair_totals, metrics = scratch.materialize_with_metrics(
        sales.groupBy("region", "category").agg(
            F.sum("orders").alias("estimated_orders")
        ),
        all_orders=zeroifnull(F.sum("estimated_orders")),
    )
    total_orders = metrics["all_orders"]
    heavy_hitters = pair_totals.filter(
        col("estimated_orders") >= -(-total_orders // support_divisor)
    )
    return heavy_hitters.withColumn("all_orders", lit(total_orders).cast("bigint"))


def top_categories_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by valid revenue for each region and month."""
    return money.cast_decimals_to_double(
        rank_top_categories(valid_sales(read_transactions(spark, data_dir)))
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ABC analysis of region-category pairs, ranked by valid revenue."""
    return money.cast_decimals_to_double(
        compute_abc_classes(valid_sales(read_transactions(spark, data_dir)))
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region-category pairs that each account for at least 0.1% of valid orders."""
    return find_heavy_hitters(valid_sales(read_transactions(spark, data_dir)))
