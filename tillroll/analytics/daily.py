"""Daily revenue by region: rolling metrics and anomaly detection.

Sales are pre-aggregated by region and day, so window sizes are bounded by the number of days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    explode,
    lit,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tillroll.functions import money
from tillroll.operators.summary import sum_totals_by
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_transactions
from tillroll.storage import scratch


def compute_trailing_revenue(sales_df: DataFrame) -> DataFrame:
    """Compute 7-day, 28-day, month-to-date and year-to-date revenue per region and sale date."""
    region_window = Window.partitionBy("region").orderBy("day_no")
    window_7d = region_window.rangeBetween(-6, 0)
    window_28d = region_window.rangeBetween(-27, 0)
    mtd_window, ytd_window = (
        Window.partitionBy("region", trunc("sale_date", period)).orderBy("day_no")
        for period in ("month", "year")
    )
    avg_order_value = money.per_order(col("revenue_28d"), col("orders_28d"))
    return (
        sum_totals_by(sales_df, "region", "sale_date")
        .withColumn("day_no", unix_date("sale_date"))
        .withColumns(
            {
                "revenue_7d": F.sum("revenue").over(window_7d),
                "revenue_28d": F.sum("revenue").over(window_28d),
                "orders_28d": F.sum("orders").over(window_28d),
                "month_to_date": F.sum("revenue").over(mtd_window),
                "year_to_date": F.sum("revenue").over(ytd_window),
            }
        )
        .withColumn("avg_order_value_28d", avg_order_value)
        .drop("day_no", "orders", "orders_28d")
    )


def detect_revenue_anomalies(
    sales_df: DataFrame, num_weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Return days when a region's revenue deviates from its baseline by a ratio above ``factor``.

    The baseline is the mean for the same weekday over the previous ``num_weeks`` weeks, and each
    of those days must have sales. A day with no sales counts as a drop, unless it falls after
    the latest sale date in the feed.
    """
    daily_df, metrics = scratch.materialize_with_metrics(
        sum_totals_by(sales_df, "region", "sale_date").drop("orders"),
        last_day=F.max("sale_date"),
    )
    is_prior = col("weeks_back") > 0
    revenue = col("revenue")
    prior_total = col("earlier")
    comparison_df = (
        daily_df.withColumn("weeks_back", explode(lit(list(range(num_weeks + 1)))))
        .withColumn("sale_date", date_add("sale_date", col("weeks_back") * 7))
        .filter(col("sale_date") <= lit(metrics["last_day"]))
        .groupBy("region", "sale_date")
        .agg(
            zeroifnull(F.sum(when(~is_prior, revenue))).alias("revenue"),
            F.sum(when(is_prior, revenue)).alias("earlier"),
            count_if(is_prior).alias("weeks_seen"),
        )
    )
    is_spike = revenue * num_weeks > prior_total * factor
    is_drop = revenue * num_weeks * factor < prior_total
    return comparison_df.filter(
        (col("weeks_seen") == num_weeks) & (prior_total > 0) & (is_spike | is_drop)
    ).select(
        "region",
        "sale_date",
        "revenue",
        (prior_total.cast("double") / num_weeks).alias("baseline"),
        when(is_spike, "spike").otherwise("drop").alias("alert"),
    )


def rolling_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing, month-to-date and year-to-date valid revenue per region and sale date."""
    return money.cast_decimals_to_double(
        compute_trailing_revenue(valid_sales(read_transactions(spark, data_dir)))
    )


def daily_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a region's valid revenue is over double or under half its baseline."""
    return money.cast_decimals_to_double(
        detect_revenue_anomalies(valid_sales(read_transactions(spark, data_dir)))
    )
