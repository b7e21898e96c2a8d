"""Completeness and arrival lag reports for each region's sales.

Both reports first aggregate the feed to one row per region and day, so window partition size is
bounded by the number of days rather than by the region's row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    when,
    zeroifnull,
)

from tillroll.functions import money
from tillroll.operators.validation import filter_valid_dates
from tillroll.sources.tables import read_transactions
from tillroll.storage import scratch


def find_date_gaps(transactions: DataFrame) -> DataFrame:
    """Find missing date ranges between each region's first sale and the last sale in any region."""
    valid_df = filter_valid_dates(transactions.filter(col("region").isNotNull()))
    region_dates, date_stats = scratch.materialize_with_metrics(
        valid_df.select("region", "sale_date").distinct(), last_day=F.max("sale_date")
    )
    next_day = lead("sale_date").over(Window.partitionBy("region").orderBy("sale_date"))
    gap_end = coalesce(date_sub("next_day", 1), lit(date_stats["last_day"]))
    return (
        region_dates.withColumn("next_day", next_day)
        .select(
            "region",
            date_add("sale_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, "sale_date").cast("bigint").alias("gap_days"),
            col("next_day").isNull().alias("ongoing"),
        )
        .filter(col("gap_days") > 0)
    )


def compute_arrival_lags(transactions: DataFrame) -> DataFrame:
    """Compute early and late row counts, late revenue and p95/p99/max lag in days per region."""
    lag, row_count = col("lag"), col("rows")
    days_late = datediff(col("received_at").cast("date"), "sale_date").cast("bigint")
    region_window = Window.partitionBy("region")
    lag_histogram = (
        filter_valid_dates(transactions)
        .groupBy("region", days_late.alias("lag"))
        .agg(count("*").alias("rows"), money.total(col("revenue")).alias("revenue"))
        .withColumn("so_far", F.sum(row_count).over(region_window.orderBy(lag)))
        .withColumn("total", F.sum(row_count).over(region_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, lag))

    return lag_histogram.groupBy("region").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(lag < 0, row_count).otherwise(0)).alias("early_rows"),
        F.sum(when(lag > 0, row_count).otherwise(0)).alias("late_rows"),
        zeroifnull(F.sum(when(lag > 0, col("revenue")))).alias("late_revenue"),
        percentile(95).alias("p95_lag"),
        percentile(99).alias("p99_lag"),
        F.max(lag).alias("max_lag"),
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's date ranges with no sales data, as candidates for a backfill."""
    return find_date_gaps(read_transactions(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's arrival lag statistics and the revenue received after its sale date."""
    return money.cast_decimals_to_double(
        compute_arrival_lags(read_transactions(spark, data_dir))
    )
