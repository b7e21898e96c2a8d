"""A four-week forecast of each region's daily revenue.

The model predicts transaction counts as the product of the region's recent daily rate, its weekday
profile, and a seasonal factor from the same weeks a year ago. Counts are far more stable than
revenue, which a single bad amount can double. They are converted to revenue using the mean revenue
per transaction. Weekday and seasonal factors of small regions are shrunk toward the estimates
pooled across all regions.
"""

import math
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile,
    size,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions import money
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_transactions
from tillroll.storage import reports, scratch
from tillroll.storage.warehouse import Warehouse

REVENUE_FORECAST = "analytics.revenue_forecast"
HORIZON_DAYS = 28
BURST_FACTOR = 3.0

_WEEKS_PER_YEAR = 52
# Exponential decay with a three-week half-life. Integer weights keep sums exact and deterministic.
_WEEK_WEIGHTS = [round(1000 * 0.5 ** (week / 3)) for week in range(20)]
# Prior strengths: the transaction count at which regional and pooled estimates have equal weight.
_WEEKDAY_PRIOR = 700
_SEASON_PRIOR = 2000
# A region with no sales in a week is treated as closed if its expected transactions exceed this.
_CLOSED_IF_MISSING = 20


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Return the transaction count and total revenue per region and day."""
    revenue = money.total(col("revenue")).alias("revenue")
    return sales.groupBy("region", "sale_date").agg(
        F.count("*").alias("transactions"), revenue
    )


def forecast(
    daily_sales: DataFrame, cutoff: date, burst_factor: float = BURST_FACTOR
) -> DataFrame:
    """Compute ``forecast_revenue`` per region and day, starting at the cutoff.

    The model is fitted on the :func:`aggregate_daily_sales` rows before the cutoff. Daily counts
    are capped at ``burst_factor`` times the region's 90th percentile; infinity disables the cap.
    """
    history = _scale_down_bursts(
        daily_sales.filter(col("sale_date") < lit(cutoff)), burst_factor
    )
    region_stats, pooled_stats = scratch.materialize_with_metrics(
        _aggregate_region_history(history, cutoff),
        weeks=zeroifnull(F.max("weeks")),
        weekdays=array(
            *[zeroifnull(F.sum(col("weekdays")[day])) + 1 for day in range(7)]
        ),
        year_ago=zeroifnull(F.sum("year_ago")),
        year_ago_horizon=zeroifnull(F.sum("year_ago_horizon")),
    )
    rate = _daily_rate(pooled_stats)
    weekday = F.weekday("sale_date")
    pooled_share = lit(
        [count / sum(pooled_stats["weekdays"]) for count in pooled_stats["weekdays"]]
    )[weekday]
    weekday_share = (col("weekdays")[weekday] + _WEEKDAY_PRIOR * pooled_share) / (
        col("transactions") + _WEEKDAY_PRIOR
    )
    expected_count = rate * 7 * weekday_share * _seasonal_factor(pooled_stats)
    # The median minimizes absolute error, and is 0 until the expected count reaches ln 2.
    median_count = greatest(expected_count - math.log(2), lit(0.0))
    mean_revenue = try_divide(col("revenue").cast("double"), "transactions")
    revenue_per_transaction = greatest(mean_revenue, lit(0.0))
    is_closed = (col("last_week") == 0) & (rate * 7 > _CLOSED_IF_MISSING)
    horizon = [cutoff + timedelta(days=day) for day in range(HORIZON_DAYS)]
    return region_stats.withColumn("sale_date", explode(lit(horizon))).select(
        "region",
        "sale_date",
        when(is_closed, 0.0)
        .otherwise(median_count * revenue_per_transaction)
        .alias("forecast_revenue"),
    )


def _scale_down_bursts(daily_sales: DataFrame, burst_factor: float) -> DataFrame:
    """Cap spikes in daily counts, e.g. from an upstream retry loop, and scale revenue to match."""
    count = col("transactions")
    p90_count = ceil(percentile(count, 0.9).over(Window.partitionBy("region")))
    capped_count = col("credible")
    scaled_revenue = (col("revenue").cast("double") * (capped_count / count)).cast(
        money.TOTAL_TYPE
    )
    return (
        daily_sales.withColumn("credible", ceil(least(count, p90_count * burst_factor)))
        .withColumn(
            "revenue",
            when(capped_count < count, scaled_revenue).otherwise(col("revenue")),
        )
        .select("region", "sale_date", capped_count.alias("transactions"), "revenue")
    )


def _aggregate_region_history(daily_sales: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate the sales history into one row of model inputs per region."""
    week, count = col("week"), col("transactions")
    in_last_year = week < _WEEKS_PER_YEAR

    def count_transactions(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, count)))

    def sum_weighted_counts(lag_weeks: int) -> Column:
        return zeroifnull(F.sum(count * get(lit(_WEEK_WEIGHTS), week - lag_weeks)))

    weekday_counts = [
        count_transactions(in_last_year & (F.weekday("sale_date") == day))
        for day in range(7)
    ]
    in_year_ago_horizon = in_last_year & (week >= _WEEKS_PER_YEAR - HORIZON_DAYS // 7)
    return (
        daily_sales.withColumn(
            "week", ((datediff(lit(cutoff), "sale_date") - 1) / 7).cast("int")
        )
        .groupBy("region")
        .agg(
            (F.max(week) + 1).alias("weeks"),
            count_transactions(week == 0).alias("last_week"),
            sum_weighted_counts(0).alias("recent"),
            sum_weighted_counts(_WEEKS_PER_YEAR).alias("year_ago"),
            count_transactions(in_year_ago_horizon).alias("year_ago_horizon"),
            array(*weekday_counts).alias("weekdays"),
            count_transactions(in_last_year).alias("transactions"),
            F.sum(when(in_last_year, col("revenue"))).alias("revenue"),
        )
    )


def _daily_rate(pooled_stats: dict) -> Column:
    """Return the weighted mean of recent daily transactions over the weeks a region was open.

    For low-volume regions, weeks before the first sale count as open weeks with zero sales.
    """
    weighted_days = lit([7 * weight for weight in accumulate(_WEEK_WEIGHTS)])

    def compute_weighted_mean(weeks: Column) -> Column:
        return col("recent") / get(weighted_days, least(weeks, size(weighted_days)) - 1)

    rate_since_first_sale = compute_weighted_mean(col("weeks"))
    is_high_volume = rate_since_first_sale * 7 > _CLOSED_IF_MISSING
    return when(is_high_volume, rate_since_first_sale).otherwise(
        compute_weighted_mean(lit(pooled_stats["weeks"]))
    )


def _seasonal_factor(pooled_stats: dict) -> Column:
    """Return the ratio of last year's horizon transactions to those the preceding rate implied."""
    weights = _WEEK_WEIGHTS[: max(pooled_stats["weeks"] - _WEEKS_PER_YEAR, 0)]
    if not weights:
        return lit(1.0)
    horizon_scale = HORIZON_DAYS / (7 * sum(weights))
    pooled_factor = (pooled_stats["year_ago_horizon"] + _SEASON_PRIOR) / (
        pooled_stats["year_ago"] * horizon_scale + _SEASON_PRIOR
    )
    region_factor = (col("year_ago_horizon") + _SEASON_PRIOR * pooled_factor) / (
        col("year_ago") * horizon_scale + _SEASON_PRIOR
    )
    # Newer regions use the pooled factor so that their launch is not mistaken for seasonality.
    return when(
        col("weeks") >= _WEEKS_PER_YEAR + len(weights), region_factor
    ).otherwise(pooled_factor)


def run_backtest(
    warehouse: Warehouse,
    sales: DataFrame,
    cutoff: date,
    burst_factor: float = BURST_FACTOR,
) -> reports.Report:
    """Write the forecast alongside the actuals and report its error against a naive baseline.

    The baseline repeats the last week before the cutoff.
    """
    daily_sales = scratch.materialize(aggregate_daily_sales(sales))
    days_ahead = datediff("sale_date", lit(cutoff))
    actuals = daily_sales.filter(days_ahead >= 0).select(
        "region", "sale_date", "revenue"
    )
    baseline = daily_sales.filter(days_ahead.between(-7, -1)).select(
        "region",
        F.weekday("sale_date").alias("weekday"),
        col("revenue").alias("naive_revenue"),
    )
    comparison = (
        forecast(daily_sales, cutoff, burst_factor)
        .withColumn("weekday", F.weekday("sale_date"))
        .join(actuals, ["region", "sale_date"], "left")
        .join(baseline, ["region", "weekday"], "left")
        .select(
            "region",
            "sale_date",
            zeroifnull("revenue").cast("double").alias("actual_revenue"),
            zeroifnull("naive_revenue").cast("double").alias("naive_revenue"),
            "forecast_revenue",
        )
    )
    warehouse.replace(REVENUE_FORECAST, comparison)
    error_exprs = [
        F.sum(F.abs(col(f"{name}_revenue") - col("actual_revenue"))).alias(name)
        for name in ("forecast", "naive")
    ]
    absolute_error = warehouse.read(REVENUE_FORECAST).agg(*error_exprs).first().asDict()
    return reports.emit(
        warehouse, "forecast", cutoff=cutoff, absolute_error=absolute_error
    )


def forecast_region_revenue(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 12, 4),
    burst_factor: float = BURST_FACTOR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast each region's daily revenue from the cutoff, with actuals and a naive baseline."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_backtest(
        warehouse, valid_sales(read_transactions(spark, data_dir)), cutoff, burst_factor
    )
    return warehouse.read(REVENUE_FORECAST)
