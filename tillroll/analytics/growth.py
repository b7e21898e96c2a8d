"""Monthly and yearly revenue growth, price-volume decomposition and linear trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, year, zeroifnull

from tillroll.functions import days, money
from tillroll.operators.summary import sum_totals_by
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_transactions

_EPSILON = 1e-6


def compute_monthly_growth(sales_df: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each region's monthly revenue."""
    revenue = col("revenue")
    region_window = Window.partitionBy("region").orderBy(
        days.month_number(col("month"))
    )

    def lag_revenue(months: int) -> Column:
        return F.max(revenue).over(region_window.rangeBetween(-months, -months))

    def compute_growth_rate(prior_revenue: Column) -> Column:
        return when(
            prior_revenue > 0, (revenue - prior_revenue).cast("double") / prior_revenue
        )

    return (
        sum_totals_by(
            sales_df, "region", days.month_start(col("sale_date")).alias("month")
        )
        .select(
            "region",
            days.month_label(col("month")).alias("month"),
            revenue,
            lag_revenue(1).alias("prior_month_revenue"),
            lag_revenue(12).alias("prior_year_revenue"),
        )
        .withColumn("month_growth", compute_growth_rate(col("prior_month_revenue")))
        .withColumn("year_growth", compute_growth_rate(col("prior_year_revenue")))
    )


def compute_yearly_revenue_bridge(sales_df: DataFrame) -> DataFrame:
    """Decompose each region's year-over-year revenue change into four additive components.

    Categories sold in both years contribute a volume effect (the change in orders at the prior
    year's order value) and a price effect (the remainder). Categories sold in only one of the
    years count as gained or lost revenue.
    """
    yearly_df = sum_totals_by(
        sales_df, "region", "category", year("sale_date").alias("sale_year")
    )
    is_prior = col("years_back") == 1
    orders = col("orders")
    revenue = col("revenue")
    # Explode each year's totals into that year and the next to avoid a self-join.
    category_totals_df = (
        yearly_df.withColumn("years_back", explode(lit([0, 1])))
        .withColumn("sale_year", col("sale_year") + col("years_back"))
        .groupBy("region", "category", "sale_year")
        .agg(
            F.max(when(is_prior, orders)).alias("prior_orders"),
            F.max(when(is_prior, revenue)).alias("prior_revenue"),
            F.max(when(~is_prior, orders)).alias("orders"),
            F.max(when(~is_prior, revenue)).alias("revenue"),
        )
    )
    prior_orders = col("prior_orders")
    prior_revenue = col("prior_revenue")
    divisor = prior_orders.cast("double")
    effects = {
        "volume_effect": (orders - prior_orders) * prior_revenue / divisor,
        "price_effect": (revenue * prior_orders - orders * prior_revenue) / divisor,
        "gained_revenue": when(prior_orders.isNull(), revenue),
        "lost_revenue": when(orders.isNull(), prior_revenue),
    }
    return (
        category_totals_df.groupBy("region", "sale_year")
        .agg(
            F.sum(prior_revenue).alias("prior_revenue"),
            F.sum(revenue).alias("revenue"),
            *[
                zeroifnull(F.sum(effect)).alias(name)
                for name, effect in effects.items()
            ],
        )
        .filter(prior_revenue.isNotNull() & revenue.isNotNull())
    )


def fit_linear_trends(sales_df: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares line to monthly revenue for each region and category.

    Missing months between a group's first and last month count as 0. They contribute nothing to
    the sums used by the fit, so no rows are generated for them.
    """
    month = days.month_start(col("sale_date")).alias("month")
    stats_df = (
        sum_totals_by(sales_df, "region", "category", month)
        .groupBy("region", "category")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.sum("revenue").alias("sum_y"),
            F.sum(days.month_number(col("month")) * col("revenue")).alias("moment"),
        )
    )
    origin = days.month_number(col("first"))
    sum_y = col("sum_y")
    month_count = (days.month_number(col("last")) - origin + 1).cast("bigint")
    n = col("month_count")
    sum_xy = col("moment") - origin * sum_y

    def divide_and_snap_to_zero(numerator: Column, denominator: Column) -> Column:
        quotient = numerator.cast("double") / denominator
        return when(F.abs(quotient) < _EPSILON, 0.0).otherwise(quotient)

    return (
        stats_df.withColumn("month_count", month_count)
        .filter(n >= min_months)
        .select(
            "region",
            "category",
            days.month_label(col("first")).alias("first_month"),
            "month_count",
            divide_and_snap_to_zero(
                12 * sum_xy - 6 * (n - 1) * sum_y, n * (n * n - 1)
            ).alias("slope"),
            divide_and_snap_to_zero(
                2 * (2 * n - 1) * sum_y - 6 * sum_xy, n * (n + 1)
            ).alias("intercept"),
        )
    )


def monthly_region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year growth in each region's valid revenue."""
    return money.cast_decimals_to_double(
        compute_monthly_growth(valid_sales(read_transactions(spark, data_dir)))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the components of each region's year-over-year change in valid revenue."""
    return money.cast_decimals_to_double(
        compute_yearly_revenue_bridge(valid_sales(read_transactions(spark, data_dir)))
    )


def revenue_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear revenue trend per region and category to identify growth or decline."""
    return fit_linear_trends(valid_sales(read_transactions(spark, data_dir)))
