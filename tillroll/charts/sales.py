"""Sales datasets for bar, line and pie charts, usable with any charting tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_from_unix_date,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from tillroll.charts import specs
from tillroll.functions import days, money
from tillroll.operators.ordering import with_position
from tillroll.operators.summary import rank_regions, sum_totals_by
from tillroll.operators.validation import filter_valid_dates
from tillroll.sources.tables import read_transactions
from tillroll.storage import documents, scratch
from tillroll.storage.warehouse import Warehouse

MONTHLY_REVENUE = "monthly-revenue"
SALES_TRENDS = "sales-trends"

_REVENUE_AND_ORDERS_SERIES = (specs.REVENUE, specs.ORDERS)


def unpivot_series(
    df: DataFrame, x_key: str, series: Sequence[specs.Series]
) -> DataFrame:
    """Unpivot the series columns into one row per point and series, preserving ``position``."""
    series_structs = [
        struct(
            lit(spec.key).alias("series_key"),
            lit(spec.label).alias("series_label"),
            lit(spec.color).alias("color"),
            col(spec.key).cast("double").alias("y"),
        )
        for spec in series
    ]
    return df.select("position", col(x_key).alias("x"), inline(array(*series_structs)))


def compute_pie_slices(transactions: DataFrame, top_n: int = 9) -> DataFrame:
    """Group categories with positive revenue into the top N slices plus an "Other" slice."""
    revenue = col("revenue")
    category_totals, metrics = scratch.materialize_with_metrics(
        sum_totals_by(transactions, "category").drop("orders").filter(revenue > 0),
        categories=count("*"),
        revenue=zeroifnull(F.sum(revenue)),
    )
    top_categories = (
        category_totals.filter(col("category").isNotNull())
        .orderBy(revenue.desc(), "category")
        .limit(top_n)
        .withColumn("category_count", lit(1))
    )
    other_slice = struct(
        lit(None).alias("category"),
        (lit(metrics["revenue"]) - zeroifnull(F.sum(revenue))).alias("revenue"),
        (metrics["categories"] - count("*")).alias("category_count"),
    )
    top_slices = specs.collect_points(
        [-revenue, "category"], "category", "revenue", "category_count"
    )
    return (
        top_categories.agg(concat(top_slices, array(other_slice)).alias("slices"))
        .select(posexplode("slices").alias("index", "slice"))
        .filter(col("slice.category_count") > 0)
        .select(
            (col("index") + 1).cast("bigint").alias("position"),
            coalesce("slice.category", lit("Other")).alias("slice_label"),
            col("slice.category").isNull().alias("is_rest"),
            "slice.category_count",
            money.round_to_cents(col("slice.revenue")).alias("revenue"),
            try_divide("slice.revenue", lit(float(metrics["revenue"]))).alias("share"),
        )
    )


def aggregate_revenue_by_month(transactions: DataFrame) -> DataFrame:
    """Sum revenue by month for transactions with valid dates, numbering months chronologically."""
    month = days.month_start(col("sale_date")).alias("month")
    monthly_revenue = sum_totals_by(filter_valid_dates(transactions), month).select(
        days.month_label(col("month")).alias("month"),
        zeroifnull("revenue").alias("revenue"),
    )
    return with_position(monthly_revenue, ["month"])


def build_monthly_bar_chart(monthly_revenue: DataFrame) -> DataFrame:
    """Render the output of :func:`aggregate_revenue_by_month` as one row of bar chart JSON."""
    data = specs.collect_points(["month"], "month", "revenue")
    return monthly_revenue.agg(
        specs.build_plot("bar", data, "month", [specs.REVENUE], title="Monthly Revenue")
    )


def publish_monthly_revenue(warehouse: Warehouse, monthly_revenue: DataFrame) -> str:
    """Publish monthly revenue as a single bar chart, and return the document's path."""
    return documents.publish(
        warehouse, MONTHLY_REVENUE, build_monthly_bar_chart(monthly_revenue)
    )


def aggregate_sales_by_day(transactions: DataFrame) -> DataFrame:
    """Return the row count, orders and revenue for every day from the first sale to the last.

    The date spine is built with ``spark.range``, so it stays distributed across tasks even when an
    outlier date makes it very long.
    """
    daily_totals, first_day, last_day = _aggregate_sales_days(transactions)
    date_spine = transactions.sparkSession.range(first_day, last_day + 1).toDF("day")
    return date_spine.join(daily_totals, "day", "left").select(
        (col("day") - first_day + 1).alias("position"),
        date_from_unix_date("day").alias("sale_date"),
        *[zeroifnull(name).alias(name) for name in ("row_count", "orders", "revenue")],
    )


def compute_sparse_daily_sales(transactions: DataFrame) -> DataFrame:
    """Return daily sales totals, zero-filling only the first and last day of each gap.

    The result plots the same line as :func:`aggregate_sales_by_day`.
    """
    daily_totals, first_day, last_day = _aggregate_sales_days(transactions)
    adjacent_days = daily_totals.select(
        explode(array(col("day") - 1, col("day") + 1)).alias("day")
    )
    return (
        daily_totals.unionByName(
            adjacent_days.filter(col("day").between(first_day, last_day)),
            allowMissingColumns=True,
        )
        .groupBy(date_from_unix_date("day").alias("sale_date"))
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in ("orders", "revenue")])
    )


def _aggregate_sales_days(transactions: DataFrame) -> tuple[DataFrame, int, int]:
    """Return totals for each ``day`` with sales, plus the first and last day, as Unix epoch days."""
    daily_totals = (
        filter_valid_dates(transactions)
        .groupBy(unix_date("sale_date").alias("day"))
        .agg(
            count("*").alias("row_count"),
            F.sum("orders").alias("orders"),
            money.round_to_cents(money.total(col("revenue"))).alias("revenue"),
        )
    )
    materialized, bounds = scratch.materialize_with_metrics(
        daily_totals,
        first=coalesce(F.min("day"), lit(1)),
        last=zeroifnull(F.max("day")),
    )
    return materialized, bounds["first"], bounds["last"]


def publish_trends(warehouse: Warehouse, transactions: DataFrame) -> str:
    """Publish a dashboard of the daily line chart and category pie chart, and return its path."""
    daily_points = specs.collect_points(["sale_date"], "sale_date", "revenue", "orders")
    line = specs.build_plot(
        "line",
        daily_points,
        "sale_date",
        _REVENUE_AND_ORDERS_SERIES,
        title="Daily Sales",
    )
    slices = specs.collect_points(["position"], "slice_label", "revenue")
    pie = specs.build_plot(
        "pie", slices, "slice_label", [specs.REVENUE], title="Revenue by Category"
    )
    dashboard = (
        compute_sparse_daily_sales(transactions)
        .agg(line.alias("line"))
        .select(
            specs.build_dashboard(
                col("line"), compute_pie_slices(transactions).agg(pie).scalar()
            )
        )
    )
    return documents.publish(warehouse, SALES_TRENDS, dashboard)


def region_bar_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for revenue and orders by region, with one row per bar."""
    region_totals = sum_totals_by(read_transactions(spark, data_dir), "region")
    ranked = rank_regions(region_totals.toDF("region", "total_orders", "total_revenue"))
    return unpivot_series(ranked, "region", _REVENUE_AND_ORDERS_SERIES)


def category_pie_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for the top nine categories by revenue, plus an "Other" slice."""
    return money.cast_decimals_to_double(
        compute_pie_slices(read_transactions(spark, data_dir))
    )


def monthly_revenue_chart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the monthly revenue bar chart, and return its data."""
    warehouse = warehouse or Warehouse.temporary(spark)
    monthly_revenue = aggregate_revenue_by_month(read_transactions(spark, data_dir))
    publish_monthly_revenue(warehouse, monthly_revenue)
    return money.cast_decimals_to_double(monthly_revenue)


def daily_revenue_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for daily revenue and orders, zero-filling days without sales."""
    return money.cast_decimals_to_double(
        aggregate_sales_by_day(read_transactions(spark, data_dir))
    )


def publish_trend_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a dashboard of the daily line chart and category pie chart, and return its charts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    publish_trends(warehouse, read_transactions(spark, data_dir))
    return documents.read_charts(warehouse, SALES_TRENDS)
