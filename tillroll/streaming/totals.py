"""Streaming aggregations over transactions.

Rows can arrive months late and must still be counted, so there is no watermark. The state still
stays small: it grows with the distinct dimension values and time periods, not with the row count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_date, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillroll.charts import specs
from tillroll.functions import days, money
from tillroll.operators.ordering import with_position
from tillroll.operators.summary import SUMMARY_KEYS, summarize, sum_totals_by
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import stream_table
from tillroll.storage import documents
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import runner

LIVE_SUMMARY = "sales.live_summary"
LIVE_DAILY_TOTALS = "sales.live_daily_totals"
HOURLY_INTAKE = "analytics.hourly_intake"
LIVE_DASHBOARD = "live-sales"


def start_summary(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a summary table by region and category, with each group's latest arrival time."""
    summary = summarize(transactions, last_received_at=F.max("received_at"))
    sink = runner.make_upsert_sink(warehouse, LIVE_SUMMARY, SUMMARY_KEYS)
    return runner.start(warehouse, "summary", summary, sink, "update", interval)


def start_hourly_intake(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of hourly ingestion metrics, including undated and late row counts."""
    received_at = col("received_at")
    sale_date = col("sale_date")
    hourly_metrics = (
        transactions.withColumn("sale_date", days.parse_day(col("date")))
        .groupBy(days.hour_start(received_at).alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum("orders")).alias("orders"),
            zeroifnull(money.total(col("revenue"))).alias("revenue"),
            count_if(sale_date.isNull()).alias("undated_rows"),
            count_if(sale_date < received_at.cast("date")).alias("late_rows"),
        )
    )
    sink = runner.make_upsert_sink(warehouse, HOURLY_INTAKE, ["window_start"])
    return runner.start(
        warehouse, "hourly_intake", hourly_metrics, sink, "update", interval
    )


def get_latest_metrics(daily_totals: DataFrame) -> DataFrame:
    """Return each region's orders and revenue on its latest sales day, and that month's revenue."""
    return (
        daily_totals.groupBy("region", days.month_start(col("sale_date")))
        .agg(
            F.max(struct("sale_date", "orders", "revenue")).alias("day"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("region")
        .agg(F.max(struct("day", "revenue")).alias("month"))
        .select(
            "region",
            col("month.day.sale_date").alias("latest_day"),
            col("month.day.orders").alias("day_orders"),
            money.round_to_cents(col("month.day.revenue")).alias("day_revenue"),
            money.round_to_cents(col("month.revenue")).alias("month_revenue"),
        )
    )


def _latest_first_order() -> list:
    return [-unix_date("latest_day"), -col("day_revenue"), "region"]


def start_live_dashboard(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Republish a dashboard built from :func:`get_latest_metrics` after every micro-batch."""

    def republish(batch_df: DataFrame, _: int) -> None:
        warehouse.upsert(LIVE_DAILY_TOTALS, batch_df, ["region", "sale_date"])
        metrics = get_latest_metrics(warehouse.read(LIVE_DAILY_TOTALS))
        data = specs.collect_points(_latest_first_order(), *metrics.columns)
        table = specs.table(
            data, title="Latest Sales Day by Region", columns=metrics.columns
        )
        documents.publish(
            warehouse, LIVE_DASHBOARD, metrics.agg(specs.build_dashboard(table))
        )

    daily_totals = sum_totals_by(valid_sales(transactions), "region", "sale_date")
    return runner.start(
        warehouse, "live_dashboard", daily_totals, republish, "update", interval
    )


def read_live_dashboard_rows(warehouse: Warehouse) -> DataFrame:
    """Return the live dashboard's rows, numbered in display order."""
    return with_position(
        get_latest_metrics(warehouse.read(LIVE_DAILY_TOTALS)), _latest_first_order()
    )


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed as a stream, and return the stored summary."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "raw_transactions")
    start_summary(warehouse, feed).awaitTermination()
    return money.cast_decimals_to_double(warehouse.read(LIVE_SUMMARY))


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed as a stream, and return the stored metrics per arrival hour."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "raw_transactions")
    start_hourly_intake(warehouse, feed).awaitTermination()
    return money.cast_decimals_to_double(warehouse.read(HOURLY_INTAKE))


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live dashboard from the stream, and return its rows in display order."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "raw_transactions")
    start_live_dashboard(warehouse, feed).awaitTermination()
    return money.cast_decimals_to_double(read_live_dashboard_rows(warehouse))
