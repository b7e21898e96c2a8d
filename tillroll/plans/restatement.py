"""Restate previously reported daily totals to include late-arriving rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from tillroll.functions import money
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_transactions
from tillroll.storage import scratch
from tillroll.storage.warehouse import Warehouse

FIRST_REPORTED_TOTALS = "sales.first_reported_totals"
DAILY_REGION_TOTALS = "sales.daily_region_totals"

# Each day's sales are reported by the 02:00 run on the following day.
REPORTING_DELAY = timedelta(days=1, hours=2)

_KEYS = ("sale_date", "region")


def compute_reported_and_restated_totals(
    sales: DataFrame, delay: timedelta = REPORTING_DELAY
) -> DataFrame:
    """Compute totals per day and region, both as of the reporting cutoff and including late rows.

    The cutoff is ``delay`` after the start of the sale date.
    """
    cutoff = col("sale_date").cast("timestamp_ntz") + lit(delay)
    is_late = col("received_at") >= cutoff
    orders = col("orders")
    revenue = col("revenue")
    return sales.groupBy(*_KEYS).agg(
        count_if(is_late).alias("late_rows"),
        F.max("received_at").alias("last_received_at"),
        zeroifnull(F.sum(when(~is_late, orders))).alias("reported_orders"),
        zeroifnull(money.total(when(~is_late, revenue))).alias("reported_revenue"),
        F.sum(orders).alias("restated_orders"),
        money.total(revenue).alias("restated_revenue"),
    )


def store_first_report(warehouse: Warehouse, totals: DataFrame) -> None:
    """Store the originally reported totals from :func:`compute_reported_and_restated_totals`."""
    reported_df = _select_totals(totals, "reported_orders", "reported_revenue")
    warehouse.replace(FIRST_REPORTED_TOTALS, reported_df.filter(col("orders") > 0))


def run_restatement(warehouse: Warehouse, totals: DataFrame) -> DataFrame:
    """Upsert restated totals for groups with late rows and return their old and new values.

    The daily totals are updated in one step, so readers never see them revert to the first report.
    """
    late_df = totals.filter("late_rows > 0")
    reported_df = warehouse.read(FIRST_REPORTED_TOTALS)
    restated_df = _select_totals(late_df, "restated_orders", "restated_revenue")
    warehouse.upsert(DAILY_REGION_TOTALS, restated_df, _KEYS, onto=reported_df)
    return late_df


def _select_totals(df: DataFrame, orders_col: str, revenue_col: str) -> DataFrame:
    return df.select(
        *_KEYS, col(orders_col).alias("orders"), col(revenue_col).alias("revenue")
    )


def restate_late_days(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restate daily region totals affected by late rows and return their old and new values."""
    warehouse = warehouse or Warehouse.temporary(spark)
    sales = valid_sales(read_transactions(spark, data_dir))
    totals = scratch.materialize(compute_reported_and_restated_totals(sales))
    store_first_report(warehouse, totals)
    return money.cast_decimals_to_double(run_restatement(warehouse, totals))
