"""Three example refund tasks that produce a table, run report metrics and a chart.

A task takes the Spark session followed by string arguments, and reads tables by catalog name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.charts import specs
from tillroll.functions import money
from tillroll.operators.summary import sum_totals_by


def main(spark: SparkSession, *keys: str) -> DataFrame:
    """Sum refunded orders and revenue, grouped by the key columns."""
    refunds = spark.sql("""
        SELECT date, region, category, -orders AS orders, -revenue AS revenue
        FROM sales.raw_transactions
        WHERE revenue < 0
        """)
    return money.cast_decimals_to_double(sum_totals_by(refunds, *keys))


def totals(spark: SparkSession, table: str) -> dict:
    """Return a table's total orders and revenue for the run report."""
    return sum_totals_by(spark.table(table)).first().asDict()


def chart(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Build a dashboard with one bar chart of a table's revenue, grouped by ``key``."""
    data = specs.collect_points([-col("revenue"), key], key, "revenue")
    bar_chart = specs.build_plot(
        "bar", data, key, [specs.REVENUE], title=f"Refunds by {key}"
    )
    return sum_totals_by(spark.table(table), key).agg(specs.build_dashboard(bar_chart))
