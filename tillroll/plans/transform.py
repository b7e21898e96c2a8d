"""The transform task: aggregate the stored transactions into the sales summary table.

When given a warehouse, these jobs read the output of upstream tasks from it. Otherwise they read
the feed in the data directory.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillroll.functions import money
from tillroll.operators.summary import compute_overall_metrics, rank_regions, summarize
from tillroll.plans.extract import RAW_TRANSACTIONS, link_transactions
from tillroll.sources.tables import read_transactions
from tillroll.storage import reports
from tillroll.storage.warehouse import Warehouse

SALES_SUMMARY = "sales.sales_summary"


def store_summary(warehouse: Warehouse, transactions: DataFrame) -> dict[str, int]:
    """Overwrite the summary table, counting input and output rows in the same pass."""
    observation = Observation()
    input_count = zeroifnull(F.sum("row_count")).alias("records_input")
    summary = (
        summarize(transactions).observe(observation, input_count).drop("row_count")
    )
    output_count = warehouse.replace(SALES_SUMMARY, summary)
    return {**observation.get, "records_output": output_count}


def run_transform(warehouse: Warehouse) -> reports.Report:
    """Summarize the stored transactions, and report row counts and overall metrics."""
    counts = store_summary(warehouse, warehouse.read(RAW_TRANSACTIONS))
    metrics = compute_overall_metrics(warehouse.read(SALES_SUMMARY)).first().asDict()
    return reports.emit(warehouse, "transform", **counts, metrics=metrics)


def create_summary_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse containing the summary of the feed in ``data_dir``."""
    warehouse = Warehouse.temporary(spark)
    store_summary(warehouse, read_transactions(spark, data_dir))
    return warehouse


def transform_sales_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the transform task and return the stored summary by region and category."""
    if warehouse is None:
        warehouse = Warehouse.temporary(spark)
        link_transactions(warehouse, data_dir)
    run_transform(warehouse)
    return money.cast_decimals_to_double(warehouse.read(SALES_SUMMARY))


def sales_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the summary's total revenue, total orders, region count and formatted revenue."""
    warehouse = warehouse or create_summary_warehouse(spark, data_dir)
    metrics = compute_overall_metrics(warehouse.read(SALES_SUMMARY))
    revenue_text = money.dollar_text(col("total_revenue"))
    return money.cast_decimals_to_double(
        metrics.withColumn("revenue_text", revenue_text)
    )


def region_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll up the stored summary by region and rank the regions."""
    warehouse = warehouse or create_summary_warehouse(spark, data_dir)
    return money.cast_decimals_to_double(rank_regions(warehouse.read(SALES_SUMMARY)))
