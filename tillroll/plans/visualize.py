"""The visualize task: publish the sales dashboard from the stored summary."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillroll.charts import specs
from tillroll.operators.summary import region_rank_order, compute_region_totals
from tillroll.plans.transform import SALES_SUMMARY, create_summary_warehouse
from tillroll.storage import documents, reports
from tillroll.storage.warehouse import Warehouse

SALES_DASHBOARD = "sales-dashboard"
YEAR_END = date(2024, 12, 31)

_REGION_FIELDS = ["region", "revenue", "orders"]


def compute_dashboard_metrics(summary: DataFrame) -> DataFrame:
    """Return one row with the per-region chart ``data``, the region count and the grand totals.

    Total revenue sums the rounded per-region values so that it matches the dashboard table.
    """
    return compute_region_totals(summary).agg(
        count("*").alias("region_count"),
        zeroifnull(F.sum("revenue")).alias("total_revenue"),
        zeroifnull(F.sum("orders")).alias("total_orders"),
        specs.collect_points(region_rank_order(), *_REGION_FIELDS).alias("data"),
    )


def run_visualize(
    warehouse: Warehouse, as_of: date, viz_id: str = SALES_DASHBOARD
) -> reports.Report:
    """Publish revenue and order totals, a bar chart and a region table as one document."""
    date_label = f"As of {as_of:%Y-%m-%d}"
    data = col("data")
    bar_titles = {"title": "Revenue by Region", "subtitle": f"{date_label} UTC time"}
    charts = [
        specs.metric(
            col("total_revenue"), title="Total Revenue", unit="USD", label=date_label
        ),
        specs.metric(col("total_orders"), title="Total Orders", label=date_label),
        specs.build_plot(
            "bar", data, "region", [specs.REVENUE, specs.ORDERS], **bar_titles
        ),
        specs.table(data, title="Region Breakdown", columns=_REGION_FIELDS),
    ]
    observation = Observation()
    totals = [
        F.max(name).alias(name)
        for name in ("region_count", "total_revenue", "total_orders")
    ]
    metrics_df = compute_dashboard_metrics(warehouse.read(SALES_SUMMARY)).observe(
        observation, *totals
    )
    path = documents.publish(
        warehouse, viz_id, metrics_df.select(specs.build_dashboard(*charts))
    )

    metrics = dict(observation.get)
    counts = {
        "records_input": metrics.pop("region_count"),
        "records_output": len(charts),
    }
    locations = {"document": path, "url_path": documents.address(warehouse, viz_id)}
    return reports.emit(warehouse, "visualize", **counts, metrics=metrics, **locations)


def publish_sales_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the visualize task and return the charts in the published document."""
    warehouse = warehouse or create_summary_warehouse(spark, data_dir)
    run_visualize(warehouse, as_of)
    return documents.read_charts(warehouse, SALES_DASHBOARD)
