"""Per-region sales dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    regexp_extract,
    regexp_replace,
    sha2,
    when,
)

from tillroll.charts import specs
from tillroll.functions import days, money
from tillroll.operators.summary import sum_totals_by
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_transactions
from tillroll.storage import documents
from tillroll.storage.warehouse import Warehouse

REGION_DASHBOARDS = "analytics.region_dashboards"
REGION_COLLECTION = "regions"


def region_viz_id(region: Column) -> Column:
    """Build a path- and URL-safe dashboard ID that is unique to the exact region name."""
    slug = regexp_extract(regexp_replace(region, "[^A-Za-z0-9]+", "-"), "^.{0,40}", 0)
    return concat_ws("-", slug, sha2(region, 256))


def region_dashboards(sales: DataFrame) -> DataFrame:
    """Return each region's totals and dashboard JSON (totals, monthly line chart, category table)."""
    month = days.month_start(col("sale_date")).alias("month")
    base_totals = sum_totals_by(sales, "region", month, "category")
    grouping_sets = [["region"], ["region", "month"], ["region", "category"]]
    subtotals = (
        base_totals.withColumn("month", days.month_label(col("month")))
        .groupingSets(grouping_sets, "region", "month", "category")
        .agg(
            money.round_to_cents(F.sum("revenue")).alias("revenue"),
            F.sum("orders").alias("orders"),
        )
    )
    is_month = col("month").isNotNull()
    is_category = col("category").isNotNull()
    is_total = ~is_month & ~is_category
    revenue_desc = [-col("revenue"), "category"]
    table_fields = ("category", "revenue", "orders")
    regions = subtotals.groupBy("region").agg(
        F.max(when(is_total, col("revenue"))).alias("total_revenue"),
        F.max(when(is_total, col("orders"))).alias("total_orders"),
        count("month").alias("month_count"),
        count("category").alias("category_count"),
        specs.collect_points(["month"], "month", "revenue", where=is_month).alias(
            "months"
        ),
        specs.collect_points(revenue_desc, *table_fields, where=is_category).alias(
            "categories"
        ),
    )
    dashboard = specs.build_dashboard(
        specs.metric(col("total_revenue"), title="Total Revenue", unit="USD"),
        specs.metric(col("total_orders"), title="Total Orders"),
        specs.build_plot(
            "line", col("months"), "month", [specs.REVENUE], title="Monthly Revenue"
        ),
        specs.table(col("categories"), title="Category Breakdown"),
    )
    return regions.withColumn("dashboard_json", dashboard).drop("months", "categories")


def run_region_dashboards(warehouse: Warehouse, sales: DataFrame) -> str:
    """Store and publish the :func:`region_dashboards`, and return the output directory."""
    warehouse.replace(REGION_DASHBOARDS, region_dashboards(sales))
    viz_id = region_viz_id(col("region"))
    dashboards = warehouse.read(REGION_DASHBOARDS).select(viz_id, "dashboard_json")
    return documents.publish_collection(warehouse, REGION_COLLECTION, dashboards)


def publish_region_dashboards(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one dashboard per region, and return each with its totals."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_region_dashboards(warehouse, valid_sales(read_transactions(spark, data_dir)))
    return money.cast_decimals_to_double(warehouse.read(REGION_DASHBOARDS))
