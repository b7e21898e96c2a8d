"""Sales aggregates for drill-down: a cube, a quarterly pivot and a category hierarchy rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, when, zeroifnull

from tillroll.functions import days, money
from tillroll.operators.graphs import find_ancestors
from tillroll.operators.ordering import with_position
from tillroll.operators.summary import average_order_value, sum_totals_by
from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_table, read_transactions
from tillroll.storage.warehouse import Warehouse

SALES_TOTALS = "analytics.sales_totals"


def compute_sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate valid sales by every subset of month, region and category.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for region, 1 for category.
    """
    month = days.month_start(col("sale_date")).alias("month")
    # Grouping sets replicate their input rows, so pre-aggregate to the finest grain first.
    base_totals = sum_totals_by(sales, month, "region", "category")
    keys = ["month", "region", "category"]
    region_grouping_sets = [
        keys,
        ["month", "region"],
        ["region", "category"],
        ["region"],
    ]
    region_totals = (
        base_totals.withColumn("month", days.month_label(col("month")))
        .groupingSets(region_grouping_sets, *keys)
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    # Roll up regions last so that a plain count can replace a distinct count.
    totals = region_totals.groupingSets([keys, ["month", "category"]], *keys).agg(
        F.sum("orders").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        count("*").alias("unique_regions"),
    )
    level = sum(isnull(key).cast("int") * bit for key, bit in zip(keys, (4, 2, 1)))
    measures = "total_orders", "total_revenue", average_order_value(), "unique_regions"
    return totals.select(level.alias("level"), *keys, *measures)


def pivot_revenue_by_quarter(sales: DataFrame) -> DataFrame:
    """Pivot revenue by quarter for each year and category, ranking categories within the year."""
    year = F.year("sale_date").alias("sale_year")
    quarter = F.quarter("sale_date").alias("quarter")
    revenue = col("revenue")
    quarter_sums = {
        f"q{n}": F.sum(when(col("quarter") == n, revenue)) for n in range(1, 5)
    }
    measures = quarter_sums | {"year_revenue": F.sum(revenue)}
    pivoted = (
        sum_totals_by(sales, year, quarter, "category")
        .groupBy("sale_year", "category")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    ranked = with_position(
        pivoted, [desc("year_revenue"), "category"], within=["sale_year"]
    )
    return ranked.select("sale_year", "category", "position", *measures)


def compute_hierarchy_totals(sales: DataFrame, tree: DataFrame) -> DataFrame:
    """Return the root, depth, direct revenue and subtree totals of each category in the tree.

    A root's parent is null or missing from the tree. Categories in or below a cycle have no root.
    """
    ancestors = find_ancestors(tree.select("category", "parent_category"))
    nodes = tree.select(col("category").alias("parent_category"))
    roots = tree.join(nodes, "parent_category", "anti").select(
        col("category").alias("ancestor")
    )
    root_depths = ancestors.join(roots, "ancestor", "semi").select(
        col("node").alias("category"),
        col("ancestor").alias("root_category"),
        col("steps").alias("depth"),
    )
    node_totals = sum_totals_by(sales, col("category").alias("node"))
    measures = {
        "family_size": count("*"),
        "own_revenue": F.sum(when(col("steps") == 0, col("revenue"))),
        "total_orders": F.sum("orders"),
        "total_revenue": F.sum("revenue"),
    }
    return (
        ancestors.join(node_totals, "node", "left")
        .groupBy(col("ancestor").alias("category"))
        .agg(*[zeroifnull(measure).alias(name) for name, measure in measures.items()])
        .join(root_depths, "category", "left")
        .select(*root_depths.columns, *measures)
    )


def sales_subtotals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return the totals for every combination of month, region and category."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.replace(
        SALES_TOTALS,
        compute_sales_cube(valid_sales(read_transactions(spark, data_dir))),
    )
    return money.cast_decimals_to_double(warehouse.read(SALES_TOTALS))


def category_quarter_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a crosstab of valid revenue by category, year and quarter."""
    return money.cast_decimals_to_double(
        pivot_revenue_by_quarter(valid_sales(read_transactions(spark, data_dir)))
    )


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up valid orders and revenue over a category hierarchy of any depth."""
    sales = valid_sales(read_transactions(spark, data_dir))
    return money.cast_decimals_to_double(
        compute_hierarchy_totals(sales, read_table(spark, data_dir, "category_tree"))
    )
