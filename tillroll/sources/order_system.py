"""Derive the sales feed from an order system's normalized tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions import money
from tillroll.sources.tables import read_table


def read_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and revenue after discounts by day, region and category.

    An order with line items in two categories counts in both. Line items with no matching part,
    order, customer, nation or region are dropped.
    """
    line_items, parts, orders, customers, nations, regions = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "part", "orders", "customer", "nation", "region")
    )
    price_cents = money.units(col("l_extendedprice"), decimals=2)
    discount_percent = money.units(col("l_discount"), decimals=2)
    # Pre-aggregating to one row per order and category shrinks the largest join, reduces skew from
    # orders with many line items, and allows a plain count instead of a distinct count.
    order_category_totals = (
        line_items.withColumn("units", price_cents * (100 - discount_percent))
        .join(parts, col("l_partkey") == col("p_partkey"))
        .groupBy("l_orderkey", col("p_type").alias("category"))
        .agg(F.sum("units").alias("units"))
    )
    nation_regions = nations.join(regions, col("n_regionkey") == col("r_regionkey"))
    customer_regions = customers.join(
        nation_regions, col("c_nationkey") == col("n_nationkey")
    )
    enriched_orders = orders.join(
        customer_regions, col("o_custkey") == col("c_custkey")
    ).select(
        "o_orderkey",
        col("o_orderdate").cast("date").alias("sale_date"),
        col("r_name").alias("region"),
    )
    revenue = money.from_units(F.sum("units")).cast(money.AMOUNT_TYPE)
    return (
        order_category_totals.join(
            enriched_orders, col("l_orderkey") == col("o_orderkey")
        )
        .groupBy("sale_date", "region", "category")
        .agg(count("*").alias("orders"), revenue.alias("revenue"))
    )
