"""Sample data for development and preview the impact of a change on production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, trunc, when

from tillroll.functions import labels, money
from tillroll.operators.sampling import stratified_sample
from tillroll.operators.summary import SUMMARY_KEYS
from tillroll.plans.extract import RAW_TRANSACTIONS
from tillroll.plans.transform import SALES_SUMMARY, store_summary
from tillroll.sources.tables import read_transactions
from tillroll.storage.warehouse import Warehouse


def compare_summaries(production: DataFrame, development: DataFrame) -> DataFrame:
    """Compare the summaries with a full outer join and add a ``verdict`` for each group."""

    def pack_into_structs(summary: DataFrame, environment: str) -> DataFrame:
        orders = col("total_orders").alias(f"{environment}_orders")
        revenue = col("total_revenue").alias(f"{environment}_revenue")
        # Struct equality treats null fields as equal, so the join and comparison are null-safe.
        return summary.select(
            struct(*SUMMARY_KEYS).alias("group"),
            struct(orders, revenue).alias(environment),
        )

    verdict = (
        when(col("development").isNull(), "only_production")
        .when(col("production").isNull(), "only_development")
        .when(col("production") == col("development"), "same")
        .otherwise("changed")
    )
    return (
        pack_into_structs(production, "production")
        .join(pack_into_structs(development, "development"), "group", "full")
        .select("group.*", "production.*", "development.*", verdict.alias("verdict"))
    )


def compare_environment_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production summary with a development summary that uses normalized labels."""
    production = Warehouse.temporary(spark, "production")
    development = production.sibling("development")
    transactions = read_transactions(spark, data_dir)
    normalized_cols = {
        name: labels.normalize_label(col(name)) for name in ("region", "category")
    }
    store_summary(production, transactions)
    store_summary(development, transactions.withColumns(normalized_cols))
    summaries = production.read(SALES_SUMMARY), development.read(SALES_SUMMARY)
    return money.cast_decimals_to_double(compare_summaries(*summaries))


def development_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    seed: int = 1,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write a weighted transaction sample, stratified by region, to development and return it."""
    development = (warehouse or Warehouse.temporary(spark)).sibling("development")
    transactions = read_transactions(spark, data_dir)
    quarter = trunc(col("received_at").cast("date"), "quarter")
    sample = stratified_sample(transactions, "region", quarter, fraction, seed)
    development.replace(RAW_TRANSACTIONS, sample)
    return development.read(RAW_TRANSACTIONS)
