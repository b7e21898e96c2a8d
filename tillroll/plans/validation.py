"""Validate transactions on load and quarantine invalid rows before they reach consumers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, zeroifnull

from tillroll.functions import money
from tillroll.operators.summary import SUMMARY_KEYS, average_order_value, summarize
from tillroll.operators.validation import clean_transactions, rejection_reason
from tillroll.sources.tables import TRANSACTION_COLUMNS, read_transactions
from tillroll.storage import reports
from tillroll.storage.warehouse import Warehouse

ACCEPTED_TRANSACTIONS = "sales.accepted_transactions"
REJECTED_TRANSACTIONS = "sales.rejected_transactions"
CLEAN_TRANSACTIONS = "sales.clean_transactions"
CLEANING_QUARANTINE = "sales.cleaning_quarantine"
CLEAN_SUMMARY = "sales.clean_summary"
PUBLISHED_TRANSACTIONS = "sales.published_transactions"
DELIVERY_QUARANTINE = "sales.delivery_quarantine"
DELIVERY_DECISIONS = "sales.delivery_decisions"


def _route_by_reason(accepted_table: str, quarantine_table: str) -> Column:
    return when(col("reason").isNull(), accepted_table).otherwise(quarantine_table)


def _emit_counts(
    warehouse: Warehouse, task: str, accepted: int, rejected: int
) -> reports.Report:
    counts = {"records_accepted": accepted, "records_rejected": rejected}
    return reports.emit(warehouse, task, records_input=accepted + rejected, **counts)


def run_validation(warehouse: Warehouse, transactions: DataFrame) -> reports.Report:
    """Store valid transactions unchanged and quarantine the rest with a rejection reason."""
    counts = warehouse.replace_split(
        transactions.select(*TRANSACTION_COLUMNS, rejection_reason().alias("reason")),
        _route_by_reason(ACCEPTED_TRANSACTIONS, REJECTED_TRANSACTIONS),
        {
            ACCEPTED_TRANSACTIONS: TRANSACTION_COLUMNS,
            REJECTED_TRANSACTIONS: [*TRANSACTION_COLUMNS, "reason"],
        },
    )
    accepted = counts[ACCEPTED_TRANSACTIONS]
    rejected = counts[REJECTED_TRANSACTIONS]
    return _emit_counts(warehouse, "validate", accepted, rejected)


def run_clean_transform(
    warehouse: Warehouse, transactions: DataFrame
) -> reports.Report:
    """Clean and validate the transactions, and summarize the accepted ones.

    Accepted rows are stored with cleaned values. Rejected rows are quarantined with raw values.
    """
    raw_df = transactions.select(*TRANSACTION_COLUMNS).withColumn(
        "received", struct("*")
    )
    validated_df = clean_transactions(raw_df).withColumn("reason", rejection_reason())
    output_cols = [
        when(col("reason").isNull(), col(name))
        .otherwise(col("received")[name])
        .alias(name)
        for name in TRANSACTION_COLUMNS
    ]
    counts = warehouse.replace_split(
        validated_df.select(*output_cols, "reason"),
        _route_by_reason(CLEAN_TRANSACTIONS, CLEANING_QUARANTINE),
        {
            CLEAN_TRANSACTIONS: TRANSACTION_COLUMNS,
            CLEANING_QUARANTINE: [*TRANSACTION_COLUMNS, "reason"],
        },
    )
    warehouse.replace(CLEAN_SUMMARY, summarize(warehouse.read(CLEAN_TRANSACTIONS)))
    accepted = counts[CLEAN_TRANSACTIONS]
    rejected = counts[CLEANING_QUARANTINE]
    return _emit_counts(warehouse, "clean_transform", accepted, rejected)


def evaluate_batch_quality(transactions: DataFrame, tolerance: Fraction) -> DataFrame:
    """Return the total and invalid row counts and the publish/hold decision per arrival day."""
    invalid_count = col("invalid_rows")
    row_count = col("row_count")
    within_tolerance = (
        invalid_count * tolerance.denominator <= row_count * tolerance.numerator
    )
    return (
        transactions.groupBy(col("received_at").cast("date").alias("batch_day"))
        .agg(
            count("*").alias("row_count"),
            count(rejection_reason()).alias("invalid_rows"),
        )
        .withColumn("decision", when(within_tolerance, "published").otherwise("held"))
    )


def run_gated_load(
    warehouse: Warehouse, transactions: DataFrame, tolerance: Fraction = Fraction(1, 10)
) -> reports.Report:
    """Publish each daily batch's valid rows unless its invalid fraction exceeds ``tolerance``.

    A batch that fails this quality gate is quarantined in full, with reason ``batch_held`` on its
    valid rows. The decision for each batch is stored.
    """
    warehouse.replace(
        DELIVERY_DECISIONS, evaluate_batch_quality(transactions, tolerance)
    )
    decisions = warehouse.read(DELIVERY_DECISIONS)
    held_batches = decisions.filter(col("decision") == "held").select(
        "batch_day", "decision"
    )
    reason = coalesce(rejection_reason(), when(col("decision") == "held", "batch_held"))
    validated_df = (
        transactions.withColumn("batch_day", col("received_at").cast("date"))
        .join(held_batches, "batch_day", "left")
        .select(*transactions.columns, "batch_day", reason.alias("reason"))
    )
    counts = warehouse.replace_split(
        validated_df,
        _route_by_reason(PUBLISHED_TRANSACTIONS, DELIVERY_QUARANTINE),
        {
            PUBLISHED_TRANSACTIONS: validated_df.columns[:-1],
            DELIVERY_QUARANTINE: validated_df.columns,
        },
    )
    accepted = counts[PUBLISHED_TRANSACTIONS]
    rejected = counts[DELIVERY_QUARANTINE]
    return _emit_counts(warehouse, "gated_load", accepted, rejected)


def validate_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run validation and return all stored transactions, with a reason for each rejected row."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_validation(warehouse, read_transactions(spark, data_dir))
    rejected_df = warehouse.read(REJECTED_TRANSACTIONS)
    return warehouse.read(ACCEPTED_TRANSACTIONS).unionByName(
        rejected_df, allowMissingColumns=True
    )


def clean_validate_summarize(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the summary of cleaned, accepted rows with each group's rejected row count."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_clean_transform(warehouse, read_transactions(spark, data_dir))
    rejected_df = clean_transactions(warehouse.read(CLEANING_QUARANTINE)).select(
        "region", col("category").alias("product_category"), "reason"
    )
    summary = (
        warehouse.read(CLEAN_SUMMARY)
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            zeroifnull(F.sum("row_count")).alias("accepted_rows"),
            count("reason").alias("rejected_rows"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )
    return money.cast_decimals_to_double(summary.select("*", average_order_value()))


def gated_batch_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the gated load and return each daily batch's decision, published rows and revenue."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_gated_load(warehouse, read_transactions(spark, data_dir))
    measures = {
        "published_rows": count("*"),
        "published_revenue": money.total(col("revenue")),
    }
    published_totals = (
        warehouse.read(PUBLISHED_TRANSACTIONS)
        .groupBy("batch_day")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    batches = warehouse.read(DELIVERY_DECISIONS).join(
        published_totals, "batch_day", "left"
    )
    return money.cast_decimals_to_double(batches).fillna(0, list(measures))
