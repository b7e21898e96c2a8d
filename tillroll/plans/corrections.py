"""Jobs that apply source system corrections to warehouse tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from tillroll.functions import money
from tillroll.operators.changes import (
    get_latest_changes,
    is_upsert,
    locate_changes,
    mark_changed,
    build_version_history,
)
from tillroll.operators.sieve import may_be_among
from tillroll.operators.summary import SUMMARY_KEYS, average_order_value, summarize
from tillroll.sources.tables import (
    TRANSACTION_SCHEMA,
    read_table,
    read_transactions,
    table_path,
)
from tillroll.storage import reports, scratch
from tillroll.storage.catalog import to_nullable_ddl
from tillroll.storage.warehouse import Warehouse

UNCORRECTED_TRANSACTIONS = "sales.uncorrected_transactions"
CORRECTED_TRANSACTIONS = "sales.corrected_transactions"
UNCORRECTED_AGGREGATES = "sales.uncorrected_tallies"
CORRECTED_SUMMARY = "sales.corrected_summary"
TRANSACTION_HISTORY = "sales.transaction_history"

AGGREGATE_COLUMNS = (
    "row_count",
    "total_orders",
    "total_revenue",
    "order_values",
    "revenue_values",
)


def run_merge(
    warehouse: Warehouse, changes: DataFrame, target_table: str = CORRECTED_TRANSACTIONS
) -> reports.Report:
    """Merge changes into a table by id, and report how many ids were updated, inserted and deleted.

    The result atomically replaces the corrected transactions table at the end of the run.
    """
    target = warehouse.read(target_table)
    is_stored = col("is_stored")
    if "origin" not in target.columns:
        target = target.withColumn("origin", lit("kept"))
    latest_changes, change_count = scratch.materialize_with_count(
        get_latest_changes(changes)
    )

    # One partitioned write separates unchanged rows from updated or deleted ones. The upserts are
    # then appended to the unchanged partition.
    output_dir = warehouse.new_folder(CORRECTED_TRANSACTIONS).path
    flagged = mark_changed(target, latest_changes, change_count)
    merged_path = f"{output_dir}/changed=false"
    flagged.write.partitionBy("changed").parquet(output_dir, mode="append")
    replaced = (
        warehouse.spark.read.schema(flagged.schema)
        .parquet(output_dir)
        .filter("changed")
    )
    classified_changes, metrics = scratch.materialize_with_metrics(
        locate_changes(replaced, latest_changes),
        ids_updated=count_if(is_upsert() & is_stored),
        ids_inserted=count_if(is_upsert() & ~is_stored),
        ids_deleted=count_if(~is_upsert() & is_stored),
    )
    classified_changes.filter(is_upsert()).select(*target.columns).write.parquet(
        merged_path, mode="append"
    )
    scratch.release(latest_changes, classified_changes)

    warehouse.link(CORRECTED_TRANSACTIONS, merged_path, to_nullable_ddl(target))
    rows_written = warehouse.read(CORRECTED_TRANSACTIONS).count()
    return reports.emit(
        warehouse, "merge_corrections", **metrics, records_output=rows_written
    )


def store_uncorrected_summary(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Store the uncorrected aggregates that :func:`run_refresh` uses as its baseline."""
    warehouse.replace(UNCORRECTED_AGGREGATES, compute_aggregates(transactions))


def run_refresh(
    warehouse: Warehouse, transactions: DataFrame, changes: DataFrame
) -> None:
    """Atomically update the stored summary groups affected by the change log.

    ``transactions`` holds the uncorrected rows and ``changes`` is the full log to date. Only changed
    rows are aggregated: old values are subtracted from the uncorrected baseline and new values are
    added. The baseline itself never changes, so the refresh is idempotent.
    """
    latest_changes, change_count = scratch.materialize_with_count(
        get_latest_changes(changes)
    )
    removed = compute_aggregates(
        transactions.filter(may_be_among(latest_changes, change_count)).join(
            latest_changes, "id", "semi"
        )
    )
    deltas = (
        negate_aggregates(removed)
        .unionByName(compute_aggregates(latest_changes.filter(is_upsert())))
        .withColumn("difference", zeroifnull("total_revenue"))
    )
    baseline = warehouse.read(UNCORRECTED_AGGREGATES)
    affected_groups = (
        deltas.unionByName(baseline, allowMissingColumns=True)
        .groupBy(*SUMMARY_KEYS)
        .agg(*[F.sum(name).alias(name) for name in (*AGGREGATE_COLUMNS, "difference")])
        .filter(col("difference").isNotNull())
    )
    warehouse.upsert(
        CORRECTED_SUMMARY,
        _build_summary_rows(affected_groups, col("difference")),
        SUMMARY_KEYS,
        drop_where=col("row_count") == 0,
        onto=_build_summary_rows(baseline, revenue_change=lit(0)),
    )
    scratch.release(latest_changes)


def compute_aggregates(transactions: DataFrame, *leading_keys: str) -> DataFrame:
    """Compute sums per group, with value counts to distinguish a zero sum from a null sum."""
    value_counts = {
        "order_values": count("orders"),
        "revenue_values": count_if(money.is_valid_amount(col("revenue"))),
    }
    summary = summarize(transactions, *leading_keys, **value_counts)
    return summary.select(*leading_keys, *SUMMARY_KEYS, *AGGREGATE_COLUMNS)


def negate_aggregates(aggregates: DataFrame) -> DataFrame:
    """Negate the output of :func:`compute_aggregates`, so that adding it retracts those rows."""
    return aggregates.withColumns({name: -col(name) for name in AGGREGATE_COLUMNS})


def _build_summary_rows(aggregates: DataFrame, revenue_change: Column) -> DataFrame:
    revenue = when(col("revenue_values") > 0, col("total_revenue"))
    return aggregates.select(
        *SUMMARY_KEYS,
        "row_count",
        when(col("order_values") > 0, col("total_orders")).alias("total_orders"),
        revenue.cast(money.TOTAL_TYPE).alias("total_revenue"),
        when(col("revenue_values") > 0, average_order_value()).alias("avg_order_value"),
        revenue_change.cast(money.TOTAL_TYPE).alias("revenue_change"),
    )


def merge_corrections(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the source data as the target table, merge in corrections, and return the result."""
    warehouse = warehouse or Warehouse.temporary(spark)
    changes = read_table(spark, data_dir, "transaction_changes")
    source_path = table_path(data_dir, "raw_transactions")
    warehouse.link(UNCORRECTED_TRANSACTIONS, source_path, TRANSACTION_SCHEMA)
    run_merge(warehouse, changes, UNCORRECTED_TRANSACTIONS)
    return warehouse.read(CORRECTED_TRANSACTIONS)


def refresh_summary_from_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the baseline summary, apply corrections, and return the result with revenue deltas."""
    warehouse = warehouse or Warehouse.temporary(spark)
    transactions = read_transactions(spark, data_dir)
    store_uncorrected_summary(warehouse, transactions)
    run_refresh(
        warehouse, transactions, read_table(spark, data_dir, "transaction_changes")
    )
    return money.cast_decimals_to_double(warehouse.read(CORRECTED_SUMMARY))


def transaction_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return every corrected version of each transaction, with its validity period."""
    warehouse = warehouse or Warehouse.temporary(spark)
    changes = read_table(spark, data_dir, "transaction_changes")
    warehouse.replace(TRANSACTION_HISTORY, build_version_history(changes))
    return warehouse.read(TRANSACTION_HISTORY)
