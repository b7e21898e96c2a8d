"""Move old partitions from the daily load table to an archive partitioned by month."""

import json
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillroll.functions import days, money
from tillroll.plans.extract import DAILY_TRANSACTIONS
from tillroll.sources.tables import read_transactions
from tillroll.storage import files, reports
from tillroll.storage.catalog import TableLayout
from tillroll.storage.warehouse import Warehouse

ARCHIVED_TRANSACTIONS = "sales.archived_transactions"


def store_daily_loads(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Write transactions partitioned by arrival date, equivalent to running every daily load."""
    loads = transactions.withColumn("load_day", col("received_at").cast("date"))
    staged = warehouse.draft_partitions(DAILY_TRANSACTIONS, loads, "load_day")
    warehouse.take_partitions(DAILY_TRANSACTIONS, staged, replacing=True)
    warehouse.discard(DAILY_TRANSACTIONS, staged)


def run_archiving(
    warehouse: Warehouse, as_of: date, keep_days: int = 90, stop_midway: bool = False
) -> reports.Report:
    """Archive the daily partitions dated more than ``keep_days`` before ``as_of``.

    The move is journaled before either table changes, and each run first completes any pending
    move, so an interruption never loses or duplicates rows. ``stop_midway`` ends the run after
    committing to the archive but before dropping the source partitions.

    Files written by other applications are never deleted. The report lists those that no table
    references anymore as ``expired_locations``, for cleanup by storage lifecycle rules.
    """
    spark = warehouse.spark
    journal_path = f"{warehouse.folder}/runs/archiving.json"
    cutoff_date = (as_of - timedelta(days=keep_days)).isoformat()
    expired = _finish_move(warehouse, journal_path)

    to_archive = warehouse.read(DAILY_TRANSACTIONS).filter(
        col("load_day") < cutoff_date
    )
    by_month = to_archive.withColumn("month", days.month_start(col("load_day")))
    staged = warehouse.draft_partitions(ARCHIVED_TRANSACTIONS, by_month, "month")
    files.write_text(
        spark,
        journal_path,
        json.dumps({"draft": vars(staged), "first_kept": cutoff_date}),
    )
    if stop_midway:
        warehouse.take_partitions(ARCHIVED_TRANSACTIONS, staged, replacing=False)
    else:
        expired = _finish_move(warehouse, journal_path)
    report_fields = {"first_kept_day": cutoff_date, "finished": not stop_midway}
    return reports.emit(
        warehouse, "archive", **report_fields, expired_locations=expired
    )


def _finish_move(warehouse: Warehouse, journal_path: str) -> list[str]:
    spark = warehouse.spark
    pending_move = (
        json.loads(files.read_text(spark, journal_path))
        if files.exists(spark, journal_path)
        else {}
    )
    if not pending_move:
        return []
    staged = TableLayout(**pending_move["draft"])
    warehouse.take_partitions(ARCHIVED_TRANSACTIONS, staged, replacing=False)
    expired = warehouse.drop_partitions_before(
        DAILY_TRANSACTIONS, pending_move["first_kept"]
    )
    files.write_text(spark, journal_path, "{}")
    warehouse.discard(ARCHIVED_TRANSACTIONS, staged)
    return expired + warehouse.superseded_locations(DAILY_TRANSACTIONS)


def compute_tier_totals(warehouse: Warehouse) -> DataFrame:
    """Return row count, orders and revenue per load day for the live and archive tables."""
    live = warehouse.read(DAILY_TRANSACTIONS).withColumn("tier", lit("live"))
    archive = warehouse.read(ARCHIVED_TRANSACTIONS).withColumn("tier", lit("archive"))
    return (
        live.unionByName(archive.drop("month"))
        .groupBy("tier", "load_day")
        .agg(
            count("*").alias("row_count"),
            zeroifnull(F.sum("orders")).alias("orders"),
            zeroifnull(money.total(col("revenue"))).alias("revenue"),
        )
    )


def archive_old_loads(
    spark: SparkSession, data_dir: str, keep_days: int = 90
) -> DataFrame:
    """Load all days, archive in July and on January 1 (with a restart), and return tier totals."""
    warehouse = Warehouse.temporary(spark)
    store_daily_loads(warehouse, read_transactions(spark, data_dir))
    run_archiving(warehouse, date(2024, 7, 15), keep_days)
    run_archiving(warehouse, date(2025, 1, 1), keep_days, stop_midway=True)
    run_archiving(warehouse, date(2025, 1, 1), keep_days)
    return money.cast_decimals_to_double(compute_tier_totals(warehouse))
