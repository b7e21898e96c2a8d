"""Backfill the daily summary for historical sales dates in resumable steps.

A single day's summary is far too small for its own file, so each step writes all its days to one
partition and then records them in a checkpoint table. If a step is interrupted between the two
writes, the next step reuses its number and overwrites the partition, so no day is duplicated.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.functions import days, money
from tillroll.operators.summary import summarize
from tillroll.sources.tables import read_transactions
from tillroll.storage import reports
from tillroll.storage.warehouse import Warehouse

DAILY_SUMMARY = "sales.daily_summary"
FINISHED_DAYS = "sales.daily_summary_days"
UNDATED_TRANSACTIONS = "sales.undated_transactions"


def run_backfill(
    warehouse: Warehouse,
    transactions: DataFrame,
    start_date: date = date.min,
    end_date: date = date.max,
    *,
    steps: int = 1,
    stop_after: int | None = None,
) -> reports.Report:
    """Summarize the unprocessed days from ``start_date`` to ``end_date``, inclusive.

    The work is split into ``steps`` batches of consecutive days with similar row counts. Each step
    reads only its part of the source and commits independently; ``stop_after`` defers later steps
    to another run. Once all steps are complete, rows without a valid date are quarantined.
    """
    checkpoints = (
        warehouse.read(FINISHED_DAYS).collect()
        if warehouse.exists(FINISHED_DAYS)
        else []
    )
    step_by_day = dict(checkpoints)
    pending = {
        day: row_count
        for day, row_count in _count_rows_per_day(transactions).items()
        if start_date <= day <= end_date and day not in step_by_day
    }
    plan = _split_into_balanced_steps(pending, steps)
    if not plan and not warehouse.exists(DAILY_SUMMARY):
        # Run an empty step so that the table exists for readers.
        plan = [[]]

    numbered_steps = enumerate(
        plan[:stop_after], start=max(step_by_day.values(), default=0) + 1
    )
    rows_written = [
        _store_step(warehouse, step, _filter_to_days(transactions, step_days))
        for step, step_days in numbered_steps
    ]
    progress = {
        "steps_done": len(rows_written),
        "steps_left": len(plan) - len(rows_written),
    }
    if not progress["steps_left"]:
        undated = transactions.filter(days.parse_day(col("date")).isNull())
        warehouse.replace(UNDATED_TRANSACTIONS, undated)
    return reports.emit(
        warehouse, "backfill", records_output=sum(rows_written), **progress
    )


def _count_rows_per_day(transactions: DataFrame) -> dict[date, int]:
    """Count rows per calendar day, parsing each distinct date string only once."""
    raw_date_counts = transactions.groupBy("date").count()
    daily_counts = raw_date_counts.groupBy(days.parse_day(col("date"))).agg(
        F.sum("count")
    )
    return {
        day: row_count for day, row_count in daily_counts.collect() if day is not None
    }


def _split_into_balanced_steps(
    rows_per_day: dict[date, int], steps: int
) -> list[list[date]]:
    total_rows = sum(rows_per_day.values())
    cumulative_rows = 0
    days_by_step = defaultdict(list)
    for day, row_count in sorted(rows_per_day.items()):
        days_by_step[(cumulative_rows + row_count // 2) * steps // total_rows].append(
            day
        )
        cumulative_rows += row_count
    return list(days_by_step.values())


def _filter_to_days(transactions: DataFrame, step_days: list[date]) -> DataFrame:
    # Malformed dates widen the min/max statistics of every row group, so a range filter would
    # prune nothing. An IN list is checked against each row group's dictionary instead.
    date_literals = ", ".join(f"'{day}'" for day in step_days)
    filtered = transactions.filter(
        f"date IN ({date_literals})" if date_literals else "false"
    )
    return filtered.withColumn("sale_date", col("date").try_cast("date"))


def _store_step(warehouse: Warehouse, step: int, transactions: DataFrame) -> int:
    summary = summarize(transactions, "sale_date").sortWithinPartitions("sale_date")
    rows_written = warehouse.replace_partition(DAILY_SUMMARY, summary, "step", step)
    finished_days = (
        warehouse.read_partition(DAILY_SUMMARY, step).select("sale_date").distinct()
    )
    warehouse.upsert(
        FINISHED_DAYS, finished_days.withColumn("step", lit(step)), ["sale_date"]
    )
    return rows_written


def backfill_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all sales dates, stopping halfway and resuming, and return the stored summary."""
    warehouse = Warehouse.temporary(spark)
    transactions = read_transactions(spark, data_dir)
    run_backfill(warehouse, transactions, steps=2, stop_after=1)
    run_backfill(warehouse, transactions)
    return money.cast_decimals_to_double(warehouse.read(DAILY_SUMMARY).drop("step"))
