"""The daily job: run extract, transform and visualize in sequence, stopping on failure."""

import json
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    inline,
    substring_index,
    zeroifnull,
)

from tillroll.plans.extract import RAW_TRANSACTIONS, run_extract
from tillroll.plans.transform import SALES_SUMMARY, run_transform
from tillroll.plans.visualize import SALES_DASHBOARD, YEAR_END, run_visualize
from tillroll.sources.tables import read_transactions
from tillroll.storage import documents, files, reports
from tillroll.storage.warehouse import Warehouse

Tasks = Mapping[str, Callable[[Warehouse], object]]

_REPORT_SCHEMA = (
    "task_name string, status string, execution_id string, job_name string, environment string,"
    " records_extracted bigint, records_input bigint, records_output bigint,"
    " metrics struct<total_revenue double, total_orders bigint, unique_regions bigint>"
)
_RECOVERY_DRILL_SCHEMA = "attempt bigint, task_name string, outcome string, stored_rows bigint, stored_orders bigint"


class JobFailed(RuntimeError):
    """Raised when a task fails. ``outcomes`` maps each task name to its outcome."""

    def __init__(self, task_name: str, outcomes: dict[str, str]):
        super().__init__(f"task {task_name} failed: {outcomes}")
        self.outcomes = outcomes


def daily_tasks(source: DataFrame, as_of: date) -> Tasks:
    """Return the daily tasks in execution order. They exchange data only through tables."""
    return {
        "extract": partial(run_extract, source=source),
        "transform": run_transform,
        "visualize": partial(run_visualize, as_of=as_of),
    }


def run_job(
    warehouse: Warehouse, tasks: Tasks, *, resume: bool = False, only: str | None = None
) -> dict[str, str]:
    """Run the tasks in order and return each task's outcome: success or skipped.

    ``resume`` skips tasks already completed in this execution, even by another process;
    ``only`` runs a single task. A task error raises :class:`JobFailed`, with that task marked
    as failed and downstream tasks as blocked.
    """
    if only is not None and only not in tasks:
        raise ValueError(f"{only!r} is none of the tasks {list(tasks)}")
    spark = warehouse.spark
    state_path = f"{reports.execution_folder(warehouse)}/finished.json"
    finished = (
        json.loads(files.read_text(spark, state_path))
        if files.exists(spark, state_path)
        else []
    )

    task_names = list(tasks)
    outcomes = dict.fromkeys(task_names, "blocked")
    for index, name in enumerate(task_names):
        if only not in (None, name) or (resume and name in finished):
            outcomes[name] = "skipped"
            continue
        if set(finished) & set(task_names[index:]):
            # Rerunning a task invalidates its previous results and those of downstream tasks.
            finished = [
                task_name for task_name in finished if task_name in task_names[:index]
            ]
            files.write_text(spark, state_path, json.dumps(finished))
        try:
            tasks[name](warehouse)
        except Exception as error:
            raise JobFailed(name, outcomes | {name: "failed"}) from error
        finished.append(name)
        files.write_text(spark, state_path, json.dumps(finished))
        outcomes[name] = "success"
    return outcomes


def read_task_reports(warehouse: Warehouse, task_names: list[str]) -> DataFrame:
    """Read the stored daily task reports as one row of counts and metrics per task."""
    paths = [reports.report_path(warehouse, name) for name in task_names]
    counts = [
        coalesce(name, "records_extracted").alias(name)
        for name in ("records_input", "records_output")
    ]
    # Take the task name from the file name: a scheduler that runs the whole job as one task
    # writes its own task name into every report.
    task_name = substring_index("_metadata.file_name", ".", 1).alias("task_name")
    context = task_name, "status", "execution_id", "job_name", "environment"
    return warehouse.spark.read.json(paths, _REPORT_SCHEMA).select(
        *context, *counts, "metrics.*"
    )


def audit_outputs(warehouse: Warehouse) -> dict[str, dict[str, int]]:
    """Compute ``stored_rows`` and ``stored_orders`` from each existing daily task output."""
    outputs = {}
    if warehouse.exists(RAW_TRANSACTIONS):
        outputs["extract"] = warehouse.read(RAW_TRANSACTIONS).select("orders")
    if warehouse.exists(SALES_SUMMARY):
        outputs["transform"] = (
            warehouse.read(SALES_SUMMARY).select("total_orders").toDF("orders")
        )
    if documents.is_published(warehouse, SALES_DASHBOARD):
        table = documents.read_charts(warehouse, SALES_DASHBOARD).filter(
            col("type") == "table"
        )
        data = from_json("chart_json", "data array<struct<orders bigint>>")["data"]
        outputs["visualize"] = table.select(inline(data))
    aggs = count("*").alias("stored_rows"), zeroifnull(F.sum("orders")).alias(
        "stored_orders"
    )
    return {name: df.agg(*aggs).first().asDict() for name, df in outputs.items()}


def daily_etl_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the full daily job and return one report per task."""
    warehouse = warehouse or Warehouse.temporary(spark)
    tasks = daily_tasks(read_transactions(spark, data_dir), as_of)
    run_job(warehouse, tasks)
    return read_task_reports(warehouse, list(tasks))


def daily_etl_resume(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Run a recovery drill: fail the transform, resume the job, then rerun only visualize.

    Returns each task's outcome per attempt, with the stored row and order counts after it.
    """
    warehouse = Warehouse.temporary(spark)
    tasks = daily_tasks(read_transactions(spark, data_dir), as_of)
    attempts = [
        _run_until_transform,
        partial(run_job, resume=True),
        partial(run_job, only="visualize"),
    ]
    defaults = {"stored_rows": None, "stored_orders": None}
    records = []
    for number, attempt in enumerate(attempts, start=1):
        outcomes, counts = attempt(warehouse, tasks), audit_outputs(warehouse)
        records += [
            {
                "attempt": number,
                "task_name": name,
                "outcome": outcome,
                **counts.get(name, defaults),
            }
            for name, outcome in outcomes.items()
        ]
    return spark.createDataFrame(pa.Table.from_pylist(records), _RECOVERY_DRILL_SCHEMA)


def _run_until_transform(warehouse: Warehouse, tasks: Tasks) -> dict[str, str]:
    injected_error = InterruptedError("the recovery drill broke off the transform")

    def inject_failure(_: Warehouse) -> None:
        raise injected_error

    try:
        return run_job(warehouse, {**tasks, "transform": inject_failure})
    except JobFailed as failure:
        if failure.__cause__ is not injected_error:
            raise
        return failure.outcomes
