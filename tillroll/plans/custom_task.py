"""Run a user-defined task function against the tables of one environment."""

import importlib
import runpy
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.extract import link_transactions
from tillroll.plans.publishing import run_publication
from tillroll.storage import reports
from tillroll.storage.warehouse import Warehouse


def load_task(function: str, entrypoint: str = "main") -> Callable:
    """Load the ``entrypoint`` function from a Python file (``*.py``) or an importable module."""
    is_file = function.endswith(".py")
    namespace = (
        runpy.run_path(function) if is_file else vars(importlib.import_module(function))
    )
    if not callable(namespace.get(entrypoint)):
        raise LookupError(f"{function} has no function {entrypoint}")
    return namespace[entrypoint]


def run_task(
    warehouse: Warehouse,
    task_name: str,
    function: str,
    entrypoint: str = "main",
    args: Sequence[str] = (),
    viz_id: str | None = None,
    table: str | None = None,
) -> reports.Report:
    """Call ``entrypoint(spark, *args)`` in a session with the warehouse's tables and context.

    If ``viz_id`` is set, the result is validated and published by :func:`run_publication`.
    Otherwise, a DataFrame result overwrites ``table`` (default ``analytics.<task_name>``). For a
    dict result, each DataFrame overwrites the table named by its key. Any other values are
    included in the report.
    """
    task = load_task(function, entrypoint)
    warehouse.attach()
    context = replace(
        warehouse.context, task_name=warehouse.context.task_name or task_name
    )
    with context.applied_to(warehouse.spark):
        result = task(warehouse.spark, *args)
    if viz_id is not None:
        return run_publication(warehouse, task_name, viz_id, result)
    if isinstance(result, DataFrame):
        table = table or f"analytics.{task_name}"
        count = warehouse.replace(table, result)
        return reports.emit(warehouse, task_name, records_output=count, table=table)
    entries = result.items() if isinstance(result, dict) else ()
    if output_dfs := {
        name: value for name, value in entries if isinstance(value, DataFrame)
    }:
        counts = {name: warehouse.replace(name, df) for name, df in output_dfs.items()}
        other_values = {
            name: value for name, value in entries if name not in output_dfs
        }
        return reports.emit(warehouse, task_name, tables=counts, result=other_values)
    return reports.emit(warehouse, task_name, result=result)


def custom_task_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three example refund tasks and return the table written by the first.

    The second reads that table and reports its totals, and the third publishes a chart of it.
    """
    warehouse = Warehouse.temporary(spark)
    module = "tillroll.examples.refunds"
    link_transactions(warehouse, data_dir)
    table = run_task(warehouse, "refunds", module, args=["region", "category"])["table"]
    run_task(warehouse, "refund_totals", module, "totals", [table])
    run_task(
        warehouse, "refund_chart", module, "chart", [table, "region"], viz_id="refunds"
    )
    return warehouse.read(table)
