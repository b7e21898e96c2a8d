"""Task run reports, logged as JSON and stored alongside the tables."""

import json
import logging
from decimal import Decimal
from typing import Any

from tillroll.storage import files
from tillroll.storage.warehouse import Warehouse

Report = dict[str, Any]

_log = logging.getLogger(__name__)


def to_json(value: Any, allow_nan: bool = True) -> str:
    """Serialize to JSON, with decimals as numbers and dates or other unsupported types as strings."""

    def json_default(obj: Any) -> float | str:
        return float(obj) if isinstance(obj, Decimal) else str(obj)

    return json.dumps(value, allow_nan=allow_nan, default=json_default)


def execution_folder(warehouse: Warehouse) -> str:
    """Return the directory that stores the current execution's reports and progress."""
    names = warehouse.context.job_name, warehouse.context.execution_id
    return "/".join([warehouse.folder, "runs", *map(files.safe_name, names)])


def report_path(warehouse: Warehouse, task_name: str) -> str:
    """Return the path of the task's latest report in the current execution."""
    return f"{execution_folder(warehouse)}/reports/{files.safe_name(task_name)}.json"


def emit(warehouse: Warehouse, task_name: str, **metrics: Any) -> Report:
    """Log, store and return the report for a successful task."""
    context = warehouse.context
    report_json = to_json(
        {
            "status": "success",
            **metrics,
            "execution_id": context.execution_id,
            "job_name": context.job_name,
            "task_name": context.task_name or task_name,
            "environment": context.environment,
        }
    )
    files.write_text(warehouse.spark, report_path(warehouse, task_name), report_json)
    _log.info("%s", report_json)
    return json.loads(report_json)
