"""Command-line interface for running scheduled or ad hoc jobs against a warehouse."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tillroll.jobs import JOBS, STREAMS
from tillroll.plans.archive import run_archiving
from tillroll.plans.backfill import run_backfill
from tillroll.plans.catalog_loads import TableCatalog, run_catalog_load
from tillroll.plans.custom_task import run_task
from tillroll.plans.daily import daily_tasks, run_job
from tillroll.plans.extract import read_arrivals, run_incremental
from tillroll.session import build_session
from tillroll.sources.tables import read_transactions, stream_table
from tillroll.storage import documents, reports
from tillroll.storage.warehouse import Warehouse

_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result as JSON."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    warehouse = Warehouse(spark, options.warehouse, options.env, options.catalog_prefix)
    print(reports.to_json(options.run(warehouse, options)))


def _daily(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Extract, transform and visualize."""
    tasks = daily_tasks(read_transactions(warehouse.spark, options.data), options.as_of)
    return run_job(warehouse, tasks, resume=options.resume, only=options.only)


def _incremental(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Load the records that arrived on the previous day."""
    source = read_arrivals(warehouse.spark, options.data, options.as_of)
    return run_incremental(warehouse, source, options.as_of)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Backfill summaries for past sales dates that are still pending."""
    source = read_transactions(warehouse.spark, options.data)
    return run_backfill(
        warehouse, source, options.first_day, options.last_day, steps=options.steps
    )


def _archive(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Archive incrementally loaded data older than the retention period."""
    return run_archiving(warehouse, options.as_of, options.keep_days)


def _catalog(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Replace the transactions and their summary in a table catalog."""
    with warehouse.context.applied_to(warehouse.spark):
        catalog = TableCatalog(warehouse.spark, options.catalog, warehouse.root)
        run_catalog_load(catalog, read_transactions(warehouse.spark, options.data))
    return reports.emit(warehouse, "catalog_load", catalog=catalog.name)


def _document(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Show the document published at an address."""
    return json.loads(
        documents.read_current_document(warehouse, options.address).first()[0]
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Run a streaming query, resuming from its last checkpoint."""
    start_query, *tables = STREAMS[options.stream]
    sources = [stream_table(warehouse.spark, options.data, table) for table in tables]
    start_query(warehouse, *sources, interval=options.interval).awaitTermination()
    return {"status": "success", "stream": options.stream}


def _task(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Run a custom task function from a file or module."""
    task_spec = options.function, options.entrypoint, options.args
    name = options.name or options.entrypoint
    return run_task(
        warehouse, name, *task_spec, viz_id=options.viz_id, table=options.into
    )


def _run(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Run a load or report job by name."""
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    kwargs = {"warehouse": warehouse} if "warehouse" in parameters else {}
    for name, text in options.set:
        default = parameters[name].default if name in parameters else None
        if not isinstance(default, date | int | float | str):
            raise SystemExit(f"{options.job} has no parameter {name} that can be set")
        convert = (
            type(default).fromisoformat if isinstance(default, date) else type(default)
        )
        kwargs[name] = convert(text)
    return _output_result(
        warehouse, job(warehouse.spark, options.data, **kwargs), options.into
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> dict:
    """Query the stored tables of an environment."""
    warehouse.attach()
    return _output_result(
        warehouse, warehouse.spark.sql(options.statement), options.into
    )


def _output_result(warehouse: Warehouse, result: DataFrame, table: str | None) -> dict:
    if table:
        return {"table": table, "records_output": warehouse.replace(table, result)}
    return {
        "first_rows": [row.asDict(recursive=True) for row in result.take(_PREVIEW_ROWS)]
    }


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _format_job_list() -> str:
    descriptions = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }
    return "jobs:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in descriptions.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Daily sales reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    now = datetime.now(UTC)
    setting_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_setting,
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Callable, reads_data: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=handler)
        if reads_data:
            sub.add_argument(
                "--data", required=True, help="folder of the source tables"
            )
        sub.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        sub.add_argument("--env", help="environment (default: that of the run context)")
        sub.add_argument(
            "--catalog-prefix", default="", help="for the namespaces in the catalog"
        )
        sub.add_argument("--master", help="Spark master, when not run by spark-submit")
        sub.add_argument("--conf", **setting_kwargs, help="a Spark setting")
        return sub

    daily = add_command("daily", _daily)
    daily.add_argument("--as-of", type=date.fromisoformat, default=now.date())
    mode_group = daily.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="skip this execution's finished tasks"
    )
    mode_group.add_argument("--only", choices=["extract", "transform", "visualize"])

    incremental = add_command("incremental", _incremental)
    incremental.add_argument("--as-of", type=datetime.fromisoformat, default=now)

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    backfill.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    backfill.add_argument(
        "--steps", type=int, default=1, help="parts that are stored one by one"
    )

    archive = add_command("archive", _archive, reads_data=False)
    archive.add_argument("--as-of", type=date.fromisoformat, default=now.date())
    archive.add_argument("--keep-days", type=int, default=90)

    catalog = add_command("catalog", _catalog)
    catalog.add_argument(
        "--catalog", help="a configured catalog (default: the current one)"
    )

    document = add_command("document", _document, reads_data=False)
    document.add_argument("address", help="/v/<repo id>/<environment>/<viz id>")

    stream = add_command("stream", _stream)
    stream.add_argument("stream", choices=list(STREAMS))
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )

    task = add_command("task", _task, reads_data=False)
    task.add_argument("function", help="Python file or module name")
    task.add_argument(
        "args", nargs="*", help="passed to the function after the session"
    )
    task.add_argument("--entrypoint", default="main")
    task.add_argument(
        "--name", help="of the task's report and table (default: the entry point)"
    )
    output_group = task.add_mutually_exclusive_group()
    output_group.add_argument("--viz-id", help="publish the result under this name")
    output_group.add_argument(
        "--into", metavar="TABLE", help="the table that the result replaces"
    )

    run = add_command("run", _run)
    run.epilog = _format_job_list()
    run.add_argument(
        "job", choices=list(JOBS), metavar="job", help="one of the jobs below"
    )
    run.add_argument(
        "--set",
        **setting_kwargs,
        help="a parameter of the job, such as cutoff=2024-12-04",
    )

    sql = add_command("sql", _sql, reads_data=False)
    sql.add_argument("statement")
    for sub in (run, sql):
        sub.add_argument(
            "--into", metavar="TABLE", help="store the result instead of a preview"
        )
    return parser
