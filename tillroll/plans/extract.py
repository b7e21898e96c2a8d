"""The extract task: load source transactions into the warehouse unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.extraction import ExtractionWindow
from tillroll.sources.tables import (
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    read_transactions,
    table_path,
)
from tillroll.sources.time_ranges import read_window
from tillroll.storage import reports
from tillroll.storage.warehouse import Warehouse

RAW_TRANSACTIONS = "sales.raw_transactions"
DAILY_TRANSACTIONS = "sales.daily_transactions"

_ARRIVAL_COLUMNS = (*TRANSACTION_COLUMNS, "received_at")
# Three nightly runs, plus an afternoon rerun of the second.
_RUN_TIMES = (
    datetime(2024, 11, 29, 2),
    datetime(2024, 11, 30, 2),
    datetime(2024, 12, 1, 2),
    datetime(2024, 11, 30, 17, 45),
)


def run_extract(
    warehouse: Warehouse,
    source: DataFrame,
    source_table: str = "raw_transactions",
    dataset: str = "sales_data",
) -> reports.Report:
    """Overwrite ``sales.<source_table>`` with all source rows. ``dataset`` labels the report."""
    warehouse.create_namespaces()
    table = f"sales.{source_table}"
    count = warehouse.replace(table, source.select(*TRANSACTION_COLUMNS))
    return reports.emit(
        warehouse, "extract", records_extracted=count, table=table, dataset=dataset
    )


def read_arrivals(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Read the extraction window for :func:`run_incremental` without scanning the full feed."""
    window = ExtractionWindow.before(as_of)
    return read_window(spark, data_dir, "raw_transactions", "received_at", window)


def run_incremental(
    warehouse: Warehouse, source: DataFrame, as_of: datetime
) -> reports.Report:
    """Load the rows received on the day before ``as_of`` into that ``load_day`` partition.

    The partition is overwritten, so reruns are idempotent.
    """
    window = ExtractionWindow.before(as_of)
    batch_df = window.cut(source, "received_at").select(*_ARRIVAL_COLUMNS)
    count = warehouse.replace_partition(
        DAILY_TRANSACTIONS, batch_df, "load_day", window.start.date()
    )
    report_fields = {
        "records_extracted": count,
        "table": DAILY_TRANSACTIONS,
        **window.bounds(),
    }
    return reports.emit(warehouse, f"extract_{window.start:%Y_%m_%d}", **report_fields)


def link_transactions(warehouse: Warehouse, data_dir: str) -> None:
    """Register the feed in ``data_dir`` as the raw transactions table without copying it."""
    warehouse.link(
        RAW_TRANSACTIONS, table_path(data_dir, "raw_transactions"), TRANSACTION_SCHEMA
    )


def extract_transactions(
    spark: SparkSession,
    data_dir: str,
    source_table: str = "raw_transactions",
    dataset: str = "sales_data",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the extract task and return its output table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    report = run_extract(
        warehouse, read_transactions(spark, data_dir), source_table, dataset
    )
    return warehouse.read(report["table"])


def incremental_day_load(
    spark: SparkSession, data_dir: str, run_times: tuple[datetime, ...] = _RUN_TIMES
) -> DataFrame:
    """Run the incremental extract for each run time and return the table partitioned by day."""
    warehouse = Warehouse.temporary(spark)
    for as_of in run_times:
        run_incremental(warehouse, read_arrivals(spark, data_dir, as_of), as_of)
    return warehouse.read(DAILY_TRANSACTIONS).select("load_day", *_ARRIVAL_COLUMNS)


def extract_window(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 1, 16, 2)
) -> DataFrame:
    """Return the events from the day before ``as_of``, with the window bounds as columns."""
    window = ExtractionWindow.before(as_of)
    events = read_window(spark, data_dir, "events", "ts", window)
    return events.withColumns(
        {name: lit(bound) for name, bound in window.bounds().items()}
    )
