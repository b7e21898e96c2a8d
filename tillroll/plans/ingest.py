"""Ingest data from the other source systems: export files and the order system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillroll.sources import exports
from tillroll.sources.order_system import read_sales_feed
from tillroll.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_FIELDS, read_table
from tillroll.storage import reports
from tillroll.storage.warehouse import Warehouse

EXPORTED_TRANSACTIONS = "sales.exported_transactions"
ORDER_SYSTEM_FEED = "sales.order_system_feed"

_LINE_READERS = {"csv": exports.parse_csv_lines, "json": exports.parse_json_lines}


def get_export_tables(file_format: str) -> tuple[str, str]:
    """Return the target and quarantine table names for ``csv`` or ``json`` exports."""
    return f"sales.{file_format}_exports", f"sales.{file_format}_quarantine"


def run_export_load(
    warehouse: Warehouse, lines: DataFrame, file_format: str
) -> reports.Report:
    """Load well-formed lines of the given format as transactions and quarantine the rest."""
    target_table, quarantine_table = get_export_tables(file_format)
    malformed_text = when(col("record").isNull(), col("line_text")).alias("line_text")
    parsed_df = _LINE_READERS[file_format](lines)
    counts = warehouse.replace_split(
        parsed_df.select("line_id", "file_name", "line_no", malformed_text, "record.*"),
        when(col("line_text").isNull(), target_table).otherwise(quarantine_table),
        {
            target_table: ["line_id", "file_name", *TRANSACTION_COLUMNS],
            quarantine_table: ["line_id", "file_name", "line_no", "line_text"],
        },
    )
    stats = {
        "records_extracted": counts[target_table],
        "lines_malformed": counts[quarantine_table],
    }
    return reports.emit(warehouse, f"ingest_{file_format}", **stats, table=target_table)


def run_schema_evolution(warehouse: Warehouse, lines: DataFrame) -> None:
    """Write JSON exports in the first layout, then append later layouts with schema evolution."""
    is_old = col("layout") == exports.FIRST_LAYOUT
    old_df = exports.read_json_objects(lines.filter(is_old), TRANSACTION_FIELDS)
    new_df = exports.read_json_objects(
        lines.filter(~is_old), TRANSACTION_FIELDS | exports.ADDED_FIELDS
    )
    warehouse.replace(EXPORTED_TRANSACTIONS, old_df)
    warehouse.append(EXPORTED_TRANSACTIONS, new_df)


def _load_and_list(warehouse: Warehouse, data_dir: str, file_format: str) -> DataFrame:
    lines = read_table(warehouse.spark, data_dir, "export_lines")
    run_export_load(warehouse, lines, file_format)
    loaded_df, quarantine_df = map(warehouse.read, get_export_tables(file_format))
    malformed_df = quarantine_df.withColumn("status", lit("malformed"))
    return (
        loaded_df.withColumn("status", lit("loaded"))
        .unionByName(malformed_df, allowMissingColumns=True)
        .select("line_id", "file_name", "status", *TRANSACTION_COLUMNS)
    )


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the CSV exports and return each line with its status: loaded or malformed."""
    return _load_and_list(warehouse or Warehouse.temporary(spark), data_dir, "csv")


def ingest_json_exports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the JSON Lines exports and return each line with its status: loaded or malformed."""
    return _load_and_list(warehouse or Warehouse.temporary(spark), data_dir, "json")


def evolve_raw_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all JSON export layouts into one table with schema evolution and return it."""
    warehouse = warehouse or Warehouse.temporary(spark)
    run_schema_evolution(warehouse, read_table(spark, data_dir, "export_lines"))
    return warehouse.read(EXPORTED_TRANSACTIONS)


def star_schema_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return the order system's daily sales by region and category."""
    warehouse = warehouse or Warehouse.temporary(spark)
    count = warehouse.replace(ORDER_SYSTEM_FEED, read_sales_feed(spark, data_dir))
    reports.emit(
        warehouse, "extract_orders", records_extracted=count, table=ORDER_SYSTEM_FEED
    )
    return warehouse.read(ORDER_SYSTEM_FEED)
