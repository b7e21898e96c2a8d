"""Schemas and readers for the source tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

# The fields of a source transaction, mapped to their Spark types.
TRANSACTION_FIELDS = {
    "id": "bigint",
    "date": "string",
    "region": "string",
    "category": "string",
    "orders": "bigint",
    "revenue": "double",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_FIELDS)
VALUE_COLUMNS = TRANSACTION_COLUMNS[1:]
TRANSACTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSACTION_FIELDS.items()
)

SCHEMAS = {
    "raw_transactions": f"{TRANSACTION_SCHEMA}, received_at timestamp_ntz",
    "transaction_changes": (
        f"change_id bigint, changed_at timestamp_ntz, change_type string, {TRANSACTION_SCHEMA}"
    ),
    "export_lines": (
        "line_id bigint, file_name string, line_no int, file_format string, layout int,"
        " line_text string"
    ),
    "category_tree": "category string, parent_category string",
    "task_definitions": (
        "task_id bigint, repo_id bigint, job_name string, schedule string, task_name string,"
        " function_path string, entrypoint string, args array<string>, depends_on array<string>,"
        " viz_id string"
    ),
    "task_runs": (
        "run_id bigint, repo_id bigint, execution_id string, job_name string, task_name string,"
        " environment string, started_at timestamp_ntz, finished_at timestamp_ntz, status string,"
        " cost_usd double, result_text string"
    ),
    "chart_payloads": (
        "publish_id bigint, repo_id bigint, environment string, viz_id string,"
        " published_at timestamp_ntz, payload string"
    ),
    "job_schedules": (
        "schedule_id bigint, repo_id bigint, job_name string, valid_from date, schedule string"
    ),
    "job_executions": (
        "execution_no bigint, repo_id bigint, job_name string, environment string,"
        " started_by string, started_at timestamp_ntz, status string"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
        " props string"
    ),
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_extendedprice double, l_discount double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "part": "p_partkey bigint, p_type string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales feed."""
    return read_table(spark, data_dir, "raw_transactions")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = 256 * 2**30,
) -> DataFrame:
    """Read a source table as a file stream."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
    # Use a glob pattern, since the streaming file source rejects a plain path to a single file.
    return reader.schema(SCHEMAS[name]).parquet(table_path(data_dir, f"{{{name}}}"))
