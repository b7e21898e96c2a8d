"""Reports on the task run log. Rows with the same ``run_id`` are duplicates and count once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from tillroll.context import DEFAULT_ENVIRONMENT, DEFAULT_EXECUTION_ID, DEFAULT_JOB_NAME
from tillroll.functions import days, json_values
from tillroll.sources.tables import read_table

_METRIC_TYPES = {
    "total_revenue": "double",
    "total_orders": "bigint",
    "unique_regions": "bigint",
}


def _report_field(name: str, spark_type: str = "bigint") -> Column:
    return json_values.as_type(json_values.field(col("report"), name), spark_type)


def parse_reports(runs: DataFrame) -> DataFrame:
    """Parse JSON reports of successful extracts and transforms into columns, with run context."""
    kind = when(_report_field("records_extracted").isNotNull(), "extract").when(
        _report_field("records_input").isNotNull(), "transform"
    )
    context_defaults = {
        "execution_id": lit(DEFAULT_EXECUTION_ID),
        "job_name": lit(DEFAULT_JOB_NAME),
        "task_name": col("kind"),
        "environment": lit(DEFAULT_ENVIRONMENT),
    }

    def extract_metric(name: str, spark_type: str) -> Column:
        value = json_values.field(json_values.field(col("report"), "metrics"), name)
        default = when(col("kind") == "transform", 0)
        return coalesce(json_values.as_type(value, spark_type), default).alias(name)

    return (
        json_values.with_parsed(
            runs.filter(col("status") == "success"), "result_text", "report"
        )
        .withColumn("kind", kind)
        .filter(col("kind").isNotNull())
        .select(
            "run_id",
            "repo_id",
            "kind",
            *[
                coalesce(name, default).alias(name)
                for name, default in context_defaults.items()
            ],
            _report_field("records_extracted").alias("records_extracted"),
            _report_field("table", "string").alias("table_name"),
            _report_field("records_input").alias("records_input"),
            _report_field("records_output").alias("records_output"),
            *[
                extract_metric(name, spark_type)
                for name, spark_type in _METRIC_TYPES.items()
            ],
        )
        .distinct()
    )


def reconcile_row_counts(runs: DataFrame) -> DataFrame:
    """Check whether each execution's last transform read as many rows as its last extract wrote."""
    count_fields = {"extract": "records_extracted", "transform": "records_input"}
    task = col("task_name")
    sort_key = struct("started_at", "run_id")
    successful_runs = runs.filter(
        (col("status") == "success") & task.isin(*count_fields)
    )
    latest_counts = [
        max_by(_report_field(field), when(task == name, sort_key)).alias(field)
        for name, field in count_fields.items()
    ]
    counts_match = col("difference") == 0
    match_status = (
        when(counts_match, "match").when(~counts_match, "mismatch").otherwise("unknown")
    )
    return (
        json_values.with_parsed(
            successful_runs.dropna(subset="execution_id"), "result_text", "report"
        )
        .groupBy("repo_id", "execution_id")
        .agg(*latest_counts)
        .withColumn("difference", try_subtract("records_input", "records_extracted"))
        .withColumn("verdict", match_status)
    )


def compute_execution_costs(runs: DataFrame) -> DataFrame:
    """Aggregate attempts, runtime, total cost and the cost of failed attempts per execution."""
    started_at = col("started_at")
    finished_at = col("finished_at")
    cost = col("cost_usd")
    failed = col("status") == "failed"
    duration = when(
        finished_at >= started_at, days.seconds_between(started_at, finished_at)
    )
    return (
        runs.select(
            "run_id",
            "repo_id",
            coalesce("execution_id", lit(DEFAULT_EXECUTION_ID)).alias("execution_id"),
            "task_name",
            "status",
            started_at,
            finished_at,
            when(F.abs(cost) < float("inf"), cost).alias("cost_usd"),
        )
        .distinct()
        .groupBy("repo_id", "execution_id")
        .agg(
            count("*").alias("attempts"),
            count_if(failed).alias("failed_attempts"),
            count_distinct("task_name").alias("task_count"),
            F.min(started_at).alias("first_started_at"),
            when(every(finished_at.isNotNull()), F.max(finished_at)).alias(
                "last_finished_at"
            ),
            zeroifnull(F.sum(duration)).cast("double").alias("busy_seconds"),
            zeroifnull(F.sum(cost)).alias("cost_usd"),
            zeroifnull(F.sum(when(failed, cost))).alias("failed_cost_usd"),
        )
    )


def parse_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports of all past extract and transform runs as one typed table."""
    return parse_reports(read_table(spark, data_dir, "task_runs"))


def reconcile_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every execution for rows lost between extract and transform."""
    return reconcile_row_counts(read_table(spark, data_dir, "task_runs"))


def execution_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runtime and cost of each execution."""
    return compute_execution_costs(read_table(spark, data_dir, "task_runs"))
