"""Reports on scheduled task reliability and dashboard freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, try_divide, when

from tillroll.charts.payloads import ADDRESS_COLUMNS, is_valid_payload, with_charts
from tillroll.context import DEFAULT_ENVIRONMENT
from tillroll.functions import days
from tillroll.sources.tables import read_table

_TASK_KEYS = ["repo_id", "job_name", "task_name"]


def summarize_task_outcomes(runs: DataFrame) -> DataFrame:
    """Aggregate attempts into one row per execution and task, excluding ad hoc runs.

    ``started_at`` is the earliest start, and ``succeeded_at`` is the earliest successful finish.
    """
    succeeded = col("status") == "success"
    return (
        runs.dropna(subset=["execution_id", "job_name", "task_name"])
        .groupBy(*_TASK_KEYS, "execution_id")
        .agg(
            bool_or(col("status") == "failed").alias("has_failed"),
            bool_or(succeeded).alias("has_succeeded"),
            F.min("started_at").alias("started_at"),
            F.min(when(succeeded, col("finished_at"))).alias("succeeded_at"),
        )
    )


def compute_task_reliability(runs: DataFrame) -> DataFrame:
    """Count the executions in which each task ran cleanly, recovered on retry or only failed.

    ``failure_rate`` is ``(recovered + broken) / (clean + recovered + broken)``. ``longest_seconds``
    is the maximum time from the task's first start to its success within an execution.
    """
    failed = col("has_failed")
    succeeded = col("has_succeeded")
    duration = days.seconds_between(col("started_at"), col("succeeded_at"))
    return (
        summarize_task_outcomes(runs)
        .groupBy(*_TASK_KEYS)
        .agg(
            count("*").alias("executions"),
            count_if(succeeded & ~failed).alias("clean"),
            count_if(succeeded & failed).alias("recovered"),
            count_if(~succeeded & failed).alias("broken"),
            try_divide(count_if(failed), count_if(failed | succeeded)).alias(
                "failure_rate"
            ),
            F.max(when(duration >= 0, duration))
            .cast("double")
            .alias("longest_seconds"),
        )
    )


def find_stale_urls(
    definitions: DataFrame, runs: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Find URLs with no valid payload published since their task's last successful run started.

    ``published_at`` is the timestamp of the payload currently served, or null if there is none.
    """
    publishers = (
        definitions.dropna(subset="viz_id").select(*_TASK_KEYS, "viz_id").distinct()
    )
    latest_runs = (
        runs.filter(col("status") == "success")
        .fillna({"environment": DEFAULT_ENVIRONMENT})
        .groupBy(*_TASK_KEYS, "environment")
        .agg(F.max("started_at").alias("last_run_at"))
        .join(publishers, _TASK_KEYS)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.max("last_run_at").alias("last_run_at"))
    )
    latest_payloads = (
        with_charts(payloads)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.max(when(is_valid_payload(), col("published_at"))).alias("published_at"))
    )
    published_at = col("published_at")
    is_stale = published_at.isNull() | (published_at < col("last_run_at"))
    return latest_runs.join(latest_payloads, ADDRESS_COLUMNS, "left").filter(is_stale)


def task_reliability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each scheduled task fails and how often it recovers on retry."""
    return compute_task_reliability(read_table(spark, data_dir, "task_runs"))


def stale_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboards with stale or missing data despite a more recent successful task run."""
    tables = "task_definitions", "task_runs", "chart_payloads"
    return find_stale_urls(*[read_table(spark, data_dir, name) for name in tables])
