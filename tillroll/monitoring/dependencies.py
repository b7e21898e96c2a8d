"""Task dependency analysis for scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    when,
)

from tillroll.monitoring.reliability import summarize_task_outcomes
from tillroll.operators.graphs import compute_dependency_levels, find_nearest_starts
from tillroll.operators.joins import salted_join
from tillroll.sources.tables import read_table
from tillroll.storage import scratch

_JOB_KEYS = ("repo_id", "job_name")


def build_dependency_edges(definitions: DataFrame) -> DataFrame:
    """Build each job's edge list from task (``node``) to dependency (``needs``).

    Every task also gets one row where ``needs`` is null.
    """
    dependencies = coalesce("depends_on", array())
    dependency = explode(array_append(dependencies, lit(None).cast("string"))).alias(
        "needs"
    )
    return definitions.select(
        *_JOB_KEYS, col("task_name").alias("node"), dependency
    ).distinct()


def audit_definitions(definitions: DataFrame) -> DataFrame:
    """Return each task's dependency level, or flag it as blocked by a cycle or unknown dependency."""
    problem = when(col("needs_unknown"), "unknown_dependency").when(
        isnull("level"), "cycle"
    )
    return compute_dependency_levels(
        build_dependency_edges(definitions), _JOB_KEYS
    ).select(
        *_JOB_KEYS,
        col("node").alias("task_name"),
        col("need_count").alias("dependency_count"),
        "level",
        problem.alias("problem"),
    )


def find_tasks_to_rerun(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Find tasks that failed and never succeeded in each execution, plus all downstream tasks.

    ``cause`` is the nearest failed task, and ``distance`` is the number of hops from it.
    """
    failed_tasks = scratch.materialize(
        summarize_task_outcomes(runs)
        .filter(col("has_failed") & ~col("has_succeeded"))
        .select(*_JOB_KEYS, "execution_id", col("task_name").alias("node"))
    )
    affected_tasks = find_nearest_starts(
        build_dependency_edges(definitions), failed_tasks, _JOB_KEYS
    )
    return affected_tasks.withColumnsRenamed({"node": "task_name", "start": "cause"})


def find_early_starts(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Find each ``dependency`` that had not succeeded when its task started, per execution.

    Dependencies absent from the execution are ignored, since a task may be run on its own.
    """
    outcomes = scratch.materialize(summarize_task_outcomes(runs))
    edges = build_dependency_edges(definitions).toDF(
        *_JOB_KEYS, "task_name", "dependency"
    )
    dependencies = outcomes.select(
        *_JOB_KEYS,
        "execution_id",
        col("task_name").alias("dependency"),
        "has_succeeded",
        col("succeeded_at").alias("dependency_succeeded_at"),
    )
    started_at = col("started_at")
    ready_at = col("dependency_succeeded_at")
    task_starts = outcomes.select(*_JOB_KEYS, "execution_id", "task_name", started_at)
    non_self_edges = edges.filter(col("dependency") != col("task_name"))
    return (
        salted_join(
            task_starts,
            non_self_edges,
            [*_JOB_KEYS, "task_name"],
            spread_by="execution_id",
        )
        .join(dependencies, [*_JOB_KEYS, "execution_id", "dependency"])
        .filter(~col("has_succeeded") | (ready_at > started_at))
        .select(
            *_JOB_KEYS, "execution_id", "task_name", "dependency", started_at, ready_at
        )
    )


def task_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all job definitions for task order, cycles and unknown dependencies."""
    return audit_definitions(read_table(spark, data_dir, "task_definitions"))


def failed_task_rerun_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks to rerun for each execution with unresolved failures."""
    runs = read_table(spark, data_dir, "task_runs")
    return find_tasks_to_rerun(runs, read_table(spark, data_dir, "task_definitions"))


def premature_task_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks that started before their input was ready and may have read stale data."""
    runs = read_table(spark, data_dir, "task_runs")
    return find_early_starts(runs, read_table(spark, data_dir, "task_definitions"))
