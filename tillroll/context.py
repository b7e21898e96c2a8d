"""Run context identifying the job and execution that a task belongs to."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Defaults used when no scheduler provides a value.
DEFAULT_EXECUTION_ID = "local-run"
DEFAULT_JOB_NAME = "daily_etl"
DEFAULT_ENVIRONMENT = "development"
DEFAULT_REPO_ID = "0"

# The Spark config key that a scheduler sets for each context field.
_SPARK_CONF_KEYS = {
    "execution_id": "spark.workflow.executionId",
    "job_name": "spark.workflow.pipelineName",
    "task_name": "spark.workflow.taskName",
    "environment": "spark.workflow.environment",
    "repo_id": "spark.workflow.repoId",
}


@dataclass(frozen=True)
class RunContext:
    """Identifiers used for a run's stored output and reports."""

    execution_id: str = DEFAULT_EXECUTION_ID
    job_name: str = DEFAULT_JOB_NAME
    task_name: str | None = None
    environment: str = DEFAULT_ENVIRONMENT
    repo_id: str = DEFAULT_REPO_ID

    @classmethod
    def of(cls, spark: SparkSession) -> "RunContext":
        """Read the context from the Spark session config."""
        values = {
            field: spark.conf.get(key, None) for field, key in _SPARK_CONF_KEYS.items()
        }
        return cls(**{field: value for field, value in values.items() if value})

    @contextmanager
    def applied_to(self, spark: SparkSession) -> Iterator[None]:
        """Temporarily apply this context to ``spark.conf`` and ``sparkContext.getConf()``."""
        previous_conf = {
            key: spark.conf.get(key, None) for key in _SPARK_CONF_KEYS.values()
        }
        _configure(
            spark,
            {key: getattr(self, field) for field, key in _SPARK_CONF_KEYS.items()},
        )
        try:
            yield
        finally:
            _configure(spark, previous_conf)


def _configure(spark: SparkSession, settings: dict[str, str | None]) -> None:
    app_conf = spark.sparkContext._jsc.sc().conf()
    for key, value in settings.items():
        if value is None:
            app_conf.remove(key)
            spark.conf.unset(key)
        else:
            app_conf.set(key, value)
            spark.conf.set(key, value)
