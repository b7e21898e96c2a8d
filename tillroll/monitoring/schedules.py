"""Detect missed runs by comparing job executions with their schedules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    date_sub,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    max_by,
    months_between,
    sequence,
    trunc,
)

from tillroll.functions import cron
from tillroll.sources.tables import read_table

_JOB_KEYS = ("repo_id", "job_name")


def get_due_days(
    schedules: DataFrame, as_of: date, except_on: DataFrame | None = None
) -> DataFrame:
    """Return each ``day`` before ``as_of`` on which a job was due, with the ``schedule`` in effect.

    Job and ``day`` pairs in ``except_on`` are excluded. They are joined by month, before months
    are exploded into days, to avoid shuffling one row per day.
    """
    months = _split_by_month(_get_schedule_periods(schedules, as_of))
    day_filter = cron.is_due(col("parsed"), col("day"))
    if except_on is not None:
        months = months.join(
            _build_day_bitmasks(except_on), [*_JOB_KEYS, "month"], "left"
        )
        day_filter &= bit_get(coalesce("day_flags", lit(0)), dayofmonth("day")) == 0
    return (
        months.withColumn("day", explode(sequence("first_day", "last_day")))
        .filter(day_filter)
        .select(*_JOB_KEYS, "day", "schedule")
    )


def _get_schedule_periods(schedules: DataFrame, as_of: date) -> DataFrame:
    """Return valid schedules in effect before ``as_of``, adding ``parsed`` and ``last_day``.

    Only the latest edit per day is kept, so each job's window has at most one row per day.
    """
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*_JOB_KEYS).orderBy("valid_from")
    )
    return (
        schedules.filter(col("valid_from") < lit(as_of))
        .groupBy(*_JOB_KEYS, "valid_from")
        .agg(max_by("schedule", "schedule_id").alias("schedule"))
        .withColumn("last_day", date_sub(coalesce(next_valid_from, lit(as_of)), 1))
        .withColumn(
            "parsed", explode(array_compact(array(cron.parse(col("schedule")))))
        )
        .withColumn("parsed", col("parsed").dropFields("minute", "hour"))
    )


def _split_by_month(periods: DataFrame) -> DataFrame:
    """Split each period into one row per ``month``, spanning ``first_day`` to ``last_day``."""
    first_month = trunc("valid_from", "month")
    max_offset = months_between(trunc("last_day", "month"), first_month).cast("int")
    return (
        periods.withColumn("offset", explode(sequence(lit(0), max_offset)))
        .withColumn("month", add_months(first_month, "offset"))
        .withColumn("first_day", greatest("valid_from", "month"))
        .withColumn("last_day", least("last_day", last_day("month")))
    )


def _build_day_bitmasks(job_days: DataFrame) -> DataFrame:
    """Build a ``day_flags`` bitmask per job and ``month``, with bit n set if day n is present.

    This keeps one integer per group, whereas ``collect_set`` would sort all rows in a Spark task.
    """
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), dayofmonth("day"))
    month = trunc("day", "month").alias("month")
    return job_days.groupBy(*_JOB_KEYS, month).agg(bit_or(day_bit).alias("day_flags"))


def find_missed_days(
    schedules: DataFrame, executions: DataFrame, as_of: date
) -> DataFrame:
    """Find due days with no production run. Manual and failed executions also count as runs."""
    prod_executions = executions.filter(col("environment") == "production")
    run_days = prod_executions.select(
        *_JOB_KEYS, col("started_at").cast("date").alias("day")
    )
    return get_due_days(schedules, as_of, except_on=run_days).withColumnRenamed(
        "day", "missed_day"
    )


def missed_scheduled_runs(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the days before ``as_of`` on which a scheduled job was due but did not run."""
    schedules = read_table(spark, data_dir, "job_schedules")
    return find_missed_days(
        schedules, read_table(spark, data_dir, "job_executions"), as_of
    )
