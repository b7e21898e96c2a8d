"""Hourly cluster usage and cost."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    struct,
    when,
)

from tillroll.context import DEFAULT_ENVIRONMENT
from tillroll.functions import days
from tillroll.sources.tables import read_table

_EPOCH = datetime(1970, 1, 1)
_MICROS_PER_SECOND = 10**6
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_HOURS_PER_CHUNK = 10_000


def aggregate_hourly_usage(runs: DataFrame) -> DataFrame:
    """Aggregate active runs, peak concurrency, runtime and cost per environment and hour.

    Only finished runs are included. Runs are split at hour boundaries, with cost prorated by
    duration. Each interval falls within one hour, so peak concurrency needs only a running sum
    over that hour's distinct timestamps.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    interval_start = greatest(start, hour)
    interval_end = least(end, hour + _MICROS_PER_HOUR)
    cost = when(F.abs("cost_usd") < float("inf"), col("cost_usd")).otherwise(0.0)

    def build_event(event_time: Column, delta: int, duration: Column) -> Column:
        prorated_cost = cost * (duration / (end - start))
        fields = {
            "moment": event_time,
            "change": lit(delta),
            "busy": duration,
            "cost": prorated_cost,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    events = array(
        build_event(interval_start, 1, interval_end - interval_start),
        build_event(interval_end, -1, lit(0).cast("bigint")),
    )
    hour_window = Window.partitionBy("environment", "hour").orderBy("moment")
    hour_start = days.timestamp(_EPOCH) + make_dt_interval(
        hours=(hour / _MICROS_PER_HOUR).cast("int")
    )
    return (
        _explode_hours(runs)
        .select("environment", "hour", inline(events))
        .groupBy("environment", "hour", "moment")
        .agg(
            count_if(col("change") > 0).alias("starts"),
            *[F.sum(name).alias(name) for name in ("change", "busy", "cost")],
        )
        .withColumn("running", F.sum("change").over(hour_window))
        .groupBy("environment", "hour")
        .agg(
            hour_start.alias("hour_start"),
            F.sum("starts").alias("active_runs"),
            F.max("running").alias("peak_runs"),
            (F.sum("busy") / _MICROS_PER_SECOND).alias("busy_seconds"),
            F.sum("cost").alias("cost_usd"),
        )
        .drop("hour")
    )


def _explode_hours(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per ``hour`` it overlaps, with times in epoch microseconds."""

    def to_epoch_micros(time_column: str) -> Column:
        seconds = days.seconds_between(days.timestamp(_EPOCH), col(time_column))
        return (seconds * _MICROS_PER_SECOND).cast("bigint")

    start = col("start")
    inclusive_end = col("end") - 1
    chunk_size = lit(_HOURS_PER_CHUNK * _MICROS_PER_HOUR)
    hours = sequence(
        "lot", least(inclusive_end, col("lot") + chunk_size - 1), lit(_MICROS_PER_HOUR)
    )
    return (
        runs.filter(col("finished_at") > col("started_at"))
        .select(
            "run_id",
            coalesce("environment", lit(DEFAULT_ENVIRONMENT)).alias("environment"),
            to_epoch_micros("started_at").alias("start"),
            to_epoch_micros("finished_at").alias("end"),
            "cost_usd",
        )
        .distinct()
        # Explode into chunks first, so a run with a mistyped year does not create one huge array.
        .withColumn(
            "lot",
            explode(
                sequence(
                    start - pmod(start, lit(_MICROS_PER_HOUR)),
                    inclusive_end,
                    chunk_size,
                )
            ),
        )
        .withColumn("hour", explode(hours))
    )


def hourly_compute_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report task concurrency, runtime and cost by hour."""
    return aggregate_hourly_usage(read_table(spark, data_dir, "task_runs"))
