"""Spark session setup for standalone job runs, and configuration helpers."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Each size is about a million transactions or keys, which take 100 to 300 MB of memory to group.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            # Split skewed join partitions even if a downstream aggregation needs an extra shuffle.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(scan: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so a larger ``scan`` gets more tasks, not larger ones.

    Use this when grouping by high-cardinality keys. Each task then holds nearly all of its input in
    memory, at 10 to 20 times the compressed size Spark uses to plan file and shuffle partitions.
    Smaller sizes already set on the session are kept, and a Parquet row group is never split.
    """
    spark = scan.sparkSession
    partition_sizes = {
        key: min(size, spark.conf.get(key, size), key=_parse_byte_size)
        for key, size in _SMALL_TASK_BYTES.items()
    }
    with temporary_settings(spark, partition_sizes):
        num_partitions = max(
            scan.rdd.getNumPartitions(), int(spark.conf.get(_SHUFFLE_PARTITIONS))
        )
        with temporary_settings(spark, {_SHUFFLE_PARTITIONS: str(num_partitions)}):
            yield


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or -1 if auto-broadcast is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return -1 if "-" in threshold else _parse_byte_size(threshold)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
