"""Materialize intermediate results on shared storage so they survive executor loss."""

from collections.abc import Sequence
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillroll.session import get_broadcast_threshold, temporary_settings
from tillroll.storage import files

_LOW_FOOTPRINT_SETTINGS = {
    # Delete shuffle files when a query finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held in both the JVM and the Python worker, outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_materialized_folders: WeakKeyDictionary[DataFrame, files.ManagedFolder] = (
    WeakKeyDictionary()
)


def new_folder(spark: SparkSession) -> str:
    """Return an unused path under :func:`application_folder`."""
    return f"{application_folder(spark)}/{uuid4().hex}"


def application_folder(spark: SparkSession) -> str:
    """Return the application's scratch directory on shared storage, which is deleted on exit.

    It is created under ``spark.checkpoint.dir``, or ``spark.sql.warehouse.dir`` if that is unset.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return _make_folder(spark.conf.get("spark.app.id"), shared_dir)


@cache
def _make_folder(application_id: str, shared: str) -> str:
    folder = files.ManagedFolder(SparkSession.active(), shared)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage, freeing upstream shuffle files. It also gives Spark accurate size
    statistics: a later join broadcasts the result only if it is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
    """
    spark = rows.sparkSession
    folder = files.ManagedFolder(spark, application_folder(spark))
    with temporary_settings(spark, _LOW_FOOTPRINT_SETTINGS):
        rows.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect aggregate metrics over all rows in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize the DataFrame bucketed by ``key``, so later joins on that key reuse one shuffle.

    Spark reads bucketing metadata only from the catalog, so the result is registered as an external
    table until it has been loaded. Dropping that table keeps the data files.
    """
    spark = rows.sparkSession
    folder = files.ManagedFolder(spark, application_folder(spark))
    table = f"spark_catalog.default.tillroll_scratch_{uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key)
    try:
        with temporary_settings(spark, _LOW_FOOTPRINT_SETTINGS):
            writer.saveAsTable(
                table, format="parquet", path=folder.path, compression="zstd"
            )
        materialized_df = spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a :func:`materialize` result is small enough for a broadcast join."""
    spark = df.sparkSession
    return files.total_bytes(
        spark, _materialized_folders[df].path
    ) <= get_broadcast_threshold(spark)


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union :func:`materialize` results that share a schema, using a single scan."""
    reader = dfs[0].sparkSession.read.schema(dfs[0].schema)
    return reader.parquet(*(_materialized_folders[df].path for df in dfs))


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, which must not be read afterwards."""
    for df in dfs:
        _materialized_folders.pop(df).remove()
