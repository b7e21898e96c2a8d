"""Helpers for running this package's Python code on the executors."""

from collections.abc import Callable, Iterator
from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.storage import files
from tillroll.storage.scratch import application_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parent


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``.

    Python workers are reused across tasks, so each task releases unused Arrow memory to the OS.
    """

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there.

    If the package was imported from an archive, ``--py-files`` has already distributed it.
    """
    if _PACKAGE_DIR.is_dir():
        _ship(spark.conf.get("spark.app.id"))


@cache
def _ship(application_id: str) -> None:
    spark, buffer = SparkSession.active(), BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{application_folder(spark)}/{_PACKAGE_DIR.name}-modules.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
