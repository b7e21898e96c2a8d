"""Read a time range from a source table without a full scan.

Spark lists a ``timestamp_ntz`` predicate among its pushed filters but does not push it down to
Parquet, so a daily load would scan the whole history. This module sets the Parquet filter directly.
"""

import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.extraction import ExtractionWindow
from tillroll.sources.tables import SCHEMAS, read_table

_EPOCH = datetime(1970, 1, 1)
# The Parquet timestamp units that Spark can read.
_UNITS = (timedelta(microseconds=1), timedelta(milliseconds=1))


def read_window(
    spark: SparkSession, data_dir: str, name: str, column: str, window: ExtractionWindow
) -> DataFrame:
    """Read rows whose ``column`` falls within the window, skipping row groups that cannot match."""
    input_files = read_table(spark, data_dir, name).inputFiles()
    paths = sorted(
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in input_files
    )
    legacy_paths = set(_find_legacy_files(spark, paths, column))
    pushdown_reader = spark.read.schema(SCHEMAS[name]).options(
        **_parquet_filter_options(spark, column, window)
    )
    df = pushdown_reader.parquet(*[path for path in paths if path not in legacy_paths])
    if legacy_paths:
        df = df.union(spark.read.schema(SCHEMAS[name]).parquet(*legacy_paths))
    return window.cut(df, column)


def _find_legacy_files(
    spark: SparkSession, paths: list[str], column: str
) -> Iterator[str]:
    """Yield the files that store the column in a type Parquet cannot filter, such as INT96.

    Executors merge the footer schemas. The list is bisected recursively only on a schema conflict.
    """
    if not paths:
        return
    try:
        dtypes = spark.read.option("mergeSchema", True).parquet(*paths).dtypes
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        yield from _find_legacy_files(spark, paths[: len(paths) // 2], column)
        yield from _find_legacy_files(spark, paths[len(paths) // 2 :], column)
        return
    if (column, "timestamp_ntz") not in dtypes:
        yield from paths


def _parquet_filter_options(
    spark: SparkSession, column: str, window: ExtractionWindow
) -> dict[str, str]:
    """Build reader options that push the window filter down to Parquet for both timestamp units."""
    ranges = [
        ((window.start - _EPOCH) // unit, (window.end - _EPOCH) // unit)
        for unit in _UNITS
    ]
    if any(abs(bound) <= 2**31 for bounds in ranges for bound in bounds):
        # Skip pushdown: a bound this close to the epoch would reach the JVM as a 32-bit integer.
        return {}

    jvm = spark._jvm
    filter_api = jvm.org.apache.parquet.filter2.predicate.FilterApi
    and_ = getattr(filter_api, "and")
    or_ = getattr(filter_api, "or")
    ts_col = filter_api.longColumn(column)
    predicates = [
        and_(filter_api.gtEq(ts_col, start), filter_api.lt(ts_col, end))
        for start, end in ranges
    ]
    conf = jvm.org.apache.hadoop.conf.Configuration(False)
    jvm.org.apache.parquet.hadoop.ParquetInputFormat.setFilterPredicate(
        conf, or_(*predicates)
    )
    return dict(conf.getPropsWithPrefix(""))
