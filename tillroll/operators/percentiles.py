"""Exact weighted percentiles per group, without shuffling the rows or sorting a group in one task.

The input has a non-null key, an integer ``value`` and a positive ``weight``, and is scanned twice.
:func:`build_histogram` sums the weights into bins of adjacent values, and
:func:`find_percentile_bins` locates the bin containing each percentile.
:func:`compute_exact_percentiles` then sorts only the distinct values in those bins.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, floor, log1p, when

from tillroll.storage import scratch

# Bins are about 1.6% wide, so fewer than 5,600 of them cover all 64-bit integers.
_BINS_PER_LOG_UNIT = 64


def build_histogram(df: DataFrame, key: str, **extra_measures: Column) -> DataFrame:
    """Aggregate ``weight`` and any extra measures per key and bin (the ``band`` column)."""
    measures = {"weight": F.sum("weight"), **extra_measures}
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return df.groupBy(key, _bin_index().alias("band")).agg(*agg_exprs)


def find_percentile_bins(
    histogram: DataFrame, key: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the bins that contain a percentile.

    ``before`` is the key's cumulative weight in lower bins, and ``total`` is its overall weight.
    """
    key_window = Window.partitionBy(key)
    weight = col("weight")
    prior_weight = col("before")
    contains_percentile = [
        _reaches_percentile(prior_weight + weight, p)
        & ~_reaches_percentile(prior_weight, p)
        for p in percentiles.values()
    ]
    return scratch.materialize(
        histogram.withColumn(
            "before", F.sum(weight).over(key_window.orderBy("band")) - weight
        )
        .withColumn("total", F.sum(weight).over(key_window))
        .filter(array_contains(array(*contains_percentile), True))
        .drop("weight")
    )


def compute_exact_percentiles(
    df: DataFrame, bins: DataFrame, key: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return, per key, the smallest value whose cumulative weight reaches each percentile.

    Rows outside the bins from :func:`find_percentile_bins` are ignored and may be omitted.
    """
    bin_window = Window.partitionBy(key, "band").orderBy("value")
    agg_exprs = [
        F.min(when(_reaches_percentile(col("so_far"), percent), col("value"))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return (
        df.select(key, _bin_index().alias("band"), "value", "weight")
        .join(bins, [key, "band"])
        .groupBy(key, "band", "before", "total", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("so_far", col("before") + F.sum("weight").over(bin_window))
        .groupBy(key)
        .agg(*agg_exprs)
    )


def _bin_index() -> Column:
    value = col("value")
    magnitude = floor(log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    return when(value < 0, -magnitude).otherwise(magnitude)


def _reaches_percentile(cumulative_weight: Column, percent: int) -> Column:
    decimal_type = "decimal(20,0)"
    return (
        cumulative_weight.cast(decimal_type) * 100
        >= col("total").cast(decimal_type) * percent
    )
