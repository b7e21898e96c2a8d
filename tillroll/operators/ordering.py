"""Row numbers and running totals for groups of any size.

A window function sends all rows of a group to one task. Here, large inputs are range-partitioned
into slices that are processed in parallel, then offset by the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillroll.storage import scratch

SLICE = "slice_no"
ROWS_PER_SLICE = 250_000


def assign_sorted_slices(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> tuple[DataFrame, int]:
    """Add a ``SLICE`` number, non-decreasing in ``order_by`` order; also return the slice count.

    The result is materialized because Spark resamples range boundaries each time it runs a plan.
    """
    materialized, row_count = scratch.materialize_with_count(
        df.withColumn(SLICE, lit(0))
    )
    if row_count <= rows_per_slice:
        return materialized, 1
    num_slices = -(-row_count // rows_per_slice)
    partitioned = materialized.repartitionByRange(num_slices, *order_by).withColumn(
        SLICE, spark_partition_id()
    )
    sliced = scratch.materialize(partitioned)
    scratch.release(materialized)
    return sliced, num_slices


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add a running total column, including the current row, for each entry in ``measures``.

    Totals restart for each group of the ``within`` columns. Measures must not be null.
    """
    sliced, num_slices = assign_sorted_slices(df, [*within, *order_by], rows_per_slice)
    slice_window = (
        Window.partitionBy(*within, SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = sliced.withColumns(
        {name: F.sum(measure).over(slice_window) for name, measure in measures.items()}
    )
    if num_slices == 1:
        return running.drop(SLICE)

    prior_slices = (
        Window.partitionBy(*within)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = struct(
        *[F.sum(name).over(prior_slices).alias(name) for name in measures]
    )
    has_prior_slice = count("*").over(prior_slices) > 0
    slice_key = struct(*within, SLICE)
    # Only a slice's first group can span earlier slices, so there is at most one row per slice.
    offsets = (
        sliced.groupBy(*within, SLICE)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            slice_key.alias("_part"),
            when(has_prior_slice, prior_totals).alias("_carry"),
        )
        .filter(col("_carry").isNotNull())
    )
    totals = {name: col(name) + zeroifnull(col("_carry")[name]) for name in measures}
    return (
        running.join(scratch.materialize(offsets), slice_key == col("_part"), "left")
        .withColumns(totals)
        .drop(SLICE, "_part", "_carry")
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Prepend a ``position`` column with the 1-based row number in ``order_by`` order."""
    numbered = with_running_totals(
        df, order_by, {"position": lit(1)}, within, rows_per_slice
    )
    return numbered.select("position", *df.columns)
