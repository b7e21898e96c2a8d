"""Segment regions by category mix using k-means weighted by order count.

Mixes are kept in a sparse table with one row per region and category. Initialization is
deterministic: all regions start in one segment, and each new segment is seeded with the region
that has the largest weighted squared error.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from tillroll.operators.validation import valid_sales
from tillroll.sources.tables import read_transactions
from tillroll.storage import scratch

# Treat distances within this tolerance as equal, so rounding cannot make assignments oscillate.
_TOLERANCE = 1e-7


def segment_regions(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each region's ``total_orders``, ``segment`` and ``distance`` to its centroid.

    Every region is assigned to its nearest centroid. Segments are numbered from 1, ordered by their
    minimum ``region``. There are fewer than ``num_segments`` only if there are fewer distinct mixes.
    """
    region, segment, nearest = map(col, ("region", "segment", "nearest"))
    min_distance = array_min("distances")
    weighted_error = when(
        min_distance > _TOLERANCE, struct(col("total_orders") * min_distance**2, region)
    )
    convergence_aggs = [
        count_if(nearest != segment),
        array(
            *[F.min(when(nearest == index, region)) for index in range(num_segments)]
        ),
        F.max(weighted_error)["region"],
    ]

    pairs = sales.groupBy("region", "category").agg(F.sum("orders").alias("orders"))
    mixes = scratch.materialize(pairs)
    assignments = mixes.withColumn("segment", lit(0))
    to_release = []
    while True:
        dot_products, centroids = _materialize_with_centroids(
            _compute_dot_products(assignments, num_segments), num_segments
        )
        scratch.release(*to_release)
        regions = _compute_centroid_distances(dot_products, centroids)
        to_release = [dot_products]
        num_reassigned, min_regions, seed_region = regions.agg(
            *convergence_aggs
        ).first()
        if None in min_regions and seed_region is not None:
            new_segment = when(
                region == seed_region, min_regions.index(None)
            ).otherwise(nearest)
        elif num_reassigned:
            new_segment = nearest
        else:
            break
        assignments = mixes.join(
            regions.select("region", new_segment.alias("segment")), "region"
        )
    scratch.release(mixes)

    sorted_regions = sorted(name for name in min_regions if name is not None)
    segment_ids = lit(
        [0 if name is None else sorted_regions.index(name) + 1 for name in min_regions]
    )
    return regions.select(
        "region", "total_orders", segment_ids[segment].alias("segment"), "distance"
    )


def _compute_dot_products(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Compute dot products of each region's order vector with itself and with each segment's."""
    orders = col("orders")
    segment = col("segment")
    segment_sums = [
        F.sum(when(segment == n, orders).otherwise(0)) for n in range(num_segments)
    ]
    segment_orders = assignments.groupBy("category").agg(
        array(*segment_sums).alias("pooled")
    )

    def dot(other: Column) -> Column:
        return F.sum(orders.cast("decimal(18,0)") * other.cast("decimal(18,0)"))

    return (
        assignments.join(segment_orders, "category")
        .groupBy("region", "segment")
        .agg(
            F.sum(orders).alias("total_orders"),
            dot(orders).alias("square"),
            array(*[dot(col("pooled")[n]) for n in range(num_segments)]).alias(
                "overlaps"
            ),
        )
    )


def _materialize_with_centroids(
    dot_products: DataFrame, num_segments: int
) -> tuple[DataFrame, dict]:
    """Materialize the input and collect each segment's ``orders`` and squared norm (``squares``)."""
    segment = col("segment")

    def sum_by_segment(value: Column) -> Column:
        sums = [F.sum(when(segment == index, value)) for index in range(num_segments)]
        return array(*sums).cast("array<double>")

    return scratch.materialize_with_metrics(
        dot_products,
        orders=sum_by_segment(col("total_orders")),
        squares=sum_by_segment(col("overlaps")[segment]),
    )


def _compute_centroid_distances(regions: DataFrame, centroids: dict) -> DataFrame:
    """Add ``distances`` to all centroids, ``distance`` to the assigned one, and the ``nearest``.

    A centroid (the weighted mean of mixes) equals the mix of the segment's pooled orders. Distances
    can therefore be derived from exact integer dot products, to which unsold categories contribute
    nothing. A segment's squared norm is the sum of its members' dot products with it.
    """
    orders = col("total_orders")
    segment = col("segment")
    segment_totals, squared_norms = (
        lit(centroids[name]).cast("array<double>") for name in ("orders", "squares")
    )

    def distance(dot_product: Column, index: Column) -> Column:
        segment_total = segment_totals[index]
        cross_term = dot_product.cast("double") / (orders * segment_total)
        squared_distance = (
            col("square") / orders**2
            - 2 * cross_term
            + squared_norms[index] / segment_total**2
        )
        return when(squared_distance < _TOLERANCE**2, 0.0).otherwise(
            sqrt(squared_distance)
        )

    current_distance = col("distances")[segment]
    min_distance = array_min("distances")
    min_index = (array_position("distances", min_distance) - 1).cast("int")
    nearest = when(min_distance < current_distance - _TOLERANCE, min_index).otherwise(
        segment
    )
    distances_df = regions.withColumn("distances", transform("overlaps", distance))
    return distances_df.withColumns({"distance": current_distance, "nearest": nearest})


def region_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into five segments for peer comparison."""
    return segment_regions(valid_sales(read_transactions(spark, data_dir)))
