"""Approximate distinct transaction counts from persisted HyperLogLog sketches.

Distinct counts are not additive, since a resent id may appear in several regions or months.
Sketches are mergeable, so every coarser grain can be rolled up from the small sketch table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillroll.functions import days
from tillroll.sources.tables import read_transactions
from tillroll.storage.warehouse import Warehouse

ID_SKETCHES = "analytics.transaction_id_sketches"

# 2**13 registers take 8 kB at most, and give a standard error of about 1.1%.
_REGISTER_BITS = 13
_GROUPING_LEVELS = ["region_month", "region", "month", "all"]


def build_id_sketches(transactions_df: DataFrame) -> DataFrame:
    """Build a row count and an HLL sketch of non-null ids per region and arrival month."""
    return (
        transactions_df.filter(col("id").isNotNull())
        .groupBy("region", days.month_start(col("received_at")).alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", _REGISTER_BITS).alias("ids"),
        )
        .withColumn("month", days.month_label(col("month")))
    )


def distinct_ids(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ids per region and month, per region, per month, and overall.

    ``sketches_df`` is the output of :func:`build_id_sketches`.
    """
    return (
        sketches_df.cube("region", "month")
        .agg(
            lit(_GROUPING_LEVELS)[grouping_id().cast("int")].alias("level"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
        )
        .select("level", "region", "month", "row_count", "distinct_ids")
    )


def approx_distinct_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Persist the feed's id sketches and estimate distinct transactions at each grouping level."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.replace(
        ID_SKETCHES, build_id_sketches(read_transactions(spark, data_dir))
    )
    return distinct_ids(warehouse.read(ID_SKETCHES))
