"""Detect region and category spelling variants that split groups in the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct

from tillroll.functions import labels
from tillroll.sources.tables import read_transactions
from tillroll.storage import scratch


def find_spelling_variants(transactions: DataFrame) -> DataFrame:
    """Return labels that share a normalized form, each with its group's most frequent spelling."""
    label_counts = scratch.materialize(
        transactions.unpivot([], ["region", "category"], "field", "label")
        .filter(col("label").isNotNull())
        .groupBy("field", "label")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", labels.fold(col("label")))
    )
    most_frequent = min_by("label", struct(-col("row_count"), "label"))
    variant_groups = (
        label_counts.groupBy("field", "folded")
        .agg(most_frequent.alias("preferred"), count("*").alias("spellings"))
        .filter(col("spellings") > 1)
    )
    variants = label_counts.join(variant_groups, ["field", "folded"])
    return variants.select("field", "label", "folded", "row_count", "preferred")


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's labels that differ only in case, surrounding spaces or Unicode form."""
    return find_spelling_variants(read_transactions(spark, data_dir))
