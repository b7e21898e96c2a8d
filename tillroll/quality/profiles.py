"""Data profiling for the raw sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    length,
    lit,
    map_entries,
    trim,
    when,
)

from tillroll.functions import days, json_values
from tillroll.session import small_tasks
from tillroll.sources import exports
from tillroll.sources.tables import TRANSACTION_COLUMNS, read_table, read_transactions
from tillroll.storage import scratch


def profile_columns(transactions: DataFrame) -> DataFrame:
    """Compute null, distinct and anomalous value counts and min/max per column and arrival month.

    A single scan builds value counts for each column, and all metrics are derived from them.
    Ids and amounts have high cardinality, so task size is capped regardless of the input size.
    """
    month = days.month_start(col("received_at"))
    column_name = coalesce(
        *[when(grouping(name) == 0, name) for name in TRANSACTION_COLUMNS]
    )
    value_counts = (
        transactions.withColumn("month", month)
        .groupingSets(
            [["month", n] for n in TRANSACTION_COLUMNS], "month", *TRANSACTION_COLUMNS
        )
        .agg(column_name.alias("column_name"), count("*").alias("occurrences"))
    )
    text = coalesce("date", "region", "category")
    number = coalesce(col("orders").cast("double"), "revenue")
    is_finite = F.abs(number) < float("inf")
    is_null = col("id").isNull() & text.isNull() & number.isNull()
    is_anomalous = (trim(text) == "") | ~is_finite
    profile = (
        value_counts.groupBy("month", "column_name")
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.sum(when(is_null, col("occurrences")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when(is_anomalous, col("occurrences")).otherwise(0)).alias(
                "odd_count"
            ),
            F.min(when(is_finite, number)).alias("min_number"),
            F.max(when(is_finite, number)).alias("max_number"),
            F.max(length(text)).cast("bigint").alias("max_length"),
        )
        .withColumn("month", days.month_label(col("month")))
    )
    with small_tasks(transactions):
        return scratch.materialize(profile)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count lines and files per layout, top-level field and JSON type."""
    # Prepend a null sentinel entry to each object so the same aggregation also counts the objects.
    entries = array_prepend(map_entries("fields"), lit(None))
    field_counts = scratch.materialize(
        exports.with_json_fields(lines)
        .select("layout", "file_name", inline(entries).alias("field_name", "value"))
        .groupBy(
            "layout",
            "field_name",
            json_values.type_name(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
        )
    )
    name = col("field_name")
    object_counts = field_counts.filter(name.isNull()).select(
        "layout", col("line_count").alias("objects")
    )
    is_added_field = (col("layout") != exports.FIRST_LAYOUT) & name.isin(
        *exports.ADDED_FIELDS
    )
    return (
        field_counts.filter(name.isNotNull())
        .join(object_counts, "layout")
        .select(
            *field_counts.columns,
            (col("line_count") / col("objects")).alias("share"),
            (name.isin(*TRANSACTION_COLUMNS) | is_added_field).alias("declared"),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's columns by month to show when a source started sending bad values."""
    return profile_columns(read_transactions(spark, data_dir))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the JSON exports, and whether the layout declares each field."""
    return profile_json_fields(read_table(spark, data_dir, "export_lines"))
