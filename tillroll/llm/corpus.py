"""Shared helpers for normalizing document tables and sizing tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows that share an id, the one with the
    lexicographically greatest text is kept.
    """
    non_null_df = docs.filter(col("doc_id").isNotNull())
    duplicate_ids_df = (
        non_null_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return non_null_df
    row = struct(*(col(f"`{name.replace('`', '``')}`") for name in docs.columns))
    deduped_df = (
        non_null_df.join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("row"))
    )
    return deduped_df.select("row.*").unionByName(
        non_null_df.join(duplicate_ids_df, "doc_id", "left_anti")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"))


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def task_count(df: DataFrame, total_size: int, size_per_task: int) -> int:
    """Return enough tasks to use all cores and keep each task within ``size_per_task``."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total_size // size_per_task)
    )
