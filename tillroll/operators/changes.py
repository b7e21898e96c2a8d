"""Change data capture (CDC): filter, deduplicate, match and version changes from source systems."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lead,
    lit,
    struct,
    when,
)

from tillroll.operators.ordering import ROWS_PER_SLICE, SLICE, assign_sorted_slices
from tillroll.operators.sieve import may_be_among
from tillroll.sources.tables import VALUE_COLUMNS
from tillroll.storage import scratch

CHANGE_ORDER = ("changed_at", "change_id")


def is_upsert() -> Column:
    """Return a predicate matching changes that insert or update a transaction."""
    return col("change_type") == "upsert"


def filter_effective_changes(changes: DataFrame) -> DataFrame:
    """Keep only upserts and deletes; other change types have no effect."""
    return changes.filter(col("change_type").isin("upsert", "delete"))


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest upsert or delete per id and ``keys``, by ``changed_at``, then ``change_id``."""
    latest = F.max(struct(*CHANGE_ORDER, "change_type", *VALUE_COLUMNS)).alias("last")
    return (
        filter_effective_changes(changes)
        .groupBy("id", *keys)
        .agg(latest)
        .select("id", *keys, "last.*")
    )


def mark_changed(
    target: DataFrame, latest_changes: DataFrame, change_count: int
) -> DataFrame:
    """Add a ``changed`` flag indicating whether the row's id is in ``latest_changes``.

    ``latest_changes`` is the output of :func:`get_latest_changes` and has ``change_count`` rows.
    Only candidate matches go through the join; rows with a null id always bypass it.
    """
    is_candidate = may_be_among(latest_changes, change_count)
    changed_ids = latest_changes.select("id", lit(True).alias("changed"))
    flagged_df = (
        target.filter(is_candidate)
        .join(changed_ids, "id", "left")
        .fillna({"changed": False})
    )
    return (
        target.filter(~is_candidate)
        .withColumn("changed", lit(False))
        .unionByName(flagged_df)
    )


def locate_changes(replaced_df: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Match the output of :func:`get_latest_changes` to the rows it replaces.

    ``replaced_df`` must have an ``origin`` column. Adds ``is_stored`` (whether the id already has
    rows) and the ``origin`` for an upserted row: 'updated' if the source had delivered that id,
    otherwise 'inserted', even when the change is reapplied.
    """
    stored_ids = replaced_df.groupBy("id").agg(
        bool_or(col("origin") != "inserted").alias("delivered")
    )
    return latest_changes.join(stored_ids, "id", "left").select(
        *latest_changes.columns,
        col("delivered").isNotNull().alias("is_stored"),
        when(col("delivered"), "updated").otherwise("inserted").alias("origin"),
    )


def build_version_history(
    changes: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Build an SCD Type 2 history: one version per upsert, valid until the id's next change.

    Skewed ids with more than ``rows_per_slice`` changes are split across multiple tasks.
    """
    changes = filter_effective_changes(changes)
    skewed_ids, skewed_id_count = scratch.materialize_with_count(
        changes.groupBy("id").count().filter(col("count") > rows_per_slice).select("id")
    )
    non_skewed_df = (
        changes.join(skewed_ids, "id", "anti") if skewed_id_count else changes
    )
    # Deduplication and the window share a single shuffle by id.
    versioned_df = _add_version_columns(
        non_skewed_df.repartition("id").distinct(), "id"
    )
    if skewed_id_count:
        skewed_df = changes.join(skewed_ids, "id", "semi").distinct()
        versioned_df = versioned_df.unionByName(
            _add_version_columns_sliced(skewed_df, rows_per_slice)
        )
    return versioned_df.filter(is_upsert()).select(
        "change_id",
        "id",
        "version",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next.change_type").alias("ended_by"),
        col("next").isNull().alias("is_current"),
        *VALUE_COLUMNS,
    )


def _change_marker() -> Column:
    return struct(*CHANGE_ORDER, "change_type")


def _add_version_columns(changes: DataFrame, *keys: str) -> DataFrame:
    change_window = Window.partitionBy(*keys).orderBy(*CHANGE_ORDER)
    cumulative_window = change_window.rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumns(
        {
            "version": count_if(is_upsert()).over(cumulative_window),
            "next": lead(_change_marker()).over(change_window),
        }
    )


def _add_version_columns_sliced(changes: DataFrame, rows_per_slice: int) -> DataFrame:
    sliced_df, _ = assign_sorted_slices(changes, ["id", *CHANGE_ORDER], rows_per_slice)
    slice_window = Window.partitionBy("id").orderBy(SLICE)
    slice_boundaries = (
        sliced_df.groupBy("id", SLICE)
        .agg(
            count_if(is_upsert()).alias("upserts"),
            F.min(_change_marker()).alias("first"),
        )
        .select(
            "id",
            SLICE,
            (F.sum("upserts").over(slice_window) - col("upserts")).alias(
                "earlier_versions"
            ),
            lead("first").over(slice_window).alias("after_slice"),
        )
    )
    cross_slice_columns = {
        "version": col("version") + col("earlier_versions"),
        "next": coalesce("next", "after_slice"),
    }
    versioned_df = (
        _add_version_columns(sliced_df, "id", SLICE)
        .join(slice_boundaries, ["id", SLICE])
        .withColumns(cross_slice_columns)
    )
    return versioned_df.drop(SLICE, "earlier_versions", "after_slice")
