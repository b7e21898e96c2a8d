"""Streaming jobs that apply corrections and match them to the transactions they amend."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import money
from tillroll.operators.changes import CHANGE_ORDER, filter_effective_changes, is_upsert
from tillroll.sources.tables import VALUE_COLUMNS, stream_table
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import runner
from tillroll.streaming.state import (
    ID_RANGE,
    IDS_PER_RANGE,
    RangePartitionedTable,
    id_range,
)

CORRECTION_STATE = "sales.correction_state"
CORRECTION_MATCHES = "sales.correction_matches"
SEEN_ARRIVALS = "sales.seen_arrivals"

MATCH_DAYS = 7

_DELIVERY_COLUMNS = ("id", "region", "received_at", "revenue")
_CHANGE_COLUMNS = ("change_id", "id", "change_type", "changed_at", "revenue")


def start_applying_corrections(
    warehouse: Warehouse,
    changes: DataFrame,
    interval: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Maintain a table with the latest change and values for each corrected id.

    Each micro-batch rewrites only the id ranges it touches. Deletes are kept as tombstones
    (``deleted`` set, values null), so an older upsert that arrives late cannot restore the id.
    """
    state = RangePartitionedTable(warehouse, CORRECTION_STATE, ID_RANGE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_change = F.max(struct(*CHANGE_ORDER, "deleted", *VALUE_COLUMNS)).alias(
            "last"
        )

        def merge_changes(state_df: DataFrame) -> DataFrame:
            latest_df = (
                state_df.unionByName(batch_df)
                .groupBy("id", ID_RANGE)
                .agg(latest_change)
            )
            return latest_df.select("id", "last.*", ID_RANGE).select(*batch_df.columns)

        state.rewrite(batch_df, batch_id, merge_changes)

    updates = filter_effective_changes(changes).select(
        "id",
        "change_id",
        "changed_at",
        (~is_upsert()).alias("deleted"),
        *[when(is_upsert(), col(name)).alias(name) for name in VALUE_COLUMNS],
        id_range(ids_per_range).alias(ID_RANGE),
    )
    return runner.start(
        warehouse, "apply_corrections", updates, upsert_batch, "append", interval
    )


def start_matching_corrections(
    warehouse: Warehouse,
    transactions: DataFrame,
    changes: DataFrame,
    interval: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Join each change to transactions with the same id received in the preceding ``MATCH_DAYS``.

    A match is appended as soon as both sides have arrived, in either order and with unbounded
    delay. A watermark could therefore never evict the state of a stream-stream join, which also
    cannot split a skewed key. All events are stored in a table instead, and each micro-batch reads
    only the id ranges it touches.
    """
    state = RangePartitionedTable(warehouse, SEEN_ARRIVALS, ID_RANGE)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_matches(state_df: DataFrame) -> DataFrame:
            stored_corrections = as_corrections(state_df)
            new_txns = as_deliveries(batch_df)
            new_corrections = as_corrections(batch_df).join(
                stored_corrections, "change_id", "anti"
            )
            matches = match_corrections(
                new_txns.union(as_deliveries(state_df)), new_corrections
            )
            matches = matches.union(match_corrections(new_txns, stored_corrections))
            runner.append(warehouse, CORRECTION_MATCHES, matches, batch_id)
            return batch_df

        state.extend(batch_df, batch_id, append_matches)

    events = transactions.select(*_DELIVERY_COLUMNS).unionByName(
        filter_effective_changes(changes).select(*_CHANGE_COLUMNS),
        allowMissingColumns=True,
    )
    keyed_df = events.withColumn(ID_RANGE, id_range(ids_per_range))
    return runner.start(
        warehouse, "match_corrections", keyed_df, match_batch, "append", interval
    )


def as_deliveries(events: DataFrame) -> DataFrame:
    """Return the transaction events with a non-null id, adding the ``period`` join key."""
    transactions = events.filter(col("change_id").isNull() & col("id").isNotNull())
    return transactions.select(
        *_DELIVERY_COLUMNS, _match_period("received_at").alias("period")
    )


def as_corrections(events: DataFrame) -> DataFrame:
    """Explode each distinct change into the periods it can match: its own and the previous one."""
    changes = (
        events.filter(col("change_id").isNotNull()).select(*_CHANGE_COLUMNS).distinct()
    )
    change_period = _match_period("changed_at")
    return changes.withColumn(
        "period", explode(array(change_period - 1, change_period))
    )


def match_corrections(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per matching correction and transaction, with the old and new revenue."""
    received, old, new = map(col, ("received_at", "old_revenue", "new_revenue"))
    return (
        transactions.withColumnRenamed("revenue", "old_revenue")
        .join(corrections.withColumnRenamed("revenue", "new_revenue"), ["id", "period"])
        .filter(
            col("changed_at").between(
                received, received + lit(timedelta(days=MATCH_DAYS))
            )
        )
        .select(
            "id",
            "change_id",
            "change_type",
            "region",
            "received_at",
            "changed_at",
            money.exact(old).alias("old_revenue"),
            when(is_upsert(), money.exact(new)).alias("new_revenue"),
        )
        .withColumn("revenue_change", zeroifnull(new) - zeroifnull(old))
    )


def _match_period(timestamp_col: str) -> Column:
    """Bucket a timestamp into periods of ``MATCH_DAYS`` days.

    Joining on the period spreads skewed ids and avoids pairing rows that are far apart in time.
    """
    return floor(unix_date(col(timestamp_col).cast("date")) / MATCH_DAYS)


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections as a stream, and return the state of every corrected transaction."""
    warehouse = Warehouse.temporary(spark)
    changes = stream_table(spark, data_dir, "transaction_changes")
    start_applying_corrections(warehouse, changes).awaitTermination()
    return warehouse.read(CORRECTION_STATE).drop(ID_RANGE)


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and correction streams, and return the revenue revisions."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "raw_transactions")
    changes = stream_table(spark, data_dir, "transaction_changes")
    start_matching_corrections(warehouse, feed, changes).awaitTermination()
    return money.cast_decimals_to_double(
        runner.read_appended(warehouse, CORRECTION_MATCHES)
    )
