"""Streaming ingestion and deduplication of transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.validation import rejection_reason
from tillroll.sources.tables import TRANSACTION_COLUMNS, stream_table
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import runner
from tillroll.streaming.state import (
    ID_RANGE,
    IDS_PER_RANGE,
    RangePartitionedTable,
    id_range,
)

LIVE_TRANSACTIONS = "sales.live_transactions"
LIVE_QUARANTINE = "sales.live_quarantine"
FIRST_SEEN = "sales.first_sightings"

_CLEAN_COLUMNS = (
    "id",
    "sale_date",
    "region",
    "category",
    "orders",
    "revenue",
    "received_at",
)


def start_ingest(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid transactions to the clean table and quarantine the rest with a reason."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = batch_df.withColumns(
            {"reason": rejection_reason(), "sale_date": col("date").try_cast("date")}
        )
        target = when(isnull("reason"), LIVE_TRANSACTIONS).otherwise(LIVE_QUARANTINE)
        tables = {
            LIVE_TRANSACTIONS: _CLEAN_COLUMNS,
            LIVE_QUARANTINE: [*batch_df.columns, "reason"],
        }
        warehouse.add_split_partition(
            validated_df, target, tables, runner.BATCH_ID, batch_id
        )

    return runner.start(
        warehouse, "ingest", transactions, route_batch, "append", interval
    )


def start_dropping_repeats(
    warehouse: Warehouse,
    transactions: DataFrame,
    interval: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Deduplicate and append transactions, however often or late they are redelivered.

    Duplicates have the same id and values. Rows with a null id cannot be identified, so all are kept.

    Deduplication state can never expire, so Spark's state store would become a second copy of the
    feed on the executors. The output table serves as the state instead, and each micro-batch reads
    only the id ranges it touches.
    """
    state = RangePartitionedTable(warehouse, FIRST_SEEN, ID_RANGE)

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rows with a null id are never looked up, so they can go in any partition. Roll theirs over
        # as the batch id advances to keep its size bounded.
        null_id_range = lit(-1 - batch_id // state.compact_every)
        keyed_df = batch_df.withColumn(
            ID_RANGE, coalesce(id_range(ids_per_range), null_id_range)
        )
        with_id = keyed_df.filter("id IS NOT NULL")
        without_id = keyed_df.filter("id IS NULL")
        state.extend(
            keyed_df, batch_id, lambda seen: with_id.subtract(seen).union(without_id)
        )

    df = transactions.select(*TRANSACTION_COLUMNS)
    return runner.start(
        warehouse, "drop_repeats", df, deduplicate_batch, "append", interval
    )


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed as a stream, and return the clean table."""
    warehouse = Warehouse.temporary(spark)
    start_ingest(
        warehouse, stream_table(spark, data_dir, "raw_transactions")
    ).awaitTermination()
    return runner.read_appended(warehouse, LIVE_TRANSACTIONS)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed as a stream, and return the resulting rows."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "raw_transactions")
    start_dropping_repeats(warehouse, feed).awaitTermination()
    return warehouse.read(FIRST_SEEN).drop(ID_RANGE)
