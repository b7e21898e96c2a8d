"""Sessionize each region's transactions by arrival time to detect gaps in its feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import days, money
from tillroll.sources.tables import stream_table
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming import runner
from tillroll.streaming.state import RangePartitionedTable

MONTHLY_SESSIONS = "analytics.monthly_feed_sessions"
SESSION_GAP = timedelta(hours=1)


def build_hourly_spans(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate transactions into one span per region and clock hour.

    Rows in the same hour always belong to the same session. After this step, a region's row count
    is bounded by the number of hours, regardless of its input volume.
    """
    return (
        transactions.filter(col("region").isNotNull())
        .groupBy("region", days.hour_start(col("received_at")).alias("hour"))
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("row_count"),
            zeroifnull(money.total(col("revenue"))).alias("revenue"),
        )
        .drop("hour")
    )


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans with the same keys that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_received_at")
    previous_end = F.max("last_received_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_received_at") > previous_end + lit(SESSION_GAP)
    return (
        spans.withColumn("after_pause", is_new_session)
        .withColumn("session_no", count_if("after_pause").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("revenue").cast(money.TOTAL_TYPE).alias("revenue"),
        )
        .drop("session_no")
    )


def start_feed_sessions(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain sessions per month, allowing arbitrarily late rows to extend or merge them.

    ``session_window`` closes sessions with a watermark, so the table serves as the state instead.
    Sessions are split at month boundaries, so each micro-batch rewrites only the months it touches;
    :func:`read_merged_sessions` merges them across months.
    """
    sessions = RangePartitionedTable(warehouse, MONTHLY_SESSIONS, "month")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        month = days.month_start(col("first_received_at"))
        spans = build_hourly_spans(batch_df).withColumn("month", month)
        sessions.rewrite(
            spans,
            batch_id,
            lambda state_df: merge_spans(state_df.union(spans), "region", "month"),
        )

    events = transactions.select("region", "received_at", "revenue")
    return runner.start(
        warehouse, "feed_sessions", events, merge_batch, "append", interval
    )


def read_merged_sessions(warehouse: Warehouse) -> DataFrame:
    """Read all sessions, merging those that cross a month boundary.

    Only a region's first and last session of each month can need merging.
    """
    df = warehouse.read(MONTHLY_SESSIONS)
    gap = lit(SESSION_GAP)
    padded_start = col("first_received_at") - gap
    padded_end = col("last_received_at") + gap
    in_month = days.month_start(padded_start) == days.month_start(padded_end)
    return merge_spans(df.filter(~in_month), "region").union(
        df.filter(in_month).drop("month")
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed as a stream, and return every region's sessions, including open ones."""
    warehouse = Warehouse.temporary(spark)
    feed = stream_table(spark, data_dir, "raw_transactions")
    start_feed_sessions(warehouse, feed).awaitTermination()
    return money.cast_decimals_to_double(read_merged_sessions(warehouse))
