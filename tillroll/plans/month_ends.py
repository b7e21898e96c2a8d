"""Point-in-time snapshots of the sales summary at each month end, for audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from tillroll.functions import days, money
from tillroll.operators.changes import get_latest_changes, is_upsert
from tillroll.operators.sieve import may_be_among
from tillroll.operators.summary import SUMMARY_KEYS
from tillroll.plans.corrections import (
    AGGREGATE_COLUMNS,
    negate_aggregates,
    compute_aggregates,
)
from tillroll.sources.tables import read_table, read_transactions
from tillroll.storage import scratch
from tillroll.storage.warehouse import Warehouse

MONTH_END_SUMMARIES = "sales.month_end_summaries"


def build_month_end_summaries(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize the transactions and corrections known as of each month end.

    To avoid duplicating rows per month, each row version adds to its group's aggregates in the
    month it takes effect and is retracted in the month it is superseded. The summaries are the
    running totals of those deltas.
    """
    received_df = transactions.withColumn("month", days.month_start(col("received_at")))
    id_window = Window.partitionBy("id").orderBy("month")
    monthly_changes = changes.withColumn("month", days.month_start(col("changed_at")))
    versions, version_stats = scratch.materialize_with_metrics(
        get_latest_changes(monthly_changes, "month").withColumns(
            {
                "until": lead("month").over(id_window),
                "is_first": row_number().over(id_window) == 1,
            }
        ),
        count=count("*"),
        last=F.max("month"),
    )
    first_changes = versions.filter("is_first").select(
        "id", col("month").alias("until")
    )
    superseded_df = received_df.filter(
        may_be_among(versions, version_stats["count"])
    ).join(first_changes, "id")
    upserts = versions.filter(is_upsert())
    retractions = superseded_df.unionByName(
        upserts.dropna(subset="until"), allowMissingColumns=True
    )
    additions = received_df.unionByName(upserts, allowMissingColumns=True)
    deltas, delta_stats = scratch.materialize_with_metrics(
        negate_aggregates(
            compute_aggregates(
                retractions.withColumn("month", greatest("month", "until")), "month"
            )
        )
        .unionByName(compute_aggregates(additions, "month"))
        .groupBy("month", *SUMMARY_KEYS)
        .agg(*[F.sum(name).alias(name) for name in AGGREGATE_COLUMNS]),
        last=F.max("month"),
    )
    scratch.release(versions)

    group_window = Window.partitionBy(*SUMMARY_KEYS).orderBy("month")
    last_month = greatest(
        *[lit(stats["last"]).cast("date") for stats in (version_stats, delta_stats)]
    )
    valid_until = coalesce(add_months(lead("month").over(group_window), -1), last_month)
    running_totals = {
        name: F.sum(name).over(group_window) for name in AGGREGATE_COLUMNS
    }
    return (
        deltas.withColumns({**running_totals, "until": valid_until})
        .filter("row_count > 0")
        .withColumn(
            "month", explode(sequence("month", "until", expr("INTERVAL 1 MONTH")))
        )
        .select(
            days.month_label(col("month")).alias("month"),
            *SUMMARY_KEYS,
            "row_count",
            when(col("order_values") > 0, col("total_orders")).alias("total_orders"),
            when(col("revenue_values") > 0, col("total_revenue")).alias(
                "total_revenue"
            ),
        )
    )


def month_end_summaries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return a snapshot of the summary as of each past month end."""
    warehouse = warehouse or Warehouse.temporary(spark)
    changes = read_table(spark, data_dir, "transaction_changes")
    summaries = build_month_end_summaries(read_transactions(spark, data_dir), changes)
    warehouse.replace(MONTH_END_SUMMARIES, summaries)
    return money.cast_decimals_to_double(warehouse.read(MONTH_END_SUMMARIES))
