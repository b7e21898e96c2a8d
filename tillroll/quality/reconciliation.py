"""Reconcile received revenue with bookable revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, struct, when, zeroifnull

from tillroll.functions import money
from tillroll.operators.changes import get_latest_changes, is_upsert
from tillroll.operators.sieve import may_be_among
from tillroll.operators.summary import sum_totals_by
from tillroll.operators.validation import rejection_reason
from tillroll.quality.duplicates import PRECEDENCE, repeated_ids
from tillroll.session import small_tasks
from tillroll.sources.tables import VALUE_COLUMNS, read_table, read_transactions
from tillroll.storage import scratch


def build_revenue_bridge(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Break down the difference between received and settled revenue for each region.

    Transactions are deduplicated, then corrections are applied, and then invalid rows are
    rejected: ``settled = received - repeated + correction - rejected``. A correction that moves a
    transaction to another region affects both regions.
    """
    affected_ids = repeated_ids(transactions).union(changes.select("id"))
    with small_tasks(transactions):
        may_be_affected = may_be_among(*scratch.materialize_with_count(affected_ids))
    is_valid = rejection_reason().isNull().alias("valid")
    # A row with no duplicates or corrections has the same values at every stage.
    stages = when(col("eventful"), lit(["received"])).otherwise(
        lit(["received", "delivered", "corrected"])
    )
    received_totals = sum_totals_by(
        transactions.withColumn("eventful", may_be_affected),
        "region",
        "eventful",
        is_valid,
    )
    received_totals = received_totals.withColumn("stage", explode(stages))
    affected_totals = sum_totals_by(
        _get_values_by_stage(transactions.filter(may_be_affected), changes),
        "region",
        "stage",
        is_valid,
    )

    def sum_revenue(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("revenue"))))

    stage = col("stage")
    received = sum_revenue(stage == "received")
    deduplicated = sum_revenue(stage == "delivered")
    corrected = sum_revenue(stage == "corrected")
    settled = sum_revenue((stage == "corrected") & col("valid"))
    return (
        affected_totals.unionByName(received_totals, allowMissingColumns=True)
        .groupBy("region")
        .agg(
            received.alias("received_revenue"),
            (received - deduplicated).alias("repeated_revenue"),
            (corrected - deduplicated).alias("correction_revenue"),
            (corrected - settled).alias("rejected_revenue"),
            settled.alias("settled_revenue"),
        )
    )


def _get_values_by_stage(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id's values, if any, at the 'delivered' (deduplicated) and 'corrected' stages."""
    latest = transactions.groupBy("id").agg(
        F.max(struct(*PRECEDENCE)).alias("delivery")
    )
    delivery = col("delivery")
    values = struct(*[delivery[name].alias(name) for name in VALUE_COLUMNS])
    deduplicated = when(delivery.isNotNull(), values)
    corrected = when(isnull("change_id"), deduplicated).when(
        is_upsert(), struct(*VALUE_COLUMNS)
    )
    # Both sides are already partitioned by id, so the join needs no extra shuffle.
    return (
        latest.join(get_latest_changes(changes), "id", "full")
        .select(deduplicated.alias("delivered"), corrected.alias("corrected"))
        .unpivot([], ["delivered", "corrected"], "stage", "values")
        .filter(col("values").isNotNull())
        .select("stage", "values.*")
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue impact of duplicates, corrections and invalid rows for each region."""
    changes = read_table(spark, data_dir, "transaction_changes")
    return money.cast_decimals_to_double(
        build_revenue_bridge(read_transactions(spark, data_dir), changes)
    )
