"""Validation and cleaning rules for transactions used in reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, when

from tillroll.functions import days, labels, money


def rejection_reason() -> Column:
    """Return the first validation rule that a transaction fails, or null if it is valid."""
    orders = col("orders")
    revenue = col("revenue")
    return (
        when(col("region").isNull(), "region_null")
        .when(col("category").isNull(), "category_null")
        .when(orders.isNull(), "orders_null")
        .when(orders <= 0, "orders_not_positive")
        .when(revenue.isNull(), "revenue_null")
        .when(~money.is_valid_amount(revenue), "revenue_unusable")
        .when(days.parse_day(col("date")).isNull(), "date_invalid")
    )


def filter_valid_dates(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a valid calendar date and add the parsed date as ``sale_date``."""
    raw_date = col("date")
    valid_df = transactions.filter(days.parse_day(raw_date).isNotNull())
    return valid_df.withColumn("sale_date", raw_date.try_cast("date"))


def valid_sales(transactions: DataFrame) -> DataFrame:
    """Return the transactions that have no :func:`rejection_reason`, with ``sale_date`` added.

    The rules are written as simple predicates here so that they are pushed down to the Parquet scan.
    """
    has_labels = col("region").isNotNull() & col("category").isNotNull()
    has_valid_amounts = (col("orders") > 0) & money.is_valid_amount(col("revenue"))
    return filter_valid_dates(transactions.filter(has_labels & has_valid_amounts))


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Trim the date and labels, lowercase the labels, and convert blanks to null."""
    return transactions.withColumns(
        {
            "date": labels.blank_to_null(trim("date")),
            "region": labels.blank_to_null(labels.normalize_label(col("region"))),
            "category": labels.blank_to_null(labels.normalize_label(col("category"))),
        }
    )
