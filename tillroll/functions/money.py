"""Exact arithmetic for monetary amounts.

Source amounts are doubles, whose sums depend on row order. Every amount is therefore converted
to ``decimal(18,4)``; NaN, infinite and out-of-range values become null. Results stay decimal
until :func:`cast_decimals_to_double` converts them for output.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    format_number,
    lit,
    nullifzero,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tillroll.functions.numbers import wide_sum

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

_AMOUNT_LIMIT = 1e14
_UNIT = Decimal("0.0001")
# Below this magnitude, a double can distinguish all amounts with four decimal places.
_LOSSLESS_LIMIT = 1e10


def is_valid_amount(amount: Column) -> Column:
    """Whether the amount is finite and fits ``decimal(18,4)``; null for null."""
    return (amount > -_AMOUNT_LIMIT) & (amount < _AMOUNT_LIMIT)


def exact(amount: Column, decimals: int = 4) -> Column:
    """Cast the amount to decimal, rounding half away from zero. Invalid amounts become null."""
    return when(is_valid_amount(amount), amount.cast(DecimalType(18, decimals)))


def units(amount: Column, decimals: int = 4) -> Column:
    """Scale :func:`exact` to an integer: ten-thousandths of a dollar, or cents if ``decimals=2``.

    Spark casts doubles to decimal via strings, so typical amounts use a fast path that avoids it.
    """
    scale_factor = 10**decimals
    scaled = rint(amount * scale_factor)
    is_lossless = (F.abs(amount) < _LOSSLESS_LIMIT) & (scaled / scale_factor == amount)
    rounded = exact(amount, decimals) * scale_factor
    return when(is_lossless, scaled.cast("bigint")).otherwise(rounded.cast("bigint"))


def from_units(amount_units: Column) -> Column:
    """Convert integer ten-thousandths of a dollar to a decimal amount."""
    return (amount_units * lit(_UNIT)).cast(TOTAL_TYPE)


def total(amount: Column) -> Column:
    """Sum the :func:`exact` amounts in a group, returning null if none are valid."""
    return from_units(wide_sum(units(amount)))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount to cents, half away from zero."""
    return F.round(amount, 2)


def per_order(revenue: Column, orders: Column) -> Column:
    """Divide total revenue by total orders and round to cents; null if there are no orders."""
    # Re-aggregated sums are decimal(38,4); dividing them directly keeps only six decimal places.
    return round_to_cents(try_divide(revenue.cast(TOTAL_TYPE), orders))


def order_value_cents(revenue: Column, orders: Column) -> Column:
    """Return a transaction's revenue per order in integer cents, rounded half away from zero."""
    order_units = call_function("div", units(revenue), nullifzero(orders))
    # Truncated half-cents minus truncated cents gives rounded cents using only integer arithmetic.
    return call_function("div", order_units, lit(50)) - call_function(
        "div", order_units, lit(100)
    )


def dollar_text(amount: Column) -> Column:
    """Format a decimal amount as ``$1,234.50``, regardless of locale."""
    return concat(lit("$"), format_number(round_to_cents(amount), 2))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type that reports and chart tools expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
