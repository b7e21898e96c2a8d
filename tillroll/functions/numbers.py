"""Deterministic sum aggregates that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

_LOW_BITS = 20


def wide_sum(value: Column) -> Column:
    """Sum 64-bit integers into a decimal, allowing the total to exceed 64 bits.

    The high and low bits are summed as separate integers. This is about twice as fast as a decimal
    sum and supports trillions of rows per group.
    """
    high_sum = F.sum(shiftright(value, _LOW_BITS)).cast("decimal(19,0)")
    low_sum = F.sum(value.bitwiseAND(2**_LOW_BITS - 1))
    return high_sum * 2**_LOW_BITS + low_sum


def deterministic_sum(value: Column, decimals: int = 10) -> Column:
    """Sum doubles deterministically by rounding each to ``decimals`` decimal places first."""
    return F.sum(value.cast(f"decimal(38,{decimals})")).cast("double")
