import json
import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_rows
from tillroll.functions import days, labels, money


def evaluate(spark, spark_type, values, column_fn):
    df = make_df(spark, f"v {spark_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(column_fn(col("v"))))]


def taken(amount):
    if amount is None or not math.isfinite(amount) or abs(amount) >= 1e14:
        return None
    return Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def generate_amounts():
    rng = random.Random(1)
    random_amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(14), rng.randrange(7))
        for _ in range(5000)
    ]
    invalid_amounts = [None, math.nan, math.inf, 1e14, -1e14]
    return [
        *random_amounts,
        *invalid_amounts,
        99999999999999.98,
        0.00005,
        -0.00005,
        -0.0,
    ]


def test_units_and_total_match_decimal_arithmetic(spark):
    amounts = generate_amounts()
    expected = [taken(amount) for amount in amounts]
    assert evaluate(spark, "double", amounts, money.exact) == expected
    assert evaluate(spark, "double", amounts, money.units) == [
        v and v * 10_000 for v in expected
    ]
    assert evaluate(spark, "double", amounts, money.total) == [
        sum(filter(None, expected))
    ]


def test_total_does_not_overflow_at_64_bits(spark):
    total = spark.range(100_000).agg(money.total(lit(99999999999999.5))).first()[0]
    assert total == Decimal("9999999999999950000")


def test_total_is_null_when_all_amounts_are_invalid(spark):
    assert evaluate(spark, "double", [None, math.nan], money.total) == [None]


def test_total_accepts_decimals(spark):
    amounts = [Decimal("0.0001"), Decimal("12345678901234.5678")]
    assert evaluate(spark, "decimal(18,4)", amounts, money.total) == [sum(amounts)]


def test_order_values_round_half_away_from_zero(spark):
    cases = [
        (units / 10_000, orders)
        for units in range(-320, 321)
        for orders in (1, 2, 3, -2)
    ]
    df = make_df(spark, "revenue double, orders bigint", [*cases, (1.0, 0)])
    revenue = col("revenue")
    orders = col("orders")
    actual_df = df.select(
        money.order_value_cents(revenue, orders),
        money.per_order(money.exact(revenue), orders),
    )
    expected = [
        (taken(r) / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for r, n in cases
    ]
    assert collect_rows(actual_df) == [
        *[(value * 100, value) for value in expected],
        (None, None),
    ]


def test_dollar_text(spark):
    amounts = map(Decimal, ["1234.5", "-7", "0", "1234567.125", "-0.004"])
    expected = ["$1,234.50", "$-7.00", "$0.00", "$1,234,567.13", "$0.00"]
    assert evaluate(spark, "decimal(28,4)", amounts, money.dollar_text) == expected


def test_parse_day_accepts_only_valid_iso_dates(spark):
    malformed_dates = [
        "2024-3-5",
        "2024-03-5 ",
        "+024-03-05",
        "2024-03-05T",
        "2024-03-05\n",
    ]
    invalid_dates = ["2023-02-29", *malformed_dates, None]
    parsed = evaluate(spark, "string", ["2024-02-29", *invalid_dates], days.parse_day)
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_fold_normalizes_case_spaces_and_unicode(spark):
    raw_labels = [" S\u00dcD ", "su\u0308d", "\tsud", " ", None]
    expected = ["s\u00fcd", "s\u00fcd", "\tsud", "", None]
    assert evaluate(spark, "string", raw_labels, labels.fold) == expected
