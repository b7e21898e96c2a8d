"""Deterministic, exact-size stratified sampling in two scans, without shuffling the table."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.ordering import ROWS_PER_SLICE, with_running_totals
from tillroll.storage import scratch

_BUCKET_BITS = 6


def stratified_sample(
    rows: DataFrame,
    stratum: str,
    period: Column,
    fraction: float,
    seed: int,
    rows_per_slice: int = ROWS_PER_SLICE,
    skew_factor: float = 4.0,
) -> DataFrame:
    """Sample ``fraction`` of each stratum's rows, rounded up, and add a sampling ``weight``.

    A stratum's quota is allocated to its periods in proportion to their size. Within a period, the
    rows with the lowest hashes (``ticket``) are selected. The hash is computed from the row's
    values, so input order does not matter. Exact duplicates share a hash and are sampled together,
    unless their bucket exceeds ``skew_factor`` times its expected size, in which case it gets its
    own quota. With an infinite ``skew_factor``, duplicates are always sampled together.

    The first scan counts rows per hash bucket. The second reads the selected buckets, of which
    only the partially selected ones need sorting.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    row_hash = xxhash64(lit(seed), *rows.columns)
    hashed = rows.withColumns({"period": period, "ticket": row_hash}).withColumn(
        "bucket", shiftright("ticket", 64 - _BUCKET_BITS)
    )
    bucket_keys = [stratum, "period", "bucket"]
    bucket_counts = hashed.groupBy(*bucket_keys).agg(F.count("*").alias("held"))
    quotas = _allocate_quotas(
        bucket_counts, stratum, Fraction(str(fraction)), seed, skew_factor
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(*bucket_keys).alias("key")
    selected_buckets = scratch.materialize(
        quotas.select(join_key, "held", "wanted", "weight")
    )

    candidates = scratch.materialize(
        hashed.select("*", join_key).join(selected_buckets, "key").drop("key")
    )
    is_partial = col("wanted") < col("held")
    columns = [*rows.columns, "weight"]
    order_by = ["ticket", *rows.columns]
    partial_sample = _take_first_per_bucket(
        candidates.filter(is_partial), bucket_keys, order_by, rows_per_slice
    )
    return (
        candidates.filter(~is_partial)
        .select(*columns)
        .union(partial_sample.select(*columns))
    )


def _take_first_per_bucket(
    rows: DataFrame, bucket_keys: list[str], order_by: list[str], rows_per_slice: int
) -> DataFrame:
    """Return the first ``wanted`` rows per bucket, sorting duplicates as one row with a count."""
    # Grouping normalizes -0.0 to 0.0, so take doubles from an aggregate instead of the group key.
    double_aliases = {
        f"own_{name}": name
        for name, spark_type in rows.dtypes
        if spark_type == "double"
    }
    deduplicated = (
        rows.groupBy(*rows.columns)
        .agg(
            F.count("*").alias("copies"),
            *[F.min(name).alias(alias) for alias, name in double_aliases.items()],
        )
        .drop(*double_aliases.values())
        .withColumnsRenamed(double_aliases)
    )
    num_copies = col("copies")
    num_sampled = col("drawn")
    chunk_starts = sequence(lit(0), num_sampled - 1, lit(rows_per_slice))
    chunk_size = least(num_sampled - col("chunk_start"), lit(rows_per_slice))
    return (
        with_running_totals(
            deduplicated, order_by, {"so_far": num_copies}, bucket_keys, rows_per_slice
        )
        .withColumn(
            "drawn", least(num_copies, col("wanted") - col("so_far") + num_copies)
        )
        .filter(num_sampled > 0)
        .withColumn("chunk_start", explode(chunk_starts))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "ticket", "chunk_start"
        )
        .withColumn("copy_no", explode(sequence(lit(1), chunk_size)))
    )


def _allocate_quotas(
    bucket_counts: DataFrame,
    stratum: str,
    fraction: Fraction,
    seed: int,
    skew_factor: float,
) -> DataFrame:
    """Return the buckets to sample from, with their sample size (``wanted``) and ``weight``."""
    bucket_size = col("held")
    stratum_window = Window.partitionBy(stratum)
    period_size = F.sum(bucket_size).over(Window.partitionBy(stratum, "period"))
    is_skewed = bucket_size > skew_factor * (period_size / 2**_BUCKET_BITS + 1)
    # Allocate quotas per pool: one for each skewed bucket, and one for a period's other buckets.
    pool_window = Window.partitionBy(stratum, "period", "pool")
    pooled = bucket_counts.withColumn(
        "pool", when(is_skewed, col("bucket"))
    ).withColumns(
        {
            "population": F.sum(bucket_size).over(stratum_window),
            "through_pool": F.sum(bucket_size).over(
                stratum_window.orderBy("period", "pool")
            ),
            "in_pool": F.sum(bucket_size).over(pool_window),
            "lower_tickets": F.sum(bucket_size).over(pool_window.orderBy("bucket"))
            - bucket_size,
        }
    )

    population, cumulative_size, quota = map(
        col, ("population", "through_pool", "quota")
    )
    stratum_quota = _mul_div(
        population, fraction.numerator, fraction.denominator, fraction.denominator - 1
    )
    # Rounding the running total with a random offset keeps the quotas unbiased and their sum exact.
    offset = pmod(xxhash64(lit(seed), stratum), population)
    prior_quota = _mul_div(cumulative_size - col("in_pool"), quota, population, offset)
    pool_quota = _mul_div(cumulative_size, quota, population, offset) - prior_quota
    return (
        pooled.withColumn("quota", stratum_quota)
        .withColumn("wanted", least(bucket_size, pool_quota - col("lower_tickets")))
        .filter(col("wanted") > 0)
        .withColumn("weight", population / quota)
    )


def _mul_div(
    count: Column, multiplier: Column | int, divisor: Column | int, offset: Column | int
) -> Column:
    """Compute ``(count * multiplier + offset) // divisor`` without overflow."""
    decimal_type = "decimal(18,0)"
    return call_function(
        "div",
        count.cast(decimal_type) * lit(multiplier).cast(decimal_type) + offset,
        lit(divisor),
    )
