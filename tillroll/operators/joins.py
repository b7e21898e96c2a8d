"""Salted join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Number of salt values across which each key's rows are distributed.
_NUM_SALTS = 4096


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    Rows are salted with a hash of ``spread_by``. Lookup rows are replicated only for the salts
    that occur, so rare keys cost nothing extra and no list of hot keys is needed.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    salted_lookup = (
        salted.select(*join_keys, "salt").distinct().join(lookup_df, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")
