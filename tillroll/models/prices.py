"""Log-linear model of order value by category, region and time.

Log order value is modelled as category level + region markup + linear trend + noise. The log
transform limits the influence of the few outliers that are a hundred times too high. A single scan
aggregates sales by region and category, and the rest of the fit uses those aggregates.
"""

import math
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    min_by,
    rint,
    sequence,
    struct,
    zeroifnull,
)

from tillroll.functions import days, money
from tillroll.functions.numbers import deterministic_sum, wide_sum
from tillroll.storage import scratch

# Fixed-point scale factor: log values are summed as integers to keep the fit deterministic.
_LOG_UNITS = 100_000
# Products of log order value y and month t needed for least-squares regression.
_PRODUCTS = {"yy": ("y", "y"), "ty": ("t", "y"), "tt": ("t", "t")}
# Clamp predicted order values to [e**-30, e**30], even for dates far from the training data.
_LOG_LIMIT = 30.0
_MIN_NOISE = 0.02
# Prior strength: sales needed for a region's category mix to weigh as much as the global mix.
_MIX_PRIOR = 100
# Each category uses a Gaussian kernel truncated at three standard deviations, in 19 bins.
_STEPS_PER_NOISE = 3
_KERNEL_STEPS = 9


@dataclass(frozen=True)
class PriceModel:
    """Fitted price model. Its tables have one row per category, region or observed pair."""

    origin: date
    base_level: float
    monthly_trend: float
    noise: float
    sales_count: int
    mean_order_value: float | None
    categories: DataFrame
    regions: DataFrame
    pairs: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame, origin: date) -> "PriceModel":
        """Fit the model, measuring time in months since ``origin``.

        Each sale must have a date, a region, a category and positive amounts.
        """
        sales_count = col("sold")
        y = col("y")
        t = col("t")
        # Estimate trend and noise within region-category pairs, where levels and markups cancel out.
        centred_products = {
            n: col(n) - col(a) * col(b) / sales_count for n, (a, b) in _PRODUCTS.items()
        }
        terms = {**centred_products, "sold": sales_count, "y": y, "t": t}
        pair_stats, totals = scratch.materialize_with_metrics(
            _aggregate_pair_stats(sales, origin),
            pairs=count("*"),
            order_value=F.sum("revenue").cast("double") / F.sum("orders"),
            **{
                name: zeroifnull(deterministic_sum(term, 6))
                for name, term in terms.items()
            },
        )
        slope = totals["ty"] / totals["tt"] if totals["tt"] > 0 else 0.0
        residual_sum_squares = max(totals["yy"] - slope * totals["ty"], 0)
        variance = residual_sum_squares / max(totals["sold"] - totals["pairs"], 1)
        pairs = pair_stats.select(
            "region", "category", sales_count, ((y - slope * t) / _LOG_UNITS).alias("y")
        )
        categories, regions = _fit_levels_and_markups(pairs)
        return cls(
            origin=origin,
            base_level=(totals["y"] - slope * totals["t"])
            / max(totals["sold"], 1)
            / _LOG_UNITS,
            monthly_trend=slope / _LOG_UNITS,
            noise=max(math.sqrt(variance) / _LOG_UNITS, _MIN_NOISE),
            sales_count=int(totals["sold"]),
            mean_order_value=totals["order_value"],
            categories=categories,
            regions=regions,
            pairs=pairs,
        )

    def estimate_revenue(self, df: DataFrame) -> DataFrame:
        """Add ``estimated_revenue``. Unseen categories and regions fall back to the average."""
        log_value = coalesce("level", lit(self.base_level)) + self._offset()
        clamped = least(greatest(log_value, lit(-_LOG_LIMIT)), lit(_LOG_LIMIT))
        return (
            df.join(self.categories, "category", "left")
            .join(self.regions, "region", "left")
            .select(
                *df.columns, (col("orders") * exp(clamped)).alias("estimated_revenue")
            )
        )

    def suggest_category(self, df: DataFrame) -> DataFrame:
        """Add ``suggested_category``, the most likely category given region and order value.

        Predictions are precomputed per region and order value bin, so each row needs only a
        lookup. Order values that match no category fall back to the most frequent one.
        """
        prior = col("sold") * (_MIX_PRIOR / max(self.sales_count, 1))
        priors = self.categories.select("category", "level", prior.alias("prior"))
        global_lookup = self._likeliest(priors, col("prior"))
        regional_candidates = self.pairs.join(priors, "category")
        regional_lookup = self._likeliest(
            regional_candidates, col("sold") + col("prior"), "region"
        )

        best_category = greatest("anywhere", "regional")["category"]
        suggestion = coalesce(best_category, lit(self.commonest_category))
        return (
            df.join(self.regions, "region", "left")
            .withColumn("step", self._step(_log_order_value() - self._offset()))
            .join(global_lookup.withColumnRenamed("best", "anywhere"), "step", "left")
            .join(
                regional_lookup.withColumnRenamed("best", "regional"),
                ["region", "step"],
                "left",
            )
            .select(*df.columns, suggestion.alias("suggested_category"))
        )

    @cached_property
    def commonest_category(self) -> str | None:
        """The most frequent category in the training data; ties go to the first in sort order."""
        most_frequent = min_by("category", struct(-col("sold"), "category"))
        return self.categories.agg(most_frequent).first()[0]

    @property
    def _step_width(self) -> float:
        return self.noise / _STEPS_PER_NOISE

    def _step(self, log_value: Column) -> Column:
        return F.round(log_value / self._step_width).cast("bigint")

    def _offset(self) -> Column:
        return zeroifnull("markup") + self.monthly_trend * _months_since(self.origin)

    def _likeliest(
        self, candidates: DataFrame, weight: Column, *keys: str
    ) -> DataFrame:
        """Return the top score and its category as ``best``, grouped by ``keys`` and ``step``."""
        centre_bin = self._step(col("level"))
        bins = explode(sequence(centre_bin - _KERNEL_STEPS, centre_bin + _KERNEL_STEPS))
        z_score = (col("step") * self._step_width - col("level")) / self.noise
        score = log(weight) - z_score**2 / 2
        best = F.max(struct(score.alias("score"), "category")).alias("best")
        by_bin = candidates.withColumn("step", bins).groupBy(*keys, "step")
        return scratch.materialize(by_bin.agg(best))


def _log_order_value() -> Column:
    return log("revenue") - log("orders")


def _months_since(origin: date) -> Column:
    return (days.month_number(col("sale_date")) - days.month_number(lit(origin))).cast(
        "bigint"
    )


def _aggregate_pair_stats(sales: DataFrame, origin: date) -> DataFrame:
    """Aggregate the model's sufficient statistics by region and category."""
    y = rint(_log_order_value() * _LOG_UNITS).cast("bigint")
    t = _months_since(origin)
    products = {name: col(a) * col(b) for name, (a, b) in _PRODUCTS.items()}
    terms = {"y": col("y"), "t": col("t"), **products}
    return (
        sales.withColumns({"y": y, "t": t})
        .groupBy("region", "category")
        .agg(
            count("*").alias("sold"),
            F.sum("orders").alias("orders"),
            money.total(col("revenue")).alias("revenue"),
            *[
                wide_sum(term).cast("double").alias(name)
                for name, term in terms.items()
            ],
        )
    )


def _fit_levels_and_markups(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decompose the summed log values ``y`` into category and region effects by backfitting."""
    sales_count = F.sum("sold")

    def mean_residual(effect: Column) -> Column:
        return deterministic_sum(col("y") - col("sold") * effect) / sales_count

    initial_levels = pairs.groupBy("category").agg(
        mean_residual(lit(0.0)).alias("level")
    )
    # One pseudo-observation with zero markup shrinks regions with few rows towards the mean.
    markup = mean_residual(col("level")) * sales_count / (sales_count + 1)
    regions = scratch.materialize(
        pairs.join(initial_levels, "category")
        .groupBy("region")
        .agg(markup.alias("markup"))
    )
    categories = scratch.materialize(
        pairs.join(regions, "region")
        .groupBy("category")
        .agg(mean_residual(col("markup")).alias("level"), sales_count.alias("sold"))
    )
    return categories, regions
