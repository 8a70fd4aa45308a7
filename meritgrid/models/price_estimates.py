"""Impute missing hourly prices from the fuel mix and demand.

A supply curve pooled over all grids gives the median price at each level of gas reliance. It is then corrected per grid
in stages, using the median residual of similar hours. Medians are robust to spikes, and a stage without training data
applies no correction, so an unseen grid or month falls back to the coarser estimate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.functions.timestamps import day_of, month_of, year_of
from meritgrid.models.features import low_cost_coverage, gas_reliance
from meritgrid.schemas import HOUR_KEY
from meritgrid.sources.scratch import materialize

GAS_LEVELS = 40
COVERAGE_STEP = 0.05
# A correction based on n training hours is weighted by n / (n + SHRINKAGE_HOURS).
SHRINKAGE_HOURS = 5
# Partition keys for each correction within a grid. Stages 2 and 4 extend the previous keys, so two shuffles suffice.
STAGES = (
    ("gas_level",),
    ("gas_level", "cover_level"),
    ("year", "gas_band"),
    ("year", "gas_band", "month"),
)


def is_holdout_day() -> Column:
    """Return the default holdout condition. Whole days are held out to avoid leakage between adjacent hours."""
    return F.dayofmonth(day_of("datetime")) % 5 == 0


def _pooled_median_price(hourly_df: DataFrame) -> Column:
    """Return the median training price at each hour's gas level, or the overall median for unseen levels."""
    rounded_price = F.rint("known").alias("dollars")
    histogram = (
        hourly_df.filter(F.col("known").isNotNull())
        .groupBy("gas_level", rounded_price)
        .count()
    )
    medians_df = histogram.rollup("gas_level").agg(
        F.percentile("dollars", 0.5, F.col("count"))
    )
    medians = dict(medians_df.collect())
    curve = [medians.get(level, medians.get(None)) for level in range(GAS_LEVELS + 2)]
    return F.lit(curve).cast("array<double>")[F.col("gas_level")]


def with_price_estimates(
    grid_demand: DataFrame, held_out: Column, *passthrough_cols: str
) -> DataFrame:
    """Return each hour's ``estimated_price`` along with its ``price``, ``role`` and ``passthrough_cols``.

    The role is ``missing`` if the price is null, ``held_out`` if it was excluded from all fitting, and null otherwise.
    """
    price = F.col("price")
    gas_level = F.coalesce(
        F.floor(gas_reliance() * GAS_LEVELS), F.lit(GAS_LEVELS + 1)
    ).cast("int")
    hourly_df = materialize(
        grid_demand.select(
            *HOUR_KEY,
            F.when(price.isNull(), "missing").when(held_out, "held_out").alias("role"),
            price,
            gas_level.alias("gas_level"),
            F.floor(low_cost_coverage() / COVERAGE_STEP).alias("cover_level"),
            *passthrough_cols,
        )
    ).withColumns(
        {
            "known": F.when(F.col("role").isNull(), price.cast("double")),
            "gas_band": F.floor(F.col("gas_level") / 4),
            "year": year_of("datetime"),
            "month": month_of("datetime"),
        }
    )

    estimate = F.col("estimated_price")
    hourly_df = hourly_df.withColumn("estimated_price", _pooled_median_price(hourly_df))
    for stage_keys in STAGES:
        window = Window.partitionBy("grid_id", *stage_keys)
        count = F.count("known").over(window)
        correction = (
            F.percentile(F.col("known") - estimate, 0.5).over(window)
            * count
            / (count + SHRINKAGE_HOURS)
        )
        hourly_df = hourly_df.withColumn(
            "estimated_price", estimate + F.coalesce(correction, F.lit(0.0))
        )
    return hourly_df.select(*HOUR_KEY, "role", price, estimate, *passthrough_cols)


def estimate_prices(
    grid_demand: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Return an ``estimated_price`` for each hour without a price (role ``missing``) and each ``held_out`` hour.

    The held-out rows measure out-of-sample accuracy. Pass ``lit(False)`` to train on all prices.
    """
    estimates = with_price_estimates(
        grid_demand, is_holdout_day() if held_out is None else held_out
    )
    return estimates.filter(F.col("role").isNotNull())
