"""Hourly price distributions. Zero, negative and spike prices are real market events and are never filtered out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.arithmetic import mean_price, price_units
from meritgrid.functions.timestamps import to_epoch_hour

QUANTILES = {"q10": 0.10, "q25": 0.25, "q50": 0.50, "q75": 0.75, "q90": 0.90}
SPIKE_PRICE = 1_000
HOURS_PER_LEAP_YEAR = 8_784


def _quantile_columns() -> list[Column]:
    return [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]


def price_distribution(hourly_df: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated price percentiles and the mean price, per grid and hour of day.

    Each group has one price per day of history, so the exact percentile buffers at most a few thousand values.
    """
    return (
        hourly_df.groupBy("grid_id", "hour")
        .agg(
            F.count("price").alias("n"),
            F.percentile(F.col("price").cast("double"), list(QUANTILES.values())).alias(
                "quantiles"
            ),
            mean_price(F.col("price")).alias("mean_price"),
        )
        .select("grid_id", "hour", "n", *_quantile_columns(), "mean_price")
    )


def compute_approx_price_distribution(
    hourly_df: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Approximate price percentiles by hour of day across all grids, within a relative rank error of ``1 / accuracy``.

    These groups grow with the data, so each task shuffles a bounded-size sketch instead of its raw prices.
    """
    return (
        hourly_df.filter(F.col("price").isNotNull())
        .groupBy("hour")
        .agg(
            F.count("*").alias("n"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.percentile_approx(
                F.col("price").cast("double"), list(QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
        .select("hour", "n", "min_price", "max_price", *_quantile_columns())
    )


def price_extremes(
    hourly_df: DataFrame, spike_threshold: int = SPIKE_PRICE
) -> DataFrame:
    """Compute negative, zero and spike hour counts, the price range and the earliest peak time, per grid and year."""
    price = F.col("price")
    # Numeric ordering key: highest price, then earliest hour. Ordering by a struct would force a sort aggregate.
    peak_order = price_units(price) * HOURS_PER_LEAP_YEAR - to_epoch_hour("datetime")
    return hourly_df.groupBy("grid_id", "year").agg(
        F.count(price).alias("priced_hours"),
        F.count_if(price < 0).alias("negative_hours"),
        F.count_if(price == 0).alias("zero_hours"),
        F.count_if(price > spike_threshold).alias("spike_hours"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.max_by("datetime", peak_order).alias("max_price_at"),
    )


def surplus_baseload_prices(hourly_df: DataFrame) -> DataFrame:
    """Compare prices in hours when nuclear plus hydro exceeds demand with those in other hours, per grid and year."""
    margin = F.col("nuclear_mw").cast("long") + F.col("hydro_mw") - F.col("demand_mw")
    return (
        hourly_df.filter((F.col("demand_mw") > 0) & F.col("price").isNotNull())
        .groupBy("grid_id", "year", (margin > 0).alias("surplus"))
        .agg(
            F.count("*").alias("hours"),
            F.count_if(F.col("price") <= 0).alias("nonpositive_hours"),
            mean_price(F.col("price")).alias("avg_price"),
            F.avg(margin).alias("avg_margin_mw"),
        )
    )
