"""Average generation by fuel over time.

``generation_df`` is hourly generation with calendar columns. ``totals_df`` is the output of ``aggregate_fuel_totals``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.arithmetic import mean_from_sums
from meritgrid.functions.labels import month_label
from meritgrid.functions.layers import stacked_layers
from meritgrid.functions.timestamps import fractional_year
from meritgrid.schemas import FUELS

# Stacking order, bottom to top. The daily and seasonal charts put baseload first; the timeline puts nuclear last.
PROFILE_STACK = ("nuclear", "hydro", "wind", "solar", "biofuel", "gas")
TIMELINE_STACK = ("biofuel", "solar", "wind", "gas", "hydro", "nuclear")


def _energy_aggs() -> list[Column]:
    return [
        F.count("*").alias("hours"),
        *[F.sum(f"{fuel}_mw").alias(f"{fuel}_mwh") for fuel in FUELS],
    ]


def aggregate_fuel_totals(generation_df: DataFrame, *period_cols: str) -> DataFrame:
    """Count hours and sum each fuel's MWh per grid and period. Totals by year, month and hour serve all mix tables."""
    return generation_df.groupBy("grid_id", *period_cols).agg(*_energy_aggs())


def _fuel_mean_aggs() -> list[Column]:
    return [
        mean_from_sums(f"{fuel}_mwh", "hours").alias(f"{fuel}_mw") for fuel in FUELS
    ]


def mix_by_hour(totals_df: DataFrame) -> DataFrame:
    """Compute the mean MW of each fuel by hour of day."""
    return totals_df.groupBy("grid_id", "hour").agg(*_fuel_mean_aggs())


def mix_by_month(totals_df: DataFrame) -> DataFrame:
    """Compute the mean MW of each fuel by calendar month, across all years."""
    return totals_df.groupBy("grid_id", "month").agg(
        month_label(F.col("month")).alias("month_label"), *_fuel_mean_aggs()
    )


def mix_timeline(totals_df: DataFrame) -> DataFrame:
    """Compute the mean MW of each fuel by year and month. ``period`` is the month as a fractional year."""
    period = fractional_year(F.col("year"), F.col("month")).alias("period")
    return totals_df.groupBy("grid_id", "year", "month").agg(period, *_fuel_mean_aggs())


def stacked_mix_layers(generation_df: DataFrame) -> DataFrame:
    """Build stacked chart layers for the hourly, monthly and timeline mixes in a single scan.

    ``bucket`` is the hour, the month, or year * 100 + month for the timeline.
    """

    def build_layers(fuels: Sequence[str]) -> Column:
        means = {
            fuel.capitalize(): F.try_divide(f"{fuel}_mwh", "hours") for fuel in fuels
        }
        return stacked_layers(means, "fuel_label")

    grouping_sets = [
        ["grid_id", "hour"],
        ["grid_id", "month"],
        ["grid_id", "year", "month"],
    ]
    totals_df = generation_df.groupingSets(
        grouping_sets, "grid_id", "year", "month", "hour"
    ).agg(*_energy_aggs())
    year = F.col("year")
    month = F.col("month")
    hour = F.col("hour")
    return totals_df.select(
        "grid_id",
        F.when(year.isNotNull(), "timeline")
        .when(month.isNotNull(), "month")
        .otherwise("hour")
        .alias("chart"),
        F.coalesce(year * 100 + month, month, hour).alias("bucket"),
        F.inline(
            F.when(year.isNotNull(), build_layers(TIMELINE_STACK)).otherwise(
                build_layers(PROFILE_STACK)
            )
        ),
    )
