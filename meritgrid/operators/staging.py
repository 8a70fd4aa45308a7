"""Prepare raw hourly data for analysis: staging, the hourly fact table, calendar columns and fuel shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.assumptions import ANALYSIS_YEARS
from meritgrid.datasets import DEMAND, GENERATION, PRICE, Dataset
from meritgrid.functions.arithmetic import percentage
from meritgrid.functions.timestamps import date_parts, in_years
from meritgrid.operators.joins import repartition_by_grid_month, join_hourly
from meritgrid.schemas import FACT_GRID_DEMAND, FUEL_COLUMNS, FUELS, HOUR_KEY

_TOTAL_MW_SQL = " + ".join(f"BIGINT({column})" for column in FUEL_COLUMNS)

# Projection and row filter for each staged dataset, written as SQL so that catalog views share the definition.
_STAGING_SPECS = {
    GENERATION: ([*HOUR_KEY, *FUEL_COLUMNS, f"{_TOTAL_MW_SQL} AS total_mw"], "TRUE"),
    DEMAND: ([*HOUR_KEY, "demand_mw", "market_demand_mw"], "TRUE"),
    PRICE: ([*HOUR_KEY, "price"], "price IS NOT NULL"),
}


def stage(dataset: Dataset, raw_df: DataFrame) -> DataFrame:
    """Drop load metadata columns, add ``total_mw`` to generation and filter out null prices. Outliers are kept."""
    columns, condition = _STAGING_SPECS[dataset]
    return raw_df.filter(condition).selectExpr(*columns)


def build_staging_query(dataset: Dataset, table_name: str) -> str:
    """Return the SQL equivalent of ``stage`` for the given table."""
    columns, condition = _STAGING_SPECS[dataset]
    return f"SELECT {', '.join(columns)} FROM {table_name} WHERE {condition}"


def fact_grid_demand(
    generation_df: DataFrame, demand_df: DataFrame, price_df: DataFrame
) -> DataFrame:
    """Join the raw tables into one row per generation hour. Missing demand or price is null."""
    # Recomputing the total after the joins is cheaper than shuffling it.
    fuels_df = repartition_by_grid_month(
        stage(GENERATION, generation_df).drop("total_mw")
    )
    hourly_df = join_hourly(
        join_hourly(fuels_df, stage(DEMAND, demand_df).drop("market_demand_mw")),
        stage(PRICE, price_df),
    )
    return hourly_df.withColumn("total_mw", F.expr(_TOTAL_MW_SQL)).select(
        FACT_GRID_DEMAND.names
    )


def build_priced_generation(generation_df: DataFrame, price_df: DataFrame) -> DataFrame:
    """Join generation to prices like ``fact_grid_demand``, for results that do not need to read demand."""
    return join_hourly(
        repartition_by_grid_month(stage(GENERATION, generation_df)),
        stage(PRICE, price_df),
    )


def with_calendar(hourly_df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``hour``, always derived from ``datetime`` rather than from the source report."""
    return hourly_df.withColumns(date_parts("datetime"))


def select_analysis_hours(
    hourly_df: DataFrame, years: range = ANALYSIS_YEARS
) -> DataFrame:
    """Filter to the given years and add calendar columns."""
    return with_calendar(hourly_df.filter(in_years("datetime", years)))


def with_shares(hourly_df: DataFrame, fuels: Sequence[str] = FUELS) -> DataFrame:
    """Add ``<fuel>_share``, each fuel's percentage of the hour's generation; null when the total is zero."""
    return hourly_df.withColumns(
        {
            f"{fuel}_share": percentage(F.col(f"{fuel}_mw"), F.col("total_mw"))
            for fuel in fuels
        }
    )


def compute_fuel_shares(hourly_df: DataFrame) -> DataFrame:
    """Return only the key columns and the six fuel shares for each hour."""
    return with_shares(hourly_df).select(
        *HOUR_KEY, *[f"{fuel}_share" for fuel in FUELS]
    )
