"""Model-fitting queries. Most have no exact expected result, so tests check accuracy instead of using reference SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.models import (
    day_clusters,
    gas_cost,
    price_estimates,
    price_regression,
    surplus_classifier,
)
from meritgrid.models.overhaul_effects import estimate_overhaul_effects
from meritgrid.operators import sensitivity
from meritgrid.plans.inputs import (
    DEFAULT_STUDY,
    Study,
    read_generation_hours,
    read_observed_hours,
    priced_hours,
)
from meritgrid.plans.marts import fact_counterfactual, fact_grid_demand
from meritgrid.sources.tables import read_table


def calibrate_gas_cost(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each grid's gas cost from observed prices, using a fit that is robust to price spikes."""
    return gas_cost.calibrate_gas_cost(priced_hours(spark, data_dir, study))


def price_share_regression(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Regress each grid's price on nuclear share and gas share, controlling for demand."""
    return price_regression.price_share_regression(
        read_observed_hours(spark, data_dir, study)
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly prices, and predict every fifth day as a holdout set to measure accuracy."""
    return price_estimates.estimate_prices(fact_grid_demand(spark, data_dir))


def unpriced_hours_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use imputed prices to estimate the annual savings omitted from the totals because of missing prices."""
    hourly_df = fact_counterfactual(spark, data_dir).withColumnRenamed(
        "actual_price", "price"
    )
    estimates_df = price_estimates.with_price_estimates(
        hourly_df, F.lit(False), *sensitivity.COST_COLUMNS
    )
    return sensitivity.unpriced_hours_cost(estimates_df)


def surplus_price_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a zero or negative price for each hour from 2024 onward, training on earlier data."""
    return surplus_classifier.backtest_surplus_model(fact_grid_demand(spark, data_dir))


def mix_day_clusters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group days across all grids into five clusters by fuel mix."""
    return day_clusters.cluster_days_by_fuel_mix(
        read_generation_hours(spark, data_dir, study)
    )


def refurbishment_causal_effect(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each refurbishment's causal effect on gas output, CO2 and price, controlling for concurrent changes."""
    hourly_df = read_observed_hours(spark, data_dir, study)
    refurbishments_df = read_table(spark, data_dir, "refurbishments")
    return estimate_overhaul_effects(
        hourly_df, refurbishments_df, study.years, study.assumptions
    )
