"""Predict the probability of a zero or negative hourly price by logistic regression on supply tightness."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.timestamps import year_start
from meritgrid.models.features import low_cost_coverage, demand_coverage, gas_reliance
from meritgrid.schemas import HOUR_KEY
from meritgrid.sources.scratch import ScratchFolder

FEATURE_STEP = 0.02
REGULARISATION_STRENGTH = 1e-4


def _is_surplus() -> Column:
    return F.col("price") <= 0


def _features() -> list[Column]:
    """Return the supply tightness features with nulls filled as 0, plus a missing-value indicator for each cause."""
    gas = gas_reliance()
    low_cost = low_cost_coverage()
    imputed = [
        F.coalesce(feature, F.lit(0.0))
        for feature in (gas, low_cost, demand_coverage("nuclear", "hydro"))
    ]
    return [*imputed, gas.isNull().cast("double"), low_cost.isNull().cast("double")]


@dataclass(frozen=True)
class SurplusModel:
    """A fitted logistic regression model. Without coefficients it predicts a constant probability."""

    intercept: float = 0.0
    coefficients: tuple[float, ...] = ()

    def probability(self) -> Column:
        """Return the surplus probability for a ``fact_grid_demand`` row. It is never null and does not use price."""
        terms = [
            feature * weight
            for feature, weight in zip(_features(), self.coefficients, strict=False)
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_surplus_model(hourly_df: DataFrame) -> SurplusModel:
    """Fit the model to the priced rows of ``fact_grid_demand``.

    The input is scanned once and aggregated into feature bins weighted by row count. The optimiser iterates over those
    bins, whose number is bounded by ``FEATURE_STEP`` regardless of table size.
    """
    bin_cols = [
        F.rint(feature / FEATURE_STEP).alias(f"step_{i}")
        for i, feature in enumerate(_features())
    ]
    with ScratchFolder(hourly_df.sparkSession) as scratch:
        priced_df = hourly_df.filter(F.col("price").isNotNull())
        binned_df = scratch.keep(
            priced_df.groupBy(
                _is_surplus().cast("double").alias("label"), *bin_cols
            ).count()
        )
        if binned_df.isEmpty():
            return SurplusModel()
        bin_centre = F.array(
            *[
                F.col(name) * FEATURE_STEP
                for name in binned_df.columns
                if name.startswith("step_")
            ]
        )
        regression = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=REGULARISATION_STRENGTH,
            maxIter=30,
            tol=1e-4,
        )
        model = regression.fit(
            binned_df.withColumn("features", array_to_vector(bin_centre))
        )
    return SurplusModel(model.intercept, tuple(model.coefficients.toArray().tolist()))


def backtest_surplus_model(
    grid_demand: DataFrame, first_scored_year: int = 2024
) -> DataFrame:
    """Train on hours before ``first_scored_year`` and return each remaining priced hour's probability and label."""
    is_test_period = F.col("datetime") >= year_start(first_scored_year)
    model = fit_surplus_model(grid_demand.filter(~is_test_period))
    return grid_demand.filter(is_test_period & F.col("price").isNotNull()).select(
        *HOUR_KEY,
        _is_surplus().alias("is_surplus"),
        model.probability().alias("probability"),
    )
