"""Hourly analysis inputs, filtered to the study years and enriched with calendar columns.

When reading raw tables, each function joins only the tables it needs, because Spark cannot eliminate an unused outer
join. Reading from a prebuilt counterfactual table requires no joins.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meritgrid.assumptions import ANALYSIS_YEARS, DEFAULTS, Assumptions
from meritgrid.operators import counterfactual, merit_order, staging
from meritgrid.plans import marts
from meritgrid.sources.export import read_analysis_hours
from meritgrid.sources.tables import read_table


@dataclass(frozen=True, eq=False)
class Study:
    """The ``years`` and model ``assumptions`` for an analysis.

    If ``built`` holds a prebuilt counterfactual table, such as the mart or an export, it is read instead of the raw
    tables and hydro ceilings.
    """

    years: range = ANALYSIS_YEARS
    assumptions: Assumptions = DEFAULTS
    built: DataFrame | None = None

    @classmethod
    def of_export(
        cls,
        spark: SparkSession,
        path: str,
        years: range = ANALYSIS_YEARS,
        assumptions: Assumptions = DEFAULTS,
    ) -> Self:
        """Create a config backed by an export, reading only the partitions for ``years``."""
        return cls(years, assumptions, read_analysis_hours(spark, path, years))

    def built_hours(self) -> DataFrame:
        """Recover the hourly model inputs, including hydro ceilings, from the prebuilt table."""
        return staging.select_analysis_hours(
            counterfactual.model_inputs(self.built), self.years
        )


DEFAULT_STUDY = Study()


def read_generation_hours(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Read hourly generation."""
    if study.built is not None:
        return study.built_hours()
    return staging.select_analysis_hours(
        marts.stg_generation(spark, data_dir), study.years
    )


def priced_hours(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Read hourly generation with price."""
    if study.built is not None:
        return study.built_hours()
    generation_df = read_table(spark, data_dir, "raw_generation")
    price_df = read_table(spark, data_dir, "raw_price")
    return staging.select_analysis_hours(
        staging.build_priced_generation(generation_df, price_df), study.years
    )


def read_observed_hours(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Read hourly generation with demand and price."""
    if study.built is not None:
        return study.built_hours().drop("hydro_ceiling_mw")
    return staging.select_analysis_hours(
        marts.fact_grid_demand(spark, data_dir), study.years
    )


def _with_ceilings(hourly_df: DataFrame, data_dir: str, study: Study) -> DataFrame:
    if study.built is not None:
        return study.built_hours()
    return merit_order.with_hydro_ceiling(
        hourly_df,
        read_table(hourly_df.sparkSession, data_dir, "hydro_seasonal_capacity"),
    )


def read_filled_hours(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Read hourly generation and add the hydro ceiling and merit-order fill columns."""
    hourly_df = _with_ceilings(
        read_generation_hours(spark, data_dir, study), data_dir, study
    )
    return merit_order.with_fills(hourly_df, study.assumptions)


def read_counterfactual_hours(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Read the hourly observations and compute the full counterfactual table."""
    hourly_df = _with_ceilings(
        read_observed_hours(spark, data_dir, study), data_dir, study
    )
    return counterfactual.with_counterfactual(hourly_df, study.assumptions).drop(
        "hydro_ceiling_mw"
    )
