"""Hydro ceilings derived from historical generation.

Water availability and outages keep hydro well below nameplate capacity, so a high percentile of a month's actual
output is a more realistic limit on what it could add.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from meritgrid.assumptions import DEFAULTS, REPORT_YEARS, Assumptions
from meritgrid.functions.arithmetic import sum_or_zero
from meritgrid.functions.labels import month_name
from meritgrid.functions.timestamps import in_years, month_of
from meritgrid.operators.counterfactual import with_counterfactual
from meritgrid.operators.merit_order import join_by_month, deduplicate_monthly_ceilings

CEILING_QUANTILE = 0.95


def _group_by_calendar_month(generation_df: DataFrame, years: range) -> GroupedData:
    history_df = generation_df.filter(in_years("datetime", years))
    return history_df.groupBy("grid_id", month_of("datetime").alias("month_no"))


def derive_hydro_ceilings(
    generation_df: DataFrame,
    quantile: float = CEILING_QUANTILE,
    years: range = REPORT_YEARS,
) -> DataFrame:
    """Compute the exact percentile of hourly hydro output per grid and calendar month, both raw and in whole MW.

    Each group has at most 744 values per year in ``years``.
    """
    percentile = F.percentile("hydro_mw", quantile)
    # Round to four places first, since floating-point error in the interpolation can shift an exact .5 tie.
    rounded_mw = F.round(F.round(F.col("hydro_p95"), 4)).cast("int")
    return (
        _group_by_calendar_month(generation_df, years)
        .agg(F.count("*").alias("n"), percentile.alias("hydro_p95"))
        .select(
            "grid_id",
            "month_no",
            month_name(F.col("month_no")).alias("month_name"),
            "n",
            "hydro_p95",
            rounded_mw.alias("hydro_seasonal_max_mw"),
        )
    )


def approx_hydro_ceilings(
    generation_df: DataFrame,
    quantile: float = CEILING_QUANTILE,
    years: range = REPORT_YEARS,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate ceilings with a quantile sketch. Each is an observed value with rank error within ``1 / accuracy``."""
    return _group_by_calendar_month(generation_df, years).agg(
        F.count("*").alias("n"),
        F.percentile_approx("hydro_mw", quantile, accuracy).alias(
            "hydro_seasonal_max_mw"
        ),
    )


def derived_ceilings_impact(
    hourly_df: DataFrame,
    lookup_df: DataFrame,
    derived_df: DataFrame,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Compute annual fills, cost and CO2 under the lookup and derived ceilings in one pass over the hourly data."""

    def build_scenario(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("ceilings"), F.col(name).alias("hydro_ceiling_mw")
        )

    for name, ceilings_df in (("listed", lookup_df), ("derived", derived_df)):
        hourly_df = join_by_month(
            hourly_df,
            deduplicate_monthly_ceilings(ceilings_df).withColumnRenamed(
                "hydro_ceiling_mw", name
            ),
        )
    scenarios_df = hourly_df.select(
        "*", F.inline(F.array(build_scenario("listed"), build_scenario("derived")))
    )
    return (
        with_counterfactual(scenarios_df, assumptions)
        .groupBy("grid_id", "year", "ceilings")
        .agg(
            *[
                F.sum(f"{source}_fill_mw").alias(f"{source}_fill_mwh")
                for source in ("hydro", "gas", "import")
            ],
            *[
                sum_or_zero(column).alias(column)
                for column in ("cost_delta_dollars", "co2_avoided_tonnes")
            ],
        )
    )
