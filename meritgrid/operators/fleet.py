"""Nuclear fleet performance metrics.

``generation_df`` is hourly generation with calendar columns, and ``fuel_totals_df`` is its aggregate from
``mix.aggregate_fuel_totals``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.assumptions import DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import mean_from_sums
from meritgrid.functions.labels import value_label


def capacity_factor(
    fuel_totals_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute annual mean nuclear output as a percentage of nameplate, rounded half-even to one decimal place."""
    scaled_output = (F.sum("nuclear_mwh") * 100).cast("decimal(18,0)")
    capacity_mwh = (F.sum("hours") * assumptions.nuclear_nameplate_mw).cast(
        "decimal(14,0)"
    )
    factor_pct = F.bround(scaled_output / capacity_mwh, 1).cast("decimal(10,1)")
    return fuel_totals_df.groupBy("grid_id", "year").agg(
        mean_from_sums("nuclear_mwh", "hours").alias("nuclear_mw"),
        factor_pct.alias("capacity_factor_pct"),
        value_label(factor_pct, "%").alias("factor_label"),
        F.lit(assumptions.benchmark_capacity_pct).alias("benchmark_pct"),
        (factor_pct >= assumptions.benchmark_capacity_pct).alias("meets_benchmark"),
    )


def seasonal_nuclear_output(generation_df: DataFrame) -> DataFrame:
    """Compute the mean and exact 10th and 90th percentiles of nuclear output per grid and calendar month.

    The percentile band shows outage seasons. Each group has at most 744 values per year of history.
    """
    percentiles = F.percentile("nuclear_mw", [0.1, 0.9])
    return generation_df.groupBy("grid_id", "month").agg(
        F.count("*").alias("n"),
        F.avg("nuclear_mw").alias("nuclear_mw"),
        percentiles[0].alias("nuclear_p10"),
        percentiles[1].alias("nuclear_p90"),
    )
