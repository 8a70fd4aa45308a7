"""Hourly supply tightness features, normalised to be comparable across grids of different sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritgrid.functions.arithmetic import clamp


def gas_reliance() -> Column:
    """Return the square root of the gas share of generation, in [0, 1], or null unless generation is positive.

    The square root gives more resolution at small shares, where price changes fastest.
    """
    total = F.col("total_mw")
    return F.when(
        total > 0, F.sqrt(clamp(F.try_divide(F.col("gas_mw"), total), 0.0, 1.0))
    )


def demand_coverage(*fuels: str) -> Column:
    """Return the share of demand covered by ``fuels``, clamped to [0, 2], or null unless demand is positive."""
    output = sum(F.col(f"{fuel}_mw").cast("long") for fuel in fuels)
    demand = F.col("demand_mw")
    return F.when(demand > 0, clamp(F.try_divide(output, demand), 0.0, 2.0))


def low_cost_coverage() -> Column:
    """Return the share of demand covered by fuels with near-zero marginal cost."""
    return demand_coverage("nuclear", "hydro", "wind", "solar")
