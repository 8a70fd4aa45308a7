"""Hourly counterfactual model: price, consumer cost and CO2 if nuclear output had been zero.

Replacement gas moves the price toward the gas cost in proportion to its share of demand. That share is not capped,
and the price falls when the actual price exceeds the gas cost. Extra hydro and imports add no cost or CO2.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.assumptions import DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import (
    KG_PER_TONNE,
    UNITS_PER_DOLLAR,
    price_units,
    rounded_decimal,
)
from meritgrid.operators.merit_order import with_fills, with_hydro_ceiling
from meritgrid.schemas import FACT_COUNTERFACTUAL, FACT_GRID_DEMAND


def can_reprice() -> Column:
    """Return a predicate for hours with a non-null price and non-zero demand, as the price model requires."""
    return F.col("actual_price").isNotNull() & (F.col("demand_mw") != 0)


def price_delta(gas_fill: Column, gas_cost: Column | float) -> Column:
    """Return the unrounded change in ``actual_price`` when ``gas_fill`` MW of demand is bought at ``gas_cost``."""
    return F.try_divide(gas_fill, F.col("demand_mw")) * (
        gas_cost - F.col("actual_price").cast("double")
    )


def net_co2_kg(
    gas_fill: Column, nuclear_loss: Column, gas_co2: int, nuclear_co2: int
) -> Column:
    """Return replacement gas emissions minus the emissions of the lost nuclear output. The result can be negative."""
    return gas_fill * gas_co2 - nuclear_loss * nuclear_co2


def with_prices(fills_df: DataFrame, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Add the counterfactual prices and the cost delta, each rounded once from its exact value.

    The added columns are null unless the row satisfies ``can_reprice``.
    """
    hourly_df = fills_df.withColumn(
        "price_units", F.when(can_reprice(), price_units(F.col("actual_price")))
    )
    demand_sql = "NULLIF(demand_mw, 0)"

    def build_cost_delta_sql(gas_cost: float) -> str:
        return f"gas_fill_mw * ({round(gas_cost * UNITS_PER_DOLLAR)} - price_units)"

    def reprice(gas_cost: float) -> Column:
        return rounded_decimal(
            build_cost_delta_sql(gas_cost), demand_sql, places=4, offset="price_units"
        )

    cost_delta_sql = build_cost_delta_sql(assumptions.gas_cost)
    return hourly_df.withColumns(
        {
            "counterfactual_price": reprice(assumptions.gas_cost),
            "counterfactual_price_low": reprice(assumptions.gas_cost_low),
            "counterfactual_price_high": reprice(assumptions.gas_cost_high),
            "price_delta": rounded_decimal(cost_delta_sql, demand_sql, places=4),
            "cost_delta_dollars": rounded_decimal(
                cost_delta_sql, UNITS_PER_DOLLAR // 100, places=2
            ),
        }
    ).drop("price_units")


def with_co2(fills_df: DataFrame, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Add the CO2 avoided by nuclear output. Does not require demand or price."""
    co2_kg = net_co2_kg(
        F.col("gas_fill_mw"),
        F.col("nuclear_gap_mw"),
        assumptions.gas_co2,
        assumptions.nuclear_co2,
    )
    co2_tonnes = rounded_decimal("co2_avoided_kg", KG_PER_TONNE // 100, places=2)
    return fills_df.withColumn("co2_avoided_kg", co2_kg).withColumn(
        "co2_avoided_tonnes", co2_tonnes
    )


def with_counterfactual(
    hourly_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Add fills, prices and CO2 to ``fact_grid_demand`` rows that already have a ``hydro_ceiling_mw`` column."""
    fills_df = with_fills(
        hourly_df.withColumnRenamed("price", "actual_price"), assumptions
    )
    return with_co2(with_prices(fills_df, assumptions), assumptions)


def model_inputs(fact_df: DataFrame) -> DataFrame:
    """Convert counterfactual rows back to ``with_counterfactual`` inputs, for reruns under other assumptions."""
    ceiling = (F.col("hydro_mw") + F.col("hydro_headroom_mw")).alias("hydro_ceiling_mw")
    return fact_df.withColumnRenamed("actual_price", "price").select(
        *FACT_GRID_DEMAND.names, ceiling
    )


def fact_counterfactual(
    demand_df: DataFrame, ceilings_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Build the main hourly fact table from ``fact_grid_demand`` and the hydro ceilings."""
    return with_counterfactual(
        with_hydro_ceiling(demand_df, ceilings_df), assumptions
    ).select(FACT_COUNTERFACTUAL.names)
