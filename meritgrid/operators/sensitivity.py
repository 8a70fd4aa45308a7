"""Sensitivity of the totals to model assumptions, and estimates of the cost omitted for unpriced hours."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.assumptions import DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import KG_PER_TONNE, sum_or_zero
from meritgrid.functions.timestamps import year_of
from meritgrid.operators.counterfactual import can_reprice, net_co2_kg
from meritgrid.operators.merit_order import dispatch, gas_headroom

COST_COLUMNS = ("demand_mw", "gas_fill_mw", "cost_delta_dollars")


def build_sensitivity_variants(base: Assumptions = DEFAULTS) -> dict[str, Assumptions]:
    """Return the base case plus low and high variants of gas cost, emission factor and fleet capacity (+/-20%)."""
    return {
        "base": base,
        "low_gas_cost": replace(base, gas_cost=base.gas_cost_low),
        "high_gas_cost": replace(base, gas_cost=base.gas_cost_high),
        "low_gas_co2": replace(base, gas_co2=base.gas_co2_low),
        "high_gas_co2": replace(base, gas_co2=base.gas_co2_high),
        "smaller_gas_fleet": replace(base, gas_ceiling_mw=base.gas_ceiling_mw * 4 // 5),
        "larger_gas_fleet": replace(base, gas_ceiling_mw=base.gas_ceiling_mw * 6 // 5),
    }


def assumption_sensitivity(
    hourly_df: DataFrame, variants: Mapping[str, Assumptions]
) -> DataFrame:
    """Compute unrounded total cost, CO2 and imports per grid and variant in a single pass over the hourly data."""
    gap = F.col("nuclear_gap_mw")

    def variant_totals_agg(name: str, assumptions: Assumptions) -> Column:
        fill = dispatch(gap, F.col("hydro_headroom_mw"), gas_headroom(assumptions))
        co2_kg = net_co2_kg(
            F.sum(fill.gas), F.sum(gap), assumptions.gas_co2, assumptions.nuclear_co2
        )
        return F.struct(
            F.lit(name).alias("variant"),
            sum_or_zero(
                fill.gas * (assumptions.gas_cost - F.col("billed_price"))
            ).alias("cost_delta"),
            (co2_kg / KG_PER_TONNE).alias("co2_tonnes"),
            F.sum(fill.imports).alias("import_mwh"),
        )

    return (
        hourly_df.withColumn(
            "billed_price", F.when(can_reprice(), F.col("actual_price").cast("double"))
        )
        .groupBy("grid_id")
        .agg(
            F.array(
                *[variant_totals_agg(*variant) for variant in variants.items()]
            ).alias("variants")
        )
        .select("grid_id", F.inline("variants"))
    )


def unpriced_hours_cost(
    hourly_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Sum the avoided cost for priced hours and estimate it for unpriced hours, per grid and year.

    ``hourly_df`` must have ``price``, ``estimated_price`` and the ``COST_COLUMNS`` of the counterfactual table. As with
    priced hours, unpriced hours are included only if their demand is non-zero.
    """
    needs_estimate = F.col("price").isNull() & (F.col("demand_mw") != 0)
    estimated_cost = F.when(
        needs_estimate,
        F.col("gas_fill_mw") * (assumptions.gas_cost - F.col("estimated_price")),
    )
    return hourly_df.groupBy("grid_id", year_of("datetime").alias("year")).agg(
        F.count("cost_delta_dollars").alias("priced_hours"),
        sum_or_zero("cost_delta_dollars").alias("cost_delta"),
        F.count(estimated_cost).alias("estimated_hours"),
        sum_or_zero(estimated_cost).alias("estimated_cost_delta"),
    )
