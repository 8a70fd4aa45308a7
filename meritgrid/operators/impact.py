"""Monthly, annual and total cost and CO2 savings from nuclear output.

``hourly_df`` is the counterfactual table with calendar columns, and ``totals_df`` is its aggregate from
``impact_sums``. Each mean ignores nulls in its own column. Cost and CO2 are exact sums of the rounded hourly values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.assumptions import DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import (
    BILLION,
    KG_PER_TONNE,
    MILLION,
    UNITS_PER_DOLLAR,
    scale_to_unit,
    mean_from_sums,
    mean_price,
    percentage,
    price_units,
    safe_divide,
    sum_or_zero,
)
from meritgrid.functions.timestamps import month_start
from meritgrid.operators.counterfactual import net_co2_kg, price_delta
from meritgrid.operators.joins import join_by_year
from meritgrid.operators.ranking import with_descending_rank
from meritgrid.schemas import FUELS


def impact_sums(hourly_df: DataFrame, *period_cols: str) -> DataFrame:
    """Compute additive sums and counts per grid and period, so one monthly aggregate can roll up to every summary."""
    nuclear_share = percentage(F.col("nuclear_mw"), F.col("total_mw"))
    return hourly_df.groupBy("grid_id", *period_cols).agg(
        F.count("*").alias("hours"),
        F.count("actual_price").alias("priced_hours"),
        F.count("demand_mw").alias("demand_hours"),
        F.count(nuclear_share).alias("share_hours"),
        F.sum(price_units(F.col("actual_price"))).alias("price_units"),
        F.sum(nuclear_share).alias("share_sum"),
        *[
            F.sum(f"{name}_mw").alias(f"{name}_mwh")
            for name in ("gas_fill", "demand", "nuclear")
        ],
        *[
            F.sum(name).alias(name)
            for name in ("co2_avoided_tonnes", "cost_delta_dollars")
        ],
    )


def _with_co2_range(summary_df: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Add CO2 at the low and high gas emission factors, in tonnes per hour (from mean MW) and ``_total`` tonnes."""
    gas_fill = F.col("gas_fill_mw")
    nuclear = F.col("nuclear_mw")
    rates = {
        name: net_co2_kg(gas_fill, nuclear, factor, assumptions.nuclear_co2)
        / KG_PER_TONNE
        for name, factor in (
            ("co2_low", assumptions.gas_co2_low),
            ("co2_high", assumptions.gas_co2_high),
        )
    }
    return summary_df.withColumns(
        rates | {f"{name}_total": rate * F.col("hours") for name, rate in rates.items()}
    )


def _summarise(
    totals_df: DataFrame,
    period_cols: list[str],
    assumptions: Assumptions,
    *extra_aggs: Column,
) -> DataFrame:
    summary_df = totals_df.groupBy("grid_id", *period_cols).agg(
        F.sum("hours").alias("hours"),
        (mean_from_sums("price_units", "priced_hours") / UNITS_PER_DOLLAR).alias(
            "actual_price"
        ),
        mean_from_sums("gas_fill_mwh", "hours").alias("gas_fill_mw"),
        mean_from_sums("demand_mwh", "demand_hours").alias("demand_mw"),
        mean_from_sums("nuclear_mwh", "hours").alias("nuclear_mw"),
        F.sum("co2_avoided_tonnes").cast("decimal(28,2)").alias("co2_base"),
        sum_or_zero("cost_delta_dollars").cast("decimal(28,2)").alias("cost_delta"),
        *extra_aggs,
    )
    return _with_co2_range(summary_df, assumptions)


def monthly_impact(
    totals_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute each month's actual price, counterfactual price range, and cost and CO2 avoided.

    The range applies the price model to monthly means, so it differs from the mean of the hourly prices.
    """
    price = F.col("actual_price")
    gas_fill = F.col("gas_fill_mw")
    gas_costs = {
        "base": assumptions.gas_cost,
        "low": assumptions.gas_cost_low,
        "high": assumptions.gas_cost_high,
    }
    return _summarise(totals_df, ["year", "month"], assumptions).select(
        "grid_id",
        "year",
        "month",
        month_start(F.col("year"), F.col("month")).alias("period"),
        "actual_price",
        "gas_fill_mw",
        "demand_mw",
        "nuclear_mw",
        F.col("co2_base").alias("co2_avoided_base"),
        "cost_delta",
        *[
            (price + price_delta(gas_fill, cost)).alias(f"cf_price_{name}")
            for name, cost in gas_costs.items()
        ],
        "co2_low",
        "co2_high",
    )


def annual_impact(
    totals_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute annual cost and CO2 avoided. Partial years are not extrapolated.

    ``co2_low`` and ``co2_high`` are in tonnes per hour; use their ``_total`` columns to compare with ``co2_base``.
    """
    return _summarise(totals_df, ["year"], assumptions)


def with_real_cost(annual_df: DataFrame, deflators_df: DataFrame) -> DataFrame:
    """Add ``cpi`` and ``cost_real`` (cost in constant dollars). Both are null for years without a deflator."""
    cpi_df = deflators_df.select(F.col("cpi_year").alias("year"), "cpi")
    return join_by_year(annual_df, cpi_df, "left").withColumn(
        "cost_real", F.col("cost_delta") * F.col("cpi")
    )


def cumulative_savings(annual_df: DataFrame, deflators_df: DataFrame) -> DataFrame:
    """Return annual savings with running totals in billions. The real total is null for years without a deflator."""
    window = Window.partitionBy("grid_id").orderBy("year")
    cumulative_real_cost = F.when(
        F.col("cost_real").isNotNull(), F.sum("cost_real").over(window)
    )
    return with_real_cost(annual_df, deflators_df).select(
        "grid_id",
        "year",
        "cost_delta",
        "cpi",
        "cost_real",
        scale_to_unit(F.sum("cost_delta").over(window), BILLION).alias(
            "cost_cumulative_nominal"
        ),
        scale_to_unit(cumulative_real_cost, BILLION).alias("cost_cumulative_real"),
    )


def headline_totals(
    totals_df: DataFrame, deflators_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute each grid's CO2 avoided (megatonnes), savings (billions) and mean hourly nuclear share of generation."""
    share_aggs = [F.sum(name).alias(name) for name in ("share_sum", "share_hours")]
    annual_df = _summarise(totals_df, ["year"], assumptions, *share_aggs)
    co2_cols = ("co2_base", "co2_low", "co2_high", "co2_low_total", "co2_high_total")
    return (
        with_real_cost(annual_df, deflators_df)
        .groupBy("grid_id")
        .agg(
            *[
                scale_to_unit(F.sum(column), MILLION).alias(f"{column}_mt")
                for column in co2_cols
            ],
            scale_to_unit(F.sum("cost_delta"), BILLION).alias("savings_nominal_bn"),
            scale_to_unit(sum_or_zero("cost_real"), BILLION).alias("savings_real_bn"),
            mean_from_sums("share_sum", "share_hours").alias("nuclear_share_pct"),
        )
    )


def co2_error_bars(
    hourly_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute annual CO2 avoided in megatonnes, with error bars from the low and high gas emission factors.

    ``error_plus`` and ``error_minus`` compare hourly rates with an annual sum, matching the dashboard. The ``_total``
    columns use consistent units and should be used for reporting. Does not require demand or price.
    """
    annual_df = hourly_df.groupBy("grid_id", "year").agg(
        F.count("*").alias("hours"),
        F.avg("gas_fill_mw").alias("gas_fill_mw"),
        F.avg("nuclear_mw").alias("nuclear_mw"),
        F.sum("co2_avoided_tonnes").cast("double").alias("co2_base"),
    )
    co2_base = F.col("co2_base")
    metrics = {
        "co2_mt": co2_base,
        "error_plus": F.col("co2_high") - co2_base,
        "error_minus": co2_base - F.col("co2_low"),
        "error_plus_total": F.col("co2_high_total") - co2_base,
        "error_minus_total": co2_base - F.col("co2_low_total"),
    }
    megatonne_cols = [
        scale_to_unit(metric, MILLION).alias(name) for name, metric in metrics.items()
    ]
    return _with_co2_range(annual_df, assumptions).select(
        "grid_id", "year", *megatonne_cols
    )


def key_findings(
    hourly_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute each grid's ratio of counterfactual to actual mean price, and CO2 avoided in equivalent car-years."""
    actual = mean_price(F.col("actual_price"))
    counterfactual = mean_price(F.col("counterfactual_price"))
    co2_tonnes = F.sum("co2_avoided_tonnes")
    return hourly_df.groupBy("grid_id").agg(
        actual.alias("actual_price"),
        counterfactual.alias("counterfactual_price"),
        safe_divide(counterfactual, actual).alias("price_ratio"),
        co2_tonnes.alias("co2_avoided_tonnes"),
        scale_to_unit(co2_tonnes, assumptions.car_tonnes_per_year).alias("car_years"),
    )


def get_peak_premium_years(hourly_df: DataFrame, top_n: int = 1) -> DataFrame:
    """Return each grid's ``top_n`` years by mean price delta, excluding nulls. Ties go to the earlier year."""
    annual_df = hourly_df.groupBy("grid_id", "year").agg(
        *[
            mean_price(F.col(name)).alias(name)
            for name in ("price_delta", "counterfactual_price", "actual_price")
        ]
    )
    row_number = F.row_number().over(
        Window.partitionBy("grid_id").orderBy(F.desc("price_delta"), "year")
    )
    ranked_df = annual_df.filter(F.col("price_delta").isNotNull()).withColumn(
        "place", row_number
    )
    return ranked_df.filter(F.col("place") <= top_n).drop("place")


def grid_impact_ranking(annual_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Rank grids within each year by CO2 and cost avoided. Materialise ``annual_df`` first; it is read repeatedly."""
    year_totals_df = annual_df.groupBy("year").agg(
        F.sum("co2_base").alias("co2_of_year")
    )
    ranked_df = with_descending_rank(
        annual_df, "year", {"co2_base": "co2_rank", "cost_delta": "cost_rank"}
    )
    # Safe to broadcast: the totals have one row per year regardless of the number of grids.
    return (
        ranked_df.join(F.broadcast(year_totals_df), "year")
        .join(grids_df, "grid_id", "left")
        .select(
            "grid_id",
            "year",
            "grid_name",
            "co2_base",
            "cost_delta",
            "co2_rank",
            "cost_rank",
            percentage(F.col("co2_base"), F.col("co2_of_year")).alias("co2_share_pct"),
        )
    )


def emissions_by_fuel(generation_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Compute annual energy and actual CO2 per fuel. Fuels without an emission factor are kept with null CO2."""
    fuel_names = [fuel.upper() for fuel in FUELS]
    energy_df = (
        generation_df.groupBy("grid_id", "year")
        .agg(*[F.sum(f"{name.lower()}_mw").alias(name) for name in fuel_names])
        .unpivot(["grid_id", "year"], fuel_names, "fuel", "energy_mwh")
    )
    co2_kg = F.col("energy_mwh").cast("decimal(19,0)") * F.col(
        "co2_factor_gco2_per_kwh"
    )
    # Safe to broadcast: the lookup has one row per fuel, so at most six rows pass the filter.
    return energy_df.join(
        F.broadcast(factors_df.filter(F.col("fuel").isin(fuel_names))), "fuel", "left"
    ).select(
        "grid_id",
        "year",
        "fuel",
        "energy_mwh",
        (co2_kg / KG_PER_TONNE).cast("decimal(28,3)").alias("co2_tonnes"),
        "is_renewable",
    )
