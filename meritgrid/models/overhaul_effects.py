"""Estimate the effect of each overhaul on nuclear output, gas output, CO2 and price.

A direct comparison of overhaul years with other years is confounded. Instead, each grid's monthly means are regressed
on all its overhauls jointly, which separates overlapping ones, with controls for demand, wind and solar output,
seasonality and fuel costs. Fuel costs are unobserved, so the proxy is that month's deviation from the mean baseline
price in other grids with no active overhaul. Each month is weighted by its number of hours.

The estimates are causal only to the extent that these controls capture the confounders. The standard errors assume
independent months, so they tend to be underestimated.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.assumptions import ANALYSIS_YEARS, DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import KG_PER_TONNE
from meritgrid.operators.refurbishments import (
    REFURBISHMENT_KEY,
    covered_years,
    deduplicate_refurbishments,
    with_baseline_flag,
)
from meritgrid.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTCOMES = ("nuclear", "gas", "price")
CONTROLS = ["demand", "wind_and_solar", "market"]
_SPAN_KEYS = ["grid_id", "first_year", "last_year"]
_RESULT_SCHEMA = (
    "grid_id long, first_year int, last_year int, months long, units long, "
    + ", ".join(
        f"{outcome}_effect double, {outcome}_error double" for outcome in OUTCOMES
    )
)


def _build_monthly_panel(
    hourly_df: DataFrame, refurbishments: DataFrame, years: range
) -> DataFrame:
    """Aggregate outcomes and controls by grid and month, giving at most twelve rows per grid per year."""
    means = (
        hourly_df.filter(F.col("demand_mw") > 0)
        .groupBy("grid_id", "year", "month")
        .agg(
            *[F.avg(f"{name}_mw").alias(name) for name in ("nuclear", "gas", "demand")],
            F.avg(F.col("price").cast("double")).alias("price"),
            (F.avg("wind_mw") + F.avg("solar_mw")).alias("wind_and_solar"),
            F.count("*").alias("hours"),
            F.count("price").alias("priced_hours"),
        )
    )
    baseline_price = F.when(F.col("is_baseline"), F.col("price"))
    price_deviation = baseline_price - F.avg(baseline_price).over(
        Window.partitionBy("grid_id")
    )
    monthly_df = materialize(
        with_baseline_flag(means, refurbishments, years).withColumn(
            "unusual", price_deviation
        )
    )
    market = monthly_df.groupBy("year", "month").agg(
        F.sum("unusual").alias("total"), F.count("unusual").alias("grids")
    )
    grid_deviation = F.col("unusual")
    leave_one_out_mean = F.try_divide(
        F.col("total") - F.coalesce(grid_deviation, F.lit(0)),
        F.col("grids") - grid_deviation.isNotNull().cast("int"),
    )
    # Safe to broadcast: the market table has one row per month regardless of the number of grids.
    panel = monthly_df.join(F.broadcast(market), ["year", "month"]).withColumn(
        "market", F.coalesce(leave_one_out_mean, F.lit(0.0))
    )
    return panel.select(
        "grid_id", "year", "month", "hours", "priced_hours", *OUTCOMES, *CONTROLS
    )


def _least_squares(
    design: np.ndarray, outcome: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weighted least squares coefficients and standard errors, with NaN for collinear columns."""
    observed, scale = weights > 0, np.sqrt(weights)
    design = (design * scale[:, None])[observed]
    outcome = (outcome * scale)[observed]
    pseudoinverse = np.linalg.pinv(design, rcond=1e-9)
    coefficients = pseudoinverse @ outcome
    resolution = np.diag(pseudoinverse @ design)
    residual_dof = len(outcome) - round(resolution.sum())
    variance = (
        ((outcome - design @ coefficients) ** 2).sum() / residual_dof
        if residual_dof
        else np.nan
    )
    std_errors = np.sqrt(variance * (pseudoinverse**2).sum(axis=1))
    identified = np.isclose(resolution, 1, atol=1e-9, rtol=0)
    return np.where(identified, coefficients, np.nan), np.where(
        identified, std_errors, np.nan
    )


def _fit_grid(panel: pa.Table, spans: pa.Table) -> pa.Table:
    """Fit one grid's regressions. ``panel`` has one row per month, ``spans`` one per distinct overhaul year range."""
    year = panel["year"].to_numpy()[:, None]
    is_active = (spans["first_year"].to_numpy() <= year) & (
        year <= spans["last_year"].to_numpy()
    )
    if not is_active.any():
        return pa.table({})
    # Only a joint effect is identifiable for overhauls that cover exactly the same observed months.
    indicators, indicator_idx = np.unique(is_active, axis=1, return_inverse=True)
    units = np.bincount(indicator_idx, weights=spans["units"].to_numpy()).astype(int)
    seasonal_phase = np.outer(panel["month"].to_numpy(), [1, 2]) * 2 * np.pi / 12
    controls = np.column_stack([panel[name].to_numpy() for name in CONTROLS])
    scaled = controls / np.abs(controls).max(axis=0).clip(min=1)
    design = np.column_stack(
        [
            indicators,
            np.ones(len(panel)),
            scaled,
            np.sin(seasonal_phase),
            np.cos(seasonal_phase),
        ]
    )

    result = {
        **{name: spans[name] for name in _SPAN_KEYS},
        "months": is_active.sum(axis=0),
        "units": units[indicator_idx],
    }
    for outcome in OUTCOMES:
        weights = panel["priced_hours" if outcome == "price" else "hours"].to_numpy()
        effects, std_errors = _least_squares(design, panel[outcome].to_numpy(), weights)
        result[f"{outcome}_effect"] = pa.array(
            np.ma.masked_invalid(effects[indicator_idx])
        )
        result[f"{outcome}_error"] = pa.array(
            np.ma.masked_invalid(std_errors[indicator_idx])
        )
    return pa.table(result)


def estimate_overhaul_effects(
    hourly_df: DataFrame,
    refurbishments: DataFrame,
    years: range = ANALYSIS_YEARS,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Return one row per overhaul with its mean hourly effects and their standard errors.

    ``hourly_df`` is ``fact_grid_demand`` prepared for analysis. ``status`` describes how to interpret the effects:

    - ``estimated``: the effects of this overhaul alone.
    - ``joint``: the combined effects of all ``units`` overhauls that cover the same observed months. They cannot be
      attributed individually, so each row repeats the total.
    - ``not_separable``: null, because the overhaul is collinear with the grid's intercept or its other overhauls.
    - ``no_data``: null, because no observed month falls within the overhaul.

    ``price_status`` is the equivalent for the price effect, and is ``too_few_prices`` when only that effect is null.
    """
    overhaul_years = covered_years(years)
    overhauls = deduplicate_refurbishments(refurbishments).withColumns(
        {
            "first_year": F.array_min(overhaul_years),
            "last_year": F.array_max(overhaul_years),
        }
    )
    spans = (
        overhauls.filter(overhaul_years.isNotNull())
        .groupBy(_SPAN_KEYS)
        .agg(F.count("*").alias("units"))
    )
    panel = _build_monthly_panel(hourly_df, refurbishments, years)
    fits = (
        panel.groupBy("grid_id")
        .cogroup(spans.groupBy("grid_id"))
        .applyInArrow(_fit_grid, _RESULT_SCHEMA)
    )

    month_count = F.coalesce("months", F.lit(0))
    gas_effect = F.col("gas_effect")
    failure_status = F.when(month_count == 0, "no_data").when(
        gas_effect.isNull(), "not_separable"
    )
    success_status = F.when(F.col("units") > 1, "joint").otherwise("estimated")
    return overhauls.join(fits, _SPAN_KEYS, "left").select(
        *REFURBISHMENT_KEY,
        month_count.alias("months"),
        failure_status.otherwise(success_status).alias("status"),
        F.when(gas_effect.isNotNull(), F.col("units")).alias("units"),
        F.col("nuclear_effect").alias("nuclear_effect_mw"),
        gas_effect.alias("gas_effect_mw"),
        F.col("gas_error").alias("gas_error_mw"),
        (gas_effect * assumptions.gas_co2 / KG_PER_TONNE).alias(
            "co2_effect_tonnes_per_hour"
        ),
        failure_status.when(F.col("price_effect").isNull(), "too_few_prices")
        .otherwise(success_status)
        .alias("price_status"),
        "price_effect",
        "price_error",
    )
