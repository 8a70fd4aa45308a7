"""Analysis of reactor refurbishments, the closest available natural experiment for a loss of nuclear output.

A refurbishment covers whole years in ``[start_year, end_year)`` and may overlap others. A grid's baseline is its years
with no refurbishment. Refurbishments are exploded to one row per year so that every join is an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.assumptions import ANALYSIS_YEARS, DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import (
    KG_PER_TONNE,
    UNITS_PER_DOLLAR,
    price_units,
    safe_divide,
)
from meritgrid.functions.labels import span_label
from meritgrid.functions.timestamps import years_between
from meritgrid.operators.counterfactual import can_reprice, price_delta
from meritgrid.operators.joins import broadcast_if_small
from meritgrid.operators.merit_order import dispatch, gas_headroom

REFURBISHMENT_KEY = ["grid_id", "unit_name", "start_year", "end_year"]


def deduplicate_refurbishments(refurbishments_df: DataFrame) -> DataFrame:
    """Return the distinct refurbishment keys, ignoring which station each is listed under."""
    return refurbishments_df.select(REFURBISHMENT_KEY).distinct()


def covered_years(years: range) -> Column:
    """Return an array of the ``years`` that a refurbishment covers, or null if there are none."""
    return years_between(F.col("start_year"), F.col("end_year") - 1, years)


def with_baseline_flag(
    df: DataFrame, refurbishments_df: DataFrame, years: range = ANALYSIS_YEARS
) -> DataFrame:
    """Add ``is_baseline`` to a DataFrame with ``grid_id`` and ``year`` columns."""
    covered_years_df = refurbishments_df.select(
        "grid_id", F.explode(covered_years(years)).alias("year")
    ).distinct()
    flags_df = covered_years_df.withColumn("is_baseline", F.lit(False))
    return df.join(flags_df.hint("merge"), ["grid_id", "year"], "left").fillna(
        {"is_baseline": True}
    )


def refurbishment_timeline(
    refurbishments_df: DataFrame, years: range = ANALYSIS_YEARS
) -> DataFrame:
    """Build a timeline row for each refurbishment, with labels and a duration clipped to the end of ``years``."""
    start = F.col("start_year")
    end = F.col("end_year")
    unit = F.col("unit_name")
    return refurbishments_df.distinct().withColumns(
        {
            "duration_years": F.least(end, F.lit(years.stop)) - start,
            "span_label": span_label(start, end),
            "short_name": F.coalesce(
                F.replace(unit, F.concat("station", F.lit(" "))), unit
            ),
        }
    )


def refurbishment_months(
    timeline_df: DataFrame, refurbishments_df: DataFrame, years: range = ANALYSIS_YEARS
) -> DataFrame:
    """Left join each month from ``mix_timeline`` to its active refurbishments, for chart shading.

    Shading excludes the last year in ``years``.
    """
    active_months_df = (
        deduplicate_refurbishments(refurbishments_df)
        .withColumn("year", F.explode(covered_years(years[:-1])))
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    return timeline_df.join(
        active_months_df.hint("merge"), ["grid_id", "year", "month"], "left"
    ).select(
        "grid_id",
        "year",
        "month",
        "unit_name",
        "start_year",
        "end_year",
        "period",
        "nuclear_mw",
        "gas_mw",
    )


def refurbishment_impact(
    hourly_df: DataFrame,
    refurbishments_df: DataFrame,
    years: range = ANALYSIS_YEARS,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Compare mean nuclear output, gas output, gas CO2 and price during each refurbishment with the grid's baseline.

    ``hourly_df`` is priced generation with calendar columns. It is aggregated by year before joining to refurbishments.
    """
    annual_df = hourly_df.groupBy("grid_id", "year").agg(
        F.count("*").alias("hour_count"),
        F.sum("nuclear_mw").alias("nuclear_mwh"),
        F.sum("gas_mw").alias("gas_mwh"),
        F.count("price").alias("priced_hours"),
        F.sum(price_units(F.col("price"))).alias("price_units"),
    )

    def period_aggs(prefix: str, condition: Column) -> list[Column]:
        def period_sum(column: str) -> Column:
            return F.sum(F.when(condition, F.col(column)))

        avg_gas_mw = safe_divide(period_sum("gas_mwh"), period_sum("hour_count"))
        return [
            F.coalesce(period_sum("hour_count"), F.lit(0)).alias(f"{prefix}hours"),
            safe_divide(period_sum("nuclear_mwh"), period_sum("hour_count")).alias(
                f"{prefix}nuclear_mw"
            ),
            avg_gas_mw.alias(f"{prefix}gas_mw"),
            (avg_gas_mw * assumptions.gas_co2 / KG_PER_TONNE).alias(
                f"{prefix}gas_co2_tonnes"
            ),
            (
                safe_divide(period_sum("price_units"), period_sum("priced_hours"))
                / UNITS_PER_DOLLAR
            ).alias(f"{prefix}price"),
        ]

    in_refurbishment = (F.col("start_year") <= F.col("year")) & (
        F.col("year") < F.col("end_year")
    )
    return (
        deduplicate_refurbishments(refurbishments_df)
        .withColumn("year", F.explode(F.lit(list(years))))
        .join(
            with_baseline_flag(annual_df, refurbishments_df, years),
            ["grid_id", "year"],
            "left",
        )
        .groupBy(REFURBISHMENT_KEY)
        .agg(
            *period_aggs("", in_refurbishment),
            *period_aggs("baseline_", F.col("is_baseline")),
        )
    )


def refurbishment_backtest(
    hourly_df: DataFrame,
    impact_df: DataFrame,
    years: range = ANALYSIS_YEARS,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Compare the predicted and observed price change for each refurbishment's nuclear shortfall.

    The shortfall is dispatched in every baseline hour of the counterfactual table ``hourly_df``. Refurbishments that
    cover the same years share a shortfall, so over ten years the join fans out to at most 55 rows per hour, regardless
    of the number of refurbishments. ``impact_df`` is the output of ``refurbishment_impact``; it is read several
    times, so materialize it first.
    """
    observed_df = impact_df.filter(
        (F.col("hours") > 0) & (F.col("baseline_hours") > 0)
    ).select(
        *REFURBISHMENT_KEY,
        (F.col("baseline_nuclear_mw") - F.col("nuclear_mw")).alias("shortfall_mw"),
        (F.col("price") - F.col("baseline_price")).alias("observed_change"),
    )
    fill = dispatch(
        F.col("shortfall_mw"), F.col("hydro_headroom_mw"), gas_headroom(assumptions)
    )
    shortfalls_df = (
        observed_df.select("grid_id", "shortfall_mw")
        .distinct()
        .withColumn("year", F.explode(F.lit(list(years))))
    )
    baseline_shortfalls_df = with_baseline_flag(shortfalls_df, impact_df, years).filter(
        "is_baseline"
    )
    predicted_df = (
        hourly_df.filter(can_reprice())
        .join(broadcast_if_small(baseline_shortfalls_df), ["grid_id", "year"])
        .groupBy("grid_id", "shortfall_mw")
        .agg(
            F.avg(price_delta(fill.gas, assumptions.gas_cost)).alias("predicted_change")
        )
    )
    return observed_df.join(predicted_df, ["grid_id", "shortfall_mw"], "left").select(
        *REFURBISHMENT_KEY,
        "shortfall_mw",
        "predicted_change",
        "observed_change",
        (F.col("predicted_change") - F.col("observed_change")).alias(
            "prediction_error"
        ),
    )
