"""Nuclear fleet queries: performance, refurbishment impact and model backtesting."""

from pyspark.sql import DataFrame, SparkSession

from meritgrid.operators import fleet, mix, refurbishments
from meritgrid.plans.inputs import (
    DEFAULT_STUDY,
    Study,
    read_generation_hours,
    read_counterfactual_hours,
    priced_hours,
)
from meritgrid.plans.marts import ANALYSIS_HOURS_SQL, OBSERVED_HOURS_SQL
from meritgrid.plans.profiles import MIX_TIMELINE_SQL, mix_timeline
from meritgrid.sources.scratch import materialize
from meritgrid.sources.tables import read_table

CAPACITY_FACTOR_SQL = f"""
SELECT grid_id, year, avg(hours.nuclear_mw) AS nuclear_mw,
       (round_even(1000 * sum(hours.nuclear_mw) / (13500 * count(*)), 0) / 10)::DECIMAL(10,1) AS capacity_factor_pct,
       capacity_factor_pct || '%' AS factor_label, 85 AS benchmark_pct, capacity_factor_pct >= 85 AS meets_benchmark
FROM ({OBSERVED_HOURS_SQL}) hours GROUP BY grid_id, year
"""


def capacity_factor(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the annual nuclear capacity factor from nameplate capacity and compare it with the industry benchmark."""
    return fleet.capacity_factor(
        mix.aggregate_fuel_totals(
            read_generation_hours(spark, data_dir, study), "year"
        ),
        study.assumptions,
    )


SEASONAL_NUCLEAR_OUTPUT_SQL = f"""
SELECT grid_id, month, count(*) AS n, avg(hours.nuclear_mw) AS nuclear_mw,
       quantile_cont(hours.nuclear_mw, 0.1) AS nuclear_p10, quantile_cont(hours.nuclear_mw, 0.9) AS nuclear_p90
FROM ({OBSERVED_HOURS_SQL}) hours GROUP BY ALL
"""


def seasonal_nuclear_output(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the mean and the 10th and 90th percentiles of nuclear output by calendar month."""
    return fleet.seasonal_nuclear_output(read_generation_hours(spark, data_dir, study))


OVERHAULS_SQL = (
    "SELECT DISTINCT grid_id, unit_name, start_year, end_year FROM refurbishments"
)

REFURBISHMENT_MONTHS_SQL = f"""
SELECT months.grid_id, year, month, unit_name, start_year, end_year, period, nuclear_mw, gas_mw
FROM ({MIX_TIMELINE_SQL}) months
LEFT JOIN ({OVERHAULS_SQL}) overhauls
       ON overhauls.grid_id = months.grid_id AND start_year <= year AND year < least(end_year, 2024)
"""


def refurbishment_months(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Join each month of the output timeline to any overlapping refurbishments, for chart shading."""
    refurbishments_df = read_table(spark, data_dir, "refurbishments")
    return refurbishments.refurbishment_months(
        mix_timeline(spark, data_dir, study), refurbishments_df, study.years
    )


REFURBISHMENT_TIMELINE_SQL = """
SELECT DISTINCT *, least(end_year, 2025) - start_year AS duration_years,
       start_year || '\N{EN DASH}' || end_year AS span_label,
       coalesce(replace(unit_name, station || ' ', ''), unit_name) AS short_name
FROM refurbishments
"""


def refurbishment_timeline(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the display duration and labels for each refurbishment."""
    return refurbishments.refurbishment_timeline(
        read_table(spark, data_dir, "refurbishments"), study.years
    )


BASELINE_HOURS_SQL = f"""
SELECT * FROM ({ANALYSIS_HOURS_SQL}) hours
ANTI JOIN refurbishments ON refurbishments.grid_id = hours.grid_id AND start_year <= year AND year < end_year
"""

REFURBISHMENT_IMPACT_SQL = f"""
WITH during AS (
    SELECT overhauls.*, count(datetime) AS hours, avg(h.nuclear_mw) AS nuclear_mw, avg(h.gas_mw) AS gas_mw,
           avg(h.gas_mw) * 490 / 1000 AS gas_co2_tonnes, avg(h.price) AS price
    FROM ({OVERHAULS_SQL}) overhauls
    LEFT JOIN ({OBSERVED_HOURS_SQL}) h ON overhauls.grid_id = h.grid_id AND start_year <= year AND year < end_year
    GROUP BY ALL
), baseline AS (
    SELECT grid_id, count(*) AS baseline_hours, avg(nuclear_mw) AS baseline_nuclear_mw, avg(gas_mw) AS baseline_gas_mw,
           avg(gas_mw) * 490 / 1000 AS baseline_gas_co2_tonnes, avg(actual_price) AS baseline_price
    FROM ({BASELINE_HOURS_SQL}) GROUP BY ALL
)
SELECT * REPLACE (coalesce(baseline_hours, 0) AS baseline_hours) FROM during LEFT JOIN baseline USING (grid_id)
"""


def refurbishment_impact(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare nuclear output, gas output, gas CO2 and price per refurbishment with the no-refurbishment baseline."""
    hourly_df = priced_hours(spark, data_dir, study)
    refurbishments_df = read_table(spark, data_dir, "refurbishments")
    return refurbishments.refurbishment_impact(
        hourly_df, refurbishments_df, study.years, study.assumptions
    )


REFURBISHMENT_BACKTEST_SQL = f"""
SELECT grid_id, unit_name, start_year, end_year, shortfall_mw,
       avg(least(greatest(shortfall_mw - hydro_headroom_mw, 0), greatest(10500 - gas_mw, 0))
           / nullif(demand_mw, 0) * (95 - actual_price)) AS predicted_change,
       observed_change, predicted_change - observed_change AS prediction_error
FROM (
    SELECT grid_id, unit_name, start_year, end_year,
           baseline_nuclear_mw - nuclear_mw AS shortfall_mw, price - baseline_price AS observed_change
    FROM ({REFURBISHMENT_IMPACT_SQL}) WHERE hours > 0
) JOIN ({BASELINE_HOURS_SQL}) USING (grid_id)
GROUP BY grid_id, unit_name, start_year, end_year, shortfall_mw, observed_change
"""


def refurbishment_backtest(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare the predicted and observed price change for each refurbishment's output shortfall."""
    hourly_df = read_counterfactual_hours(spark, data_dir, study)
    impact_df = materialize(refurbishment_impact(spark, data_dir, study))
    return refurbishments.refurbishment_backtest(
        hourly_df, impact_df, study.years, study.assumptions
    )
