"""Queries for the consumer cost and CO2 emissions avoided by nuclear generation."""

from pyspark.sql import DataFrame, SparkSession

from meritgrid.operators import counterfactual, impact
from meritgrid.plans.inputs import (
    DEFAULT_STUDY,
    Study,
    read_filled_hours,
    read_generation_hours,
    read_counterfactual_hours,
)
from meritgrid.plans.marts import ANALYSIS_HOURS_SQL, OBSERVED_HOURS_SQL
from meritgrid.schemas import FUELS
from meritgrid.sources.scratch import materialize
from meritgrid.sources.tables import read_table


def _summary_sql(period: str) -> str:
    return f"""
SELECT *, (gas_fill_mw * 410 - nuclear_mw * 12) / 1000 AS co2_low,
       (gas_fill_mw * 650 - nuclear_mw * 12) / 1000 AS co2_high
FROM (
    SELECT grid_id, {period}, count(*) AS hours,
           avg(actual_price) AS actual_price, avg(gas_fill_mw) AS gas_fill_mw,
           avg(demand_mw) AS demand_mw, avg(nuclear_mw) AS nuclear_mw,
           sum(co2_avoided_tonnes)::DECIMAL(28,2) AS co2_base,
           coalesce(sum(cost_delta_dollars), 0)::DECIMAL(28,2) AS cost_delta
    FROM ({ANALYSIS_HOURS_SQL}) GROUP BY ALL
)
"""


MONTHLY_IMPACT_SQL = f"""
SELECT grid_id, year, month, make_date(year, month, 1) AS period, actual_price, gas_fill_mw, demand_mw, nuclear_mw,
       co2_base AS co2_avoided_base, cost_delta,
       actual_price + gas_fill_mw / nullif(demand_mw, 0) * (95 - actual_price) AS cf_price_base,
       actual_price + gas_fill_mw / nullif(demand_mw, 0) * (70 - actual_price) AS cf_price_low,
       actual_price + gas_fill_mw / nullif(demand_mw, 0) * (120 - actual_price) AS cf_price_high,
       co2_low, co2_high
FROM ({_summary_sql("year, month")})
"""


def monthly_impact(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the actual price, no-nuclear price range, and avoided cost and CO2 for each month."""
    totals_df = impact.impact_sums(
        read_counterfactual_hours(spark, data_dir, study), "year", "month"
    )
    return impact.monthly_impact(totals_df, study.assumptions)


ANNUAL_IMPACT_SQL = f"""
SELECT *, co2_low * hours AS co2_low_total, co2_high * hours AS co2_high_total FROM ({_summary_sql("year")})
"""


def annual_impact(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the annual consumer cost and CO2 avoided by nuclear generation."""
    return impact.annual_impact(
        impact.impact_sums(read_counterfactual_hours(spark, data_dir, study), "year"),
        study.assumptions,
    )


CUMULATIVE_SAVINGS_SQL = f"""
SELECT grid_id, year, cost_delta, cpi, (cost_delta * cpi)::DECIMAL(33,4) AS cost_real,
       sum(cost_delta) OVER so_far / 1e9 AS cost_cumulative_nominal,
       CASE WHEN cpi IS NOT NULL THEN sum(cost_delta * cpi) OVER so_far / 1e9 END AS cost_cumulative_real
FROM ({ANNUAL_IMPACT_SQL}) LEFT JOIN cpi_deflators ON cpi_year = year
WINDOW so_far AS (PARTITION BY grid_id ORDER BY year)
"""


def cumulative_savings(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute annual and cumulative consumer savings in nominal and inflation-adjusted dollars."""
    deflators_df = read_table(spark, data_dir, "cpi_deflators")
    return impact.cumulative_savings(
        annual_impact(spark, data_dir, study), deflators_df
    )


HEADLINE_TOTALS_SQL = f"""
SELECT * FROM (
    SELECT grid_id, sum(co2_base) / 1e6 AS co2_base_mt, sum(co2_low) / 1e6 AS co2_low_mt,
           sum(co2_high) / 1e6 AS co2_high_mt, sum(co2_low_total) / 1e6 AS co2_low_total_mt,
           sum(co2_high_total) / 1e6 AS co2_high_total_mt, sum(cost_delta) / 1e9 AS savings_nominal_bn,
           coalesce(sum(cost_delta * cpi), 0) / 1e9 AS savings_real_bn
    FROM ({ANNUAL_IMPACT_SQL}) LEFT JOIN cpi_deflators ON cpi_year = year GROUP BY ALL
) JOIN (
    SELECT grid_id, avg(100.0 * nuclear_mw / nullif(total_mw, 0)) AS nuclear_share_pct
    FROM ({OBSERVED_HOURS_SQL}) GROUP BY ALL
) USING (grid_id)
"""


def headline_totals(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize each grid's avoided CO2 and its range, consumer savings, and nuclear share of generation."""
    totals_df = impact.impact_sums(
        read_counterfactual_hours(spark, data_dir, study), "year"
    )
    return impact.headline_totals(
        totals_df, read_table(spark, data_dir, "cpi_deflators"), study.assumptions
    )


CO2_ERROR_BARS_SQL = f"""
SELECT grid_id, year, co2_base / 1e6 AS co2_mt,
       (co2_high - co2_base) / 1e6 AS error_plus, (co2_base - co2_low) / 1e6 AS error_minus,
       (co2_high_total - co2_base) / 1e6 AS error_plus_total, (co2_base - co2_low_total) / 1e6 AS error_minus_total
FROM ({ANNUAL_IMPACT_SQL})
"""


def co2_error_bars(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute annual avoided CO2 in megatonnes, with error bars from the range of gas emission factors."""
    hourly_df = counterfactual.with_co2(
        read_filled_hours(spark, data_dir, study), study.assumptions
    )
    return impact.co2_error_bars(hourly_df, study.assumptions)


KEY_FINDINGS_SQL = f"""
SELECT grid_id, avg(hours.actual_price) AS actual_price, avg(hours.counterfactual_price) AS counterfactual_price,
       avg(hours.counterfactual_price) / nullif(avg(hours.actual_price), 0) AS price_ratio,
       sum(hours.co2_avoided_tonnes)::DECIMAL(28,2) AS co2_avoided_tonnes,
       sum(hours.co2_avoided_tonnes) / 4.6 AS car_years
FROM ({ANALYSIS_HOURS_SQL}) hours GROUP BY ALL
"""


def key_findings(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each grid's counterfactual-to-actual price ratio and its avoided CO2 in car-year equivalents."""
    return impact.key_findings(
        read_counterfactual_hours(spark, data_dir, study), study.assumptions
    )


PEAK_PREMIUM_YEAR_SQL = f"""
SELECT * FROM (
    SELECT grid_id, year, avg(price_delta) AS price_delta, avg(counterfactual_price) AS counterfactual_price,
           avg(actual_price) AS actual_price
    FROM ({ANALYSIS_HOURS_SQL}) GROUP BY ALL
)
WHERE price_delta IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY price_delta DESC, year) = 1
"""


def peak_premium_year(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the year with the highest mean no-nuclear price premium for each grid."""
    return impact.get_peak_premium_years(
        read_counterfactual_hours(spark, data_dir, study)
    )


GRID_IMPACT_RANKING_SQL = f"""
SELECT grid_id, year, grid_name, co2_base, cost_delta,
       rank() OVER (PARTITION BY year ORDER BY co2_base DESC)::INT AS co2_rank,
       rank() OVER (PARTITION BY year ORDER BY cost_delta DESC)::INT AS cost_rank,
       100 * co2_base / nullif(sum(co2_base) OVER (PARTITION BY year), 0) AS co2_share_pct
FROM ({ANNUAL_IMPACT_SQL}) LEFT JOIN grids USING (grid_id)
"""


def grid_impact_ranking(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank grids by avoided CO2 and cost within each year, and add their share of that year's avoided CO2."""
    annual_df = materialize(
        annual_impact(spark, data_dir, study).select(
            "grid_id", "year", "co2_base", "cost_delta"
        )
    )
    return impact.grid_impact_ranking(annual_df, read_table(spark, data_dir, "grids"))


EMISSIONS_BY_FUEL_SQL = f"""
SELECT grid_id, year, fuel, energy_mwh,
       (energy_mwh::DECIMAL(24,0) * co2_factor_gco2_per_kwh * 0.001)::DECIMAL(28,3) AS co2_tonnes, is_renewable
FROM (
    SELECT grid_id, year, unnest({[fuel.upper() for fuel in FUELS]}) AS fuel,
           unnest([{", ".join(f"sum({fuel}_mw)::BIGINT" for fuel in FUELS)}]) AS energy_mwh
    FROM ({OBSERVED_HOURS_SQL}) GROUP BY grid_id, year
) LEFT JOIN fuel_co2_factors USING (fuel)
"""


def emissions_by_fuel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute annual energy output and actual CO2 emissions by fuel."""
    emission_factors_df = read_table(spark, data_dir, "fuel_co2_factors")
    return impact.emissions_by_fuel(
        read_generation_hours(spark, data_dir, study), emission_factors_df
    )
