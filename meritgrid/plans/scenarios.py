"""What-if analysis: partial outages, alternative gas costs and hydro ceilings, and domestic supply limits."""

from pyspark.sql import DataFrame, SparkSession

from meritgrid.operators import episodes, hydro, merit_order, scenarios, sensitivity
from meritgrid.plans.inputs import (
    DEFAULT_STUDY,
    Study,
    read_filled_hours,
    read_counterfactual_hours,
    read_observed_hours,
)
from meritgrid.plans.marts import ANALYSIS_HOURS_SQL
from meritgrid.sources.tables import read_table


def _adjusted_hours_sql(scenarios_sql: str) -> str:
    """Build SQL that joins each hour to every scenario covering its year and scales the hour's replacement supply."""
    return f"""
SELECT *, reduction_pct / 100 AS r,
       r * nuclear_gap_mw AS adj_nuclear_gap, r * hydro_fill_mw AS adj_hydro_fill,
       r * gas_fill_mw AS adj_gas_fill, r * import_fill_mw AS adj_import_fill,
       adj_gas_fill / nullif(demand_mw, 0) AS adj_share,
       adj_share * (gas_cost - actual_price) AS adj_price_delta,
       actual_price + adj_price_delta AS adj_cf_price,
       adj_price_delta * demand_mw AS adj_cost_delta,
       (adj_gas_fill * 490 - adj_nuclear_gap * 12) / 1e9 AS adj_co2_mt
FROM ({ANALYSIS_HOURS_SQL}) JOIN ({scenarios_sql}) ON year BETWEEN first_year AND last_year
"""


SWEPT_HOURS_SQL = _adjusted_hours_sql("FROM scenarios")

SCENARIO_HOURS_SQL = f"""
SELECT grid_id, datetime, adj_nuclear_gap, adj_hydro_fill, adj_gas_fill, adj_import_fill,
       adj_price_delta, adj_cf_price, adj_cost_delta, adj_co2_mt
FROM ({_adjusted_hours_sql("SELECT 50 AS reduction_pct, 95 AS gas_cost, 2015 AS first_year, 2024 AS last_year")})
"""


def scenario_hours(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    reduction_pct: float = 50,
) -> DataFrame:
    """Reprice every hour for one scenario. Defaults to a 50% nuclear reduction at the base gas cost."""
    hourly_df = read_counterfactual_hours(spark, data_dir, study)
    return scenarios.apply_hourly_scenario(
        hourly_df, reduction_pct, study.assumptions.gas_cost, study.assumptions
    )


def what_if(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    reduction_pct: float = 100,
) -> DataFrame:
    """Return annual prices, replacement supply, cost and CO2 for one scenario. Defaults to a 100% nuclear reduction."""
    return scenarios.what_if(
        read_counterfactual_hours(spark, data_dir, study),
        reduction_pct,
        study.assumptions,
    )


SCENARIO_KPIS_SQL = f"""
SELECT scenario_id, grid_id, count(DISTINCT year)::INT AS years,
       avg(adj_cf_price) AS avg_cf_price, avg(actual_price) AS avg_actual_price,
       avg_cf_price - avg_actual_price AS price_difference,
       coalesce(sum(adj_cost_delta), 0) / years / 1e9 AS cost_per_year_bn,
       sum(adj_co2_mt) / years AS co2_per_year_mt, avg(adj_gas_fill) AS avg_gas_fill_mw
FROM ({SWEPT_HOURS_SQL}) GROUP BY scenario_id, grid_id
"""


def scenario_kpis(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute KPIs per scenario and grid: price, additional annual cost and CO2, and required gas output."""
    basis_df = scenarios.aggregate_scenario_basis(
        read_counterfactual_hours(spark, data_dir, study)
    )
    return scenarios.scenario_kpis(
        basis_df,
        read_table(spark, data_dir, "scenarios"),
        study.years,
        study.assumptions,
    )


SCENARIO_ANNUAL_SQL = f"""
SELECT scenario_id, grid_id, year, avg(hours.actual_price) AS actual_price, avg(adj_cf_price) AS cf_price,
       avg(hours.actual_price + adj_share * (70 - hours.actual_price)) AS cf_price_low,
       avg(hours.actual_price + adj_share * (120 - hours.actual_price)) AS cf_price_high,
       avg(adj_hydro_fill) AS hydro_fill, avg(adj_gas_fill) AS gas_fill, avg(adj_import_fill) AS import_fill
FROM ({SWEPT_HOURS_SQL}) hours GROUP BY ALL
"""


def scenario_annual(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the annual price band and replacement supply per scenario and grid."""
    basis_df = scenarios.aggregate_scenario_basis(
        read_counterfactual_hours(spark, data_dir, study)
    )
    return scenarios.scenario_annual(
        basis_df,
        read_table(spark, data_dir, "scenarios"),
        study.years,
        study.assumptions,
    )


SCENARIO_FILL_LAYERS_SQL = f"""
SELECT *, lower_mw + mean_mw AS upper_mw
FROM (
    SELECT scenario_id, grid_id, year, unnest([1, 2, 3]) AS layer_no,
           unnest(['Hydro fill', 'Gas fill', 'Import fill']) AS fill_label,
           unnest([hydro_fill, gas_fill, import_fill]) AS mean_mw,
           unnest([0, hydro_fill, hydro_fill + gas_fill]) AS lower_mw
    FROM ({SCENARIO_ANNUAL_SQL})
)
"""


def scenario_fill_layers(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the hydro, gas and import supply that fills the nuclear gap, as stacked layers per scenario and year."""
    scenarios_df = read_table(spark, data_dir, "scenarios")
    return scenarios.scenario_fill_layers(
        read_filled_hours(spark, data_dir, study), scenarios_df, study.years
    )


SCENARIO_REDISPATCH_SQL = f"""
SELECT scenario_id, grid_id, avg(hydro) AS hydro_fill, avg(gas) AS gas_fill, avg(gap - hydro - gas) AS import_fill,
       avg(adj_gas_fill) AS scaled_gas_fill,
       coalesce(sum(gas * (gas_cost - actual_price)) FILTER (demand_mw <> 0), 0)::DOUBLE AS cost_delta,
       sum(gas * 490 - gap * 12) / 1000 AS co2_tonnes
FROM (
    SELECT *, (nuclear_gap_mw * reduction_pct)::DECIMAL(20,0) * 0.01 AS gap, least(gap, hydro_headroom_mw) AS hydro,
           least(gap - hydro, greatest(10500 - gas_mw, 0)) AS gas
    FROM ({SWEPT_HOURS_SQL})
) GROUP BY ALL
"""


def scenario_redispatch(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Redispatch each partial outage in merit order and include the linearly scaled gas fill for comparison."""
    scenarios_df = read_table(spark, data_dir, "scenarios")
    hourly_df = read_counterfactual_hours(spark, data_dir, study)
    return scenarios.scenario_redispatch(
        hourly_df, scenarios_df, study.years, study.assumptions
    )


ASSUMPTION_SENSITIVITY_SQL = f"""
SELECT grid_id, variant, coalesce(sum(gas * (cost - actual_price)) FILTER (demand_mw <> 0), 0)::DOUBLE AS cost_delta,
       sum(gas * co2 - nuclear_gap_mw * 12) / 1000 AS co2_tonnes,
       sum(nuclear_gap_mw - hydro_fill_mw - gas)::BIGINT AS import_mwh
FROM (
    SELECT *, least(nuclear_gap_mw - hydro_fill_mw, greatest(fleet - gas_mw, 0)) AS gas
    FROM (
        SELECT *, unnest(['base', 'low_gas_cost', 'high_gas_cost', 'low_gas_co2', 'high_gas_co2',
                          'smaller_gas_fleet', 'larger_gas_fleet']) AS variant,
               unnest([95, 70, 120, 95, 95, 95, 95]) AS cost, unnest([490, 490, 490, 410, 650, 490, 490]) AS co2,
               unnest([10500, 10500, 10500, 10500, 10500, 8400, 12600]) AS fleet
        FROM ({ANALYSIS_HOURS_SQL})
    )
) GROUP BY ALL
"""


def assumption_sensitivity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each grid's total cost, CO2 and imports, varying one assumption at a time."""
    variants = sensitivity.build_sensitivity_variants(study.assumptions)
    return sensitivity.assumption_sensitivity(
        read_counterfactual_hours(spark, data_dir, study), variants
    )


def consecutive_runs_sql(hours_sql: str, aggregates_sql: str) -> str:
    """Build gaps-and-islands SQL for consecutive hours. Within a run, the hour minus its row number is constant."""
    return f"""
SELECT grid_id, min(datetime) AS start_hour, max(datetime) AS end_hour, count(*) AS hours, {aggregates_sql}
FROM (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY grid_id ORDER BY datetime)) AS run FROM ({hours_sql})
) GROUP BY grid_id, run
"""


IMPORT_EPISODES_SQL = consecutive_runs_sql(
    f"FROM ({ANALYSIS_HOURS_SQL}) WHERE import_fill_mw > 0",
    "sum(import_fill_mw)::BIGINT AS import_mwh, max(import_fill_mw) AS peak_import_mw",
)


def import_episodes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find runs of consecutive hours in which hydro and gas could not replace nuclear output."""
    return episodes.import_episodes(read_filled_hours(spark, data_dir, study))


TOLERABLE_NUCLEAR_LOSS_SQL = f"""
WITH RECURSIVE hours AS MATERIALIZED (
    SELECT grid_id, nuclear_mw, total_mw, hydro_headroom_mw + greatest(10500 - gas_mw, 0) AS spare
    FROM ({ANALYSIS_HOURS_SQL})
), bisection AS (
    SELECT grid_id, sum(total_mw)::BIGINT AS generation_mwh, 0 AS low, greatest(max(nuclear_mw), 0) AS high
    FROM hours GROUP BY grid_id
    UNION ALL
    SELECT grid_id, generation_mwh, if(tolerable, middle, low), if(tolerable, high, middle - 1)
    FROM (
        SELECT grid_id, generation_mwh, low, high, (low + high + 1) // 2 AS middle,
               1000 * sum(greatest(least((low + high + 1) // 2, nuclear_mw) - spare, 0))
                   <= greatest(generation_mwh, 0) AS tolerable
        FROM bisection JOIN hours USING (grid_id) WHERE low < high GROUP BY grid_id, generation_mwh, low, high
    )
)
SELECT grid_id, generation_mwh, low AS max_loss_mw,
       sum(greatest(least(low, nuclear_mw) - spare, 0))::BIGINT AS import_mwh
FROM bisection JOIN hours USING (grid_id) WHERE low = high GROUP BY ALL
"""


def tolerable_nuclear_loss(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find the maximum nuclear output each grid could lose while imports stay within 0.1% of its generation."""
    return merit_order.tolerable_nuclear_loss(
        read_filled_hours(spark, data_dir, study), assumptions=study.assumptions
    )


DERIVE_HYDRO_CEILINGS_SQL = """
SELECT grid_id, month(datetime)::INT AS month_no, monthname(datetime) AS month_name, count(*) AS n,
       quantile_cont(hydro_mw, 0.95) AS hydro_p95, round(hydro_p95::DECIMAL(18,2))::INT AS hydro_seasonal_max_mw
FROM raw_generation WHERE year(datetime) BETWEEN 2015 AND 2025 GROUP BY 1, 2, 3
"""


def derive_hydro_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive monthly hydro ceilings as the 95th percentile of historical hourly hydro output."""
    return hydro.derive_hydro_ceilings(read_table(spark, data_dir, "raw_generation"))


def approx_hydro_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly hydro ceilings using a quantile sketch."""
    return hydro.approx_hydro_ceilings(read_table(spark, data_dir, "raw_generation"))


DERIVED_CEILINGS_IMPACT_SQL = f"""
SELECT grid_id, year, ceilings, sum(hydro_fill_mw)::BIGINT AS hydro_fill_mwh, sum(gas_fill_mw)::BIGINT AS gas_fill_mwh,
       sum(import_fill_mw)::BIGINT AS import_fill_mwh,
       coalesce(sum(cost_delta_dollars), 0)::DECIMAL(28,2) AS cost_delta_dollars,
       sum(co2_avoided_tonnes)::DECIMAL(28,2) AS co2_avoided_tonnes
FROM (
    SELECT 'listed' AS ceilings, * FROM ({ANALYSIS_HOURS_SQL})
    UNION ALL
    SELECT 'derived', * FROM (WITH hydro_seasonal_capacity AS ({DERIVE_HYDRO_CEILINGS_SQL}) {ANALYSIS_HOURS_SQL})
) GROUP BY ALL
"""


def derived_ceilings_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annual results under the lookup table's hydro ceilings and under ceilings derived from history."""
    listed_ceilings = read_table(spark, data_dir, "hydro_seasonal_capacity")
    derived_ceilings = derive_hydro_ceilings(spark, data_dir)
    return hydro.derived_ceilings_impact(
        read_observed_hours(spark, data_dir), listed_ceilings, derived_ceilings
    )
