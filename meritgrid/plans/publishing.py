"""Dry runs of the publishing jobs. Each writes to a scratch directory and reports on the output it reads back."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.functions.arithmetic import mean_price, sum_or_zero
from meritgrid.jobs import refresh
from meritgrid.jobs.dashboard import publish_dashboard
from meritgrid.jobs.ingest import ingest_all
from meritgrid.jobs.marts import COUNTERFACTUAL, Marts
from meritgrid.plans import fleet, impact, loads, marts, profiles, scenarios
from meritgrid.sources.catalog import Namespace
from meritgrid.sources.export import read_analysis_hours, read_export, write_export
from meritgrid.sources.lookups import publish_lookup
from meritgrid.sources.reports import reports_in_tables
from meritgrid.sources.scratch import ScratchFolder
from meritgrid.sources.tables import read_table


def _create_scratch_namespace(scratch: ScratchFolder) -> Namespace:
    return Namespace(
        scratch.spark, scratch.name.replace("-", "_"), scratch.child("marts").path
    )


def _export_to_scratch(spark: SparkSession, data_dir: str) -> str:
    path = ScratchFolder(spark).child("export").path
    write_export(marts.fact_counterfactual(spark, data_dir), path)
    return path


# Control total column and SQL for each published relation. The column's sum detects dropped or duplicated rows.
_CONTROLS = {
    "stg_generation": ("total_mw", marts.STG_GENERATION_SQL),
    "stg_demand": ("demand_mw", marts.STG_DEMAND_SQL),
    "stg_price": ("price", marts.STG_PRICE_SQL),
    "fact_grid_demand": ("demand_mw", marts.FACT_GRID_DEMAND_SQL),
    "fact_counterfactual": ("cost_delta_dollars", marts.FACT_COUNTERFACTUAL_SQL),
}

BUILD_MARTS_SQL = " UNION ALL ".join(f"""
SELECT '{relation}' AS relation_name, grid_id, count(*) AS row_count, min(datetime) AS first_hour,
       max(datetime) AS last_hour, coalesce(sum({column}), 0)::DECIMAL(32,4) AS control_total
FROM ({sql}) GROUP BY ALL
""" for relation, (column, sql) in _CONTROLS.items())


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and fact tables; return their row counts, time ranges and control totals per grid."""
    namespace = _create_scratch_namespace(ScratchFolder(spark))
    Marts(data_dir, namespace).build()
    summaries = [
        namespace.read(relation)
        .groupBy(F.lit(relation).alias("relation_name"), "grid_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("datetime").alias("first_hour"),
            F.max("datetime").alias("last_hour"),
            sum_or_zero(column).cast("decimal(32,4)").alias("control_total"),
        )
        for relation, (column, _) in _CONTROLS.items()
    ]
    return reduce(DataFrame.union, summaries)


EXPORT_COUNTERFACTUAL_SQL = f"""
SELECT grid_id, year(datetime)::INT AS year, count(*) AS row_count, count(counterfactual_price) AS priced_hours,
       coalesce(sum(cost_delta_dollars), 0)::DECIMAL(28,2) AS cost_delta_dollars,
       sum(co2_avoided_kg)::BIGINT AS co2_avoided_kg
FROM ({marts.FACT_COUNTERFACTUAL_SQL}) GROUP BY ALL
"""


def export_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the counterfactual table and return the export's row counts and totals per grid and year."""
    return (
        read_export(spark, _export_to_scratch(spark, data_dir))
        .groupBy("grid_id", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.count("counterfactual_price").alias("priced_hours"),
            sum_or_zero("cost_delta_dollars").alias("cost_delta_dollars"),
            F.sum("co2_avoided_kg").alias("co2_avoided_kg"),
        )
    )


def _post_load_sql(query: str) -> str:
    """Build SQL that runs a query against the raw tables as they would be after the reports are loaded."""
    return f"""
WITH generation AS MATERIALIZED ({loads.INGEST_GENERATION_SQL}),
     demand AS MATERIALIZED ({loads.INGEST_DEMAND_SQL}), prices AS MATERIALIZED ({loads.INGEST_PRICE_SQL})
FROM (WITH raw_generation AS (FROM generation), raw_demand AS (FROM demand), raw_price AS (FROM prices) {query})
"""


REFRESH_ALL_SQL = f"""
SELECT grid_id, year, count(*) AS hours, count(h.counterfactual_price) AS priced_hours,
       avg(h.actual_price) AS actual_price, avg(h.counterfactual_price) AS counterfactual_price,
       coalesce(sum(h.cost_delta_dollars), 0)::DECIMAL(28,2) AS cost_delta_dollars,
       sum(h.co2_avoided_tonnes)::DECIMAL(28,2) AS co2_avoided_tonnes
FROM ({_post_load_sql(marts.ANALYSIS_HOURS_SQL)}) h GROUP BY ALL
"""


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from landed reports to export and return the annual cost and CO2 avoided by nuclear."""
    scratch = ScratchFolder(spark)
    loads.writable_copies(spark, data_dir, scratch.path)
    lookups = {
        name: read_table(spark, data_dir, name)
        for name in ("hydro_seasonal_capacity", "fuel_co2_factors")
    }
    source = partial(reports_in_tables, spark, data_dir)
    export_path = scratch.child("export").path
    refresh.refresh_all(
        source,
        lookups,
        Marts(scratch.path, _create_scratch_namespace(scratch)),
        export_path,
    )
    return (
        read_analysis_hours(spark, export_path)
        .groupBy("grid_id", "year")
        .agg(
            F.count("*").alias("hours"),
            F.count("counterfactual_price").alias("priced_hours"),
            *[
                mean_price(F.col(name)).alias(name)
                for name in ("actual_price", "counterfactual_price")
            ],
            *[
                sum_or_zero(name).alias(name)
                for name in ("cost_delta_dollars", "co2_avoided_tonnes")
            ],
        )
    )


_CHANGED_VALUES = "demand_mw actual_price gas_fill_mw counterfactual_price cost_delta_dollars co2_avoided_kg".split()

REFRESH_MARTS_INCREMENTAL_SQL = f"""
SELECT grid_id, datetime, if(old.total_mw IS NULL, 'inserted', 'updated') AS change_kind,
       {", ".join(f"new.{name}" for name in _CHANGED_VALUES)}
FROM ({_post_load_sql(marts.FACT_COUNTERFACTUAL_SQL)}) new
LEFT JOIN ({marts.FACT_COUNTERFACTUAL_SQL}) old USING (grid_id, datetime)
WHERE old.total_mw IS NULL OR (new.demand_mw, new.actual_price) IS DISTINCT FROM (old.demand_mw, old.actual_price)
"""


def refresh_marts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counterfactual table, ingest the reports, upsert the affected hours and return the changed rows."""
    scratch = ScratchFolder(spark)
    loads.writable_copies(spark, data_dir, scratch.path)
    publish_lookup(
        read_table(spark, data_dir, "hydro_seasonal_capacity"),
        scratch.path,
        "hydro_seasonal_capacity",
    )
    scratch_marts = Marts(scratch.path, _create_scratch_namespace(scratch))
    scratch_marts.rebuild(COUNTERFACTUAL)
    ingest_all(spark, partial(reports_in_tables, spark, data_dir), scratch.path)
    return scratch_marts.refresh(COUNTERFACTUAL).select(
        "grid_id", "datetime", "change_kind", *_CHANGED_VALUES
    )


DASHBOARD_TABLES_SQL = {
    "monthly_impact": impact.MONTHLY_IMPACT_SQL,
    "annual_impact": impact.ANNUAL_IMPACT_SQL,
    "cumulative_savings": impact.CUMULATIVE_SAVINGS_SQL,
    "headline_totals": impact.HEADLINE_TOTALS_SQL,
    "month_hour_profile": profiles.MONTH_HOUR_PROFILE_SQL,
    "share_correlations": profiles.SHARE_CORRELATIONS_SQL,
    "mix_by_hour": profiles.MIX_BY_HOUR_SQL,
    "mix_by_month": profiles.MIX_BY_MONTH_SQL,
    "price_distribution": profiles.PRICE_DISTRIBUTION_SQL,
    "scenario_kpis": scenarios.SCENARIO_KPIS_SQL,
    "scenario_annual": scenarios.SCENARIO_ANNUAL_SQL,
    "mix_timeline": profiles.MIX_TIMELINE_SQL,
    "capacity_factor": fleet.CAPACITY_FACTOR_SQL,
    "seasonal_nuclear_output": fleet.SEASONAL_NUCLEAR_OUTPUT_SQL,
}

PUBLISH_DASHBOARD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, grid_id, count(*) AS row_count FROM ({sql}) GROUP BY ALL"
    for name, sql in DASHBOARD_TABLES_SQL.items()
)


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fourteen dashboard tables from a single export and return their row counts per grid."""
    deflators_df = read_table(spark, data_dir, "cpi_deflators")
    scenarios_df = read_table(spark, data_dir, "scenarios")
    tables = publish_dashboard(
        spark,
        _export_to_scratch(spark, data_dir),
        ScratchFolder(spark).path,
        deflators_df,
        scenarios_df,
    )
    labeled_dfs = [
        table.select(F.lit(name).alias("table_name"), "grid_id")
        for name, table in tables.items()
    ]
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("table_name", "grid_id")
        .agg(F.count("*").alias("row_count"))
    )
