"""Publish the tables for the four dashboard pages: impact, grid profile, what-if and fleet."""

from pyspark.sql import DataFrame, SparkSession

from meritgrid.assumptions import ANALYSIS_YEARS, DEFAULTS, Assumptions
from meritgrid.jobs.parallel import run_concurrently
from meritgrid.operators import fleet, impact, mix, prices, profiles, scenarios
from meritgrid.sources.export import read_analysis_hours
from meritgrid.sources.scratch import ScratchFolder
from meritgrid.sources.tables import replace_table, table_path


def publish_dashboard(
    spark: SparkSession,
    export_path: str,
    target_dir: str,
    deflators: DataFrame,
    settings: DataFrame,
    years: range = ANALYSIS_YEARS,
    assumptions: Assumptions = DEFAULTS,
) -> dict[str, DataFrame]:
    """Overwrite the fourteen dashboard tables in ``target_dir`` from one export, and return the written tables.

    Twelve are derived from four small pre-aggregations. Only the exact percentiles need to rescan the hourly data.
    """
    hours = read_analysis_hours(spark, export_path, years)
    hourly_prices = hours.withColumnRenamed("actual_price", "price")
    aggregates = [
        impact.impact_sums(hours, "year", "month"),
        mix.aggregate_fuel_totals(hours, "year", "month", "hour"),
        profiles.month_hour_profile(hourly_prices),
        scenarios.aggregate_scenario_basis(hours),
    ]
    with ScratchFolder(spark) as scratch:
        impact_sums, fuel_totals, profile, scenario_basis = run_concurrently(
            spark, scratch.keep, aggregates
        )
        annual = impact.annual_impact(impact_sums, assumptions)
        tables = {
            "price_distribution": prices.price_distribution(hourly_prices),
            "seasonal_nuclear_output": fleet.seasonal_nuclear_output(hours),
            "monthly_impact": impact.monthly_impact(impact_sums, assumptions),
            "annual_impact": annual,
            "cumulative_savings": impact.cumulative_savings(annual, deflators),
            "headline_totals": impact.headline_totals(
                impact_sums, deflators, assumptions
            ),
            "month_hour_profile": profile,
            "share_correlations": profiles.share_correlations(profile),
            "scenario_kpis": scenarios.scenario_kpis(
                scenario_basis, settings, years, assumptions
            ),
            "scenario_annual": scenarios.scenario_annual(
                scenario_basis, settings, years, assumptions
            ),
            "mix_by_hour": mix.mix_by_hour(fuel_totals),
            "mix_by_month": mix.mix_by_month(fuel_totals),
            "mix_timeline": mix.mix_timeline(fuel_totals),
            "capacity_factor": fleet.capacity_factor(fuel_totals, assumptions),
        }

        def publish_table(name: str) -> DataFrame:
            replace_table(tables[name], table_path(target_dir, name))
            return spark.read.schema(tables[name].schema).parquet(
                table_path(target_dir, name)
            )

        return dict(
            zip(tables, run_concurrently(spark, publish_table, tables), strict=True)
        )
