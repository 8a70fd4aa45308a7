"""Queries for the hourly staging tables, the two fact tables, and the analysis views built on them."""

from pyspark.sql import DataFrame, SparkSession

from meritgrid.datasets import DATASETS, DEMAND, GENERATION, PRICE
from meritgrid.operators import counterfactual, merit_order, staging
from meritgrid.schemas import FUEL_COLUMNS, FUELS
from meritgrid.sources.export import read_analysis_hours, write_export
from meritgrid.sources.scratch import ScratchFolder
from meritgrid.sources.tables import read_table

STG_GENERATION_SQL = f"""
SELECT grid_id, datetime, {", ".join(FUEL_COLUMNS)}, 0::BIGINT + {" + ".join(FUEL_COLUMNS)} AS total_mw
FROM raw_generation
"""


def stg_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw generation by dropping the load metadata columns and adding total output."""
    return staging.stage(GENERATION, read_table(spark, data_dir, "raw_generation"))


STG_DEMAND_SQL = "SELECT grid_id, datetime, demand_mw, market_demand_mw FROM raw_demand"


def stg_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw demand by dropping the load metadata columns."""
    return staging.stage(DEMAND, read_table(spark, data_dir, "raw_demand"))


STG_PRICE_SQL = "SELECT grid_id, datetime, price FROM raw_price WHERE price IS NOT NULL"


def stg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all non-null raw prices, including outliers."""
    return staging.stage(PRICE, read_table(spark, data_dir, "raw_price"))


FACT_GRID_DEMAND_SQL = f"""
SELECT generation.*, demand_mw, price
FROM ({STG_GENERATION_SQL}) generation
LEFT JOIN raw_demand USING (grid_id, datetime)
LEFT JOIN raw_price USING (grid_id, datetime)
"""


def fact_grid_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hourly generation to demand and price."""
    return staging.fact_grid_demand(
        *[read_table(spark, data_dir, dataset.raw_table) for dataset in DATASETS]
    )


MERIT_ORDER_FILL_SQL = """
SELECT generation.grid_id, datetime,
       hydro_seasonal_max_mw AS hydro_ceiling_mw,
       nuclear_mw::BIGINT AS nuclear_gap_mw,
       greatest(coalesce(hydro_ceiling_mw::BIGINT - hydro_mw, 0), 0) AS hydro_headroom_mw,
       least(nuclear_gap_mw, hydro_headroom_mw) AS hydro_fill_mw,
       least(nuclear_gap_mw - hydro_fill_mw, greatest(10500 - gas_mw::BIGINT, 0)) AS gas_fill_mw,
       nuclear_gap_mw - hydro_fill_mw - gas_fill_mw AS import_fill_mw
FROM raw_generation generation
LEFT JOIN (SELECT DISTINCT * FROM hydro_seasonal_capacity) ceilings
       ON ceilings.grid_id = generation.grid_id AND month_no = month(datetime)
"""


def merit_order_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly supply that would replace all nuclear output, in merit order: hydro, gas, then imports."""
    ceilings_df = read_table(spark, data_dir, "hydro_seasonal_capacity")
    return merit_order.compute_merit_order_fill(
        stg_generation(spark, data_dir), ceilings_df
    )


def _rounded_sql(numerator: str, denominator: str, places: int) -> str:
    """Build SQL that rounds an exact quotient half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    dividend = f"(({numerator}) * 10000 * {10**places})::HUGEINT"
    divisor = f"(({denominator})::HUGEINT * 10000)"
    scaled_quotient = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({scaled_quotient})::DECIMAL(24,0) * {10**-places:.{places}f})::DECIMAL(18,{places})"


FACT_COUNTERFACTUAL_SQL = f"""
SELECT * EXCLUDE (p, d),
       {_rounded_sql("p * d + gas_fill_mw * (95 - p)", "d", 4)} AS counterfactual_price,
       {_rounded_sql("p * d + gas_fill_mw * (70 - p)", "d", 4)} AS counterfactual_price_low,
       {_rounded_sql("p * d + gas_fill_mw * (120 - p)", "d", 4)} AS counterfactual_price_high,
       {_rounded_sql("gas_fill_mw * (95 - p)", "d", 4)} AS price_delta,
       CASE WHEN d IS NOT NULL THEN {_rounded_sql("gas_fill_mw * (95 - p)", "1", 2)} END AS cost_delta_dollars,
       gas_fill_mw * 490 - nuclear_gap_mw * 12 AS co2_avoided_kg,
       {_rounded_sql("co2_avoided_kg", "1000", 2)} AS co2_avoided_tonnes
FROM (
    SELECT hours.* RENAME (price AS actual_price), fills.* EXCLUDE (grid_id, datetime, hydro_ceiling_mw),
           price::DECIMAL(38,4) AS p, nullif(demand_mw, 0) AS d
    FROM ({FACT_GRID_DEMAND_SQL}) hours JOIN ({MERIT_ORDER_FILL_SQL}) fills USING (grid_id, datetime)
)
"""


def fact_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main hourly fact table: replacement supply, price, consumer cost and CO2 without nuclear output."""
    ceilings_df = read_table(spark, data_dir, "hydro_seasonal_capacity")
    return counterfactual.fact_counterfactual(
        fact_grid_demand(spark, data_dir), ceilings_df
    )


def analysis_hours_sql(source_sql: str) -> str:
    """Build SQL that filters hourly rows to 2015-2024 and adds calendar columns."""
    return f"""
SELECT *, year(datetime)::INT AS year, month(datetime)::INT AS month, hour(datetime)::INT AS hour
FROM ({source_sql}) WHERE year(datetime) BETWEEN 2015 AND 2024
"""


ANALYSIS_HOURS_SQL = analysis_hours_sql(FACT_COUNTERFACTUAL_SQL)
OBSERVED_HOURS_SQL = analysis_hours_sql(FACT_GRID_DEMAND_SQL)


def analysis_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the counterfactual table and read back the analysis years, matching the data that dashboards consume."""
    export_path = ScratchFolder(spark).child("export").path
    write_export(fact_counterfactual(spark, data_dir), export_path)
    return read_analysis_hours(spark, export_path)


HOURLY_FUEL_SHARES_SQL = f"""
SELECT grid_id, datetime, {", ".join(f"100.0 * {fuel}_mw / nullif(total_mw, 0) AS {fuel}_share" for fuel in FUELS)}
FROM ({OBSERVED_HOURS_SQL})
"""


def hourly_fuel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's percentage of total generation for every hour."""
    return staging.compute_fuel_shares(
        staging.select_analysis_hours(stg_generation(spark, data_dir))
    )
