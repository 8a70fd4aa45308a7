"""Completeness and data quality queries for the stored hourly data."""

from pyspark.sql import DataFrame, SparkSession

from meritgrid.datasets import DATASETS, Dataset
from meritgrid.operators import coverage, merit_order
from meritgrid.plans.marts import (
    FACT_GRID_DEMAND_SQL,
    MERIT_ORDER_FILL_SQL,
    fact_grid_demand,
)
from meritgrid.sources.tables import read_table


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    return {
        dataset: read_table(spark, data_dir, dataset.raw_table) for dataset in DATASETS
    }


STORED_HOURS_SQL = " UNION ALL ".join(
    f"SELECT '{dataset.name}' AS dataset, grid_id, datetime, source_year, loaded_at FROM {dataset.raw_table}"
    for dataset in DATASETS
)

COVERAGE_SUMMARY_SQL = f"""
SELECT dataset, grid_id, count(*) AS row_count, min(datetime) AS first_hour, max(datetime) AS last_hour,
       date_diff('hour', first_hour, last_hour) + 1 - row_count AS missing_hours,
       count(*) FILTER (nuclear_mw IS NULL) AS unmatched_hours,
       count(*) FILTER (stored.source_year <> year(datetime)) AS other_year_rows,
       max(stored.loaded_at) AS last_loaded_at
FROM ({STORED_HOURS_SQL}) stored LEFT JOIN raw_generation USING (grid_id, datetime) GROUP BY dataset, grid_id
"""


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, date range and completeness of each raw table by grid."""
    return coverage.coverage_summary(_read_raw_tables(spark, data_dir))


MISSING_HOUR_GAPS_SQL = f"""
SELECT dataset, grid_id, datetime + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', datetime, next_hour) - 1 AS missing_hours
FROM (
    SELECT *, lead(datetime) OVER (PARTITION BY dataset, grid_id ORDER BY datetime) AS next_hour
    FROM ({STORED_HOURS_SQL})
) WHERE missing_hours > 0
"""


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing hours in the raw tables, which the row-count check does not catch."""
    return coverage.missing_hour_gaps(_read_raw_tables(spark, data_dir))


MART_QUALITY_PROFILE_SQL = f"""
SELECT grid_id, year(datetime)::INT AS year, count(*) AS hours,
       count(*) FILTER (demand_mw IS NULL) AS missing_demand, count(*) FILTER (demand_mw <= 0) AS nonpositive_demand,
       count(*) FILTER (price IS NULL) AS missing_price, count(*) FILTER (hydro_ceiling_mw IS NULL) AS missing_ceiling,
       count(*) FILTER (nuclear_mw <= 0) AS nonpositive_nuclear, count(*) FILTER (total_mw = 0) AS zero_total,
       count(*) FILTER (gas_mw > 10500) AS gas_over_ceiling,
       count(*) FILTER (demand_mw > 0 AND gas_fill_mw > demand_mw) AS fill_over_demand
FROM ({FACT_GRID_DEMAND_SQL}) JOIN ({MERIT_ORDER_FILL_SQL}) USING (grid_id, datetime) GROUP BY ALL
"""


def mart_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours with missing or implausible model inputs by grid and year."""
    ceilings_df = read_table(spark, data_dir, "hydro_seasonal_capacity")
    hourly_df = merit_order.with_hydro_ceiling(
        fact_grid_demand(spark, data_dir), ceilings_df
    )
    return coverage.mart_quality_profile(merit_order.with_fills(hourly_df))
