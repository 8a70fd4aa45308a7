"""Plans that run the streaming jobs over all available input in a data directory and write to scratch tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meritgrid.datasets import DEMAND, GENERATION, PRICE, Dataset
from meritgrid.plans.loads import inserted_hours_sql, loaded_columns, writable_copy
from meritgrid.plans.marts import FACT_COUNTERFACTUAL_SQL
from meritgrid.plans.scenarios import consecutive_runs_sql
from meritgrid.schemas import FACT_COUNTERFACTUAL
from meritgrid.sources.partitioned_table import PartitionedTable
from meritgrid.sources.reports import reports_in_tables
from meritgrid.sources.scratch import ScratchFolder
from meritgrid.sources.tables import stream_table
from meritgrid.streaming.counterfactual import start_counterfactual_stream
from meritgrid.streaming.ingest import start_ingest_stream
from meritgrid.streaming.monthly_impact import (
    MONTHLY_TOTALS,
    start_monthly_impact_stream,
    read_monthly_totals,
)
from meritgrid.streaming.prices import (
    PRICE_WARNINGS,
    SURPLUS_EPISODES,
    start_price_warning_stream,
    read_surplus_episodes,
    start_surplus_episode_stream,
)

_LANDING_ORDER = "landed_at, report_id"


def _run_stream_ingest(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    scratch = ScratchFolder(spark)
    table = writable_copy(spark, data_dir, dataset, scratch.path)
    baseline_load = table.last_load()
    source = reports_in_tables(spark, data_dir, dataset, follow=True)
    start_ingest_stream(
        source, table, scratch.child("checkpoint").path
    ).awaitTermination()
    return table.read(after_load=baseline_load).select(loaded_columns(dataset))


STREAM_INGEST_GENERATION_SQL = inserted_hours_sql(GENERATION, _LANDING_ORDER)


def stream_ingest_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest generation reports as they land and return the inserted hourly rows."""
    return _run_stream_ingest(spark, data_dir, GENERATION)


STREAM_INGEST_DEMAND_SQL = inserted_hours_sql(DEMAND, _LANDING_ORDER)


def stream_ingest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest demand reports as they land and return the inserted hourly rows."""
    return _run_stream_ingest(spark, data_dir, DEMAND)


STREAM_INGEST_PRICE_SQL = inserted_hours_sql(PRICE, _LANDING_ORDER)


def stream_ingest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price reports as they land and return the inserted hourly rows."""
    return _run_stream_ingest(spark, data_dir, PRICE)


def _create_stream_target(
    spark: SparkSession, schema: StructType
) -> tuple[PartitionedTable, str]:
    """Return a new target table and its checkpoint path."""
    scratch = ScratchFolder(spark)
    return (
        PartitionedTable(spark, scratch.child("table").path, schema),
        scratch.child("checkpoint").path,
    )


STREAM_COUNTERFACTUAL_SQL = FACT_COUNTERFACTUAL_SQL


def stream_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the counterfactual table incrementally from separate generation, demand and price streams."""
    fact_table, checkpoint_path = _create_stream_target(spark, FACT_COUNTERFACTUAL)
    start_counterfactual_stream(
        data_dir, fact_table, checkpoint_path
    ).awaitTermination()
    return fact_table.read()


STREAM_MONTHLY_IMPACT_SQL = f"""
SELECT grid_id, year(datetime)::INT AS year, month(datetime)::INT AS month, count(*) AS hours,
       count(h.cost_delta_dollars) AS priced_hours, sum(gas_fill_mw)::BIGINT AS gas_fill_mwh,
       coalesce(sum(h.cost_delta_dollars), 0)::DECIMAL(28,2) AS cost_delta_dollars,
       sum(h.co2_avoided_tonnes)::DECIMAL(28,2) AS co2_avoided_tonnes
FROM ({FACT_COUNTERFACTUAL_SQL}) h GROUP BY ALL
"""


def stream_monthly_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly avoided cost and CO2 incrementally from the hourly generation stream."""
    totals_table, checkpoint_path = _create_stream_target(spark, MONTHLY_TOTALS)
    start_monthly_impact_stream(
        data_dir, totals_table, checkpoint_path
    ).awaitTermination()
    return read_monthly_totals(totals_table)


STREAM_PRICE_WARNINGS_SQL = """
SELECT grid_id, datetime,
       CASE WHEN price > 2000 THEN 'too_high' WHEN price < -200 THEN 'too_low' ELSE 'missing' END AS warning,
       price, source_year
FROM raw_price WHERE price IS NULL OR price NOT BETWEEN -200 AND 2000
"""


def stream_price_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each incoming price that is null or outside the plausible range."""
    scratch = ScratchFolder(spark)
    warnings_path = scratch.child("warnings").path
    checkpoint_path = scratch.child("checkpoint").path
    start_price_warning_stream(
        stream_table(spark, data_dir, "raw_price"), warnings_path, checkpoint_path
    ).awaitTermination()
    return spark.read.schema(PRICE_WARNINGS).parquet(warnings_path)


STREAM_SURPLUS_EPISODES_SQL = consecutive_runs_sql(
    "FROM raw_price WHERE price <= 0",
    "min(price) AS min_price, sum(price)::DECIMAL(20,4) AS price_sum",
)


def stream_surplus_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally detect runs of consecutive hours with zero or negative prices in the price stream."""
    segments_table, checkpoint_path = _create_stream_target(spark, SURPLUS_EPISODES)
    start_surplus_episode_stream(
        stream_table(spark, data_dir, "raw_price"), segments_table, checkpoint_path
    ).awaitTermination()
    return read_surplus_episodes(segments_table)
