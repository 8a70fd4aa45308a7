"""Maintain running monthly totals of avoided cost and CO2 as hourly generation data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from meritgrid.assumptions import DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import sum_or_zero
from meritgrid.functions.timestamps import truncate_to_month
from meritgrid.operators.counterfactual import fact_counterfactual
from meritgrid.operators.joins import BatchBounds
from meritgrid.operators.staging import fact_grid_demand
from meritgrid.schemas import LONG, TIME, build_schema
from meritgrid.sources.partitioned_table import PartitionedTable
from meritgrid.sources.scratch import ScratchFolder
from meritgrid.sources.tables import read_table, stream_table
from meritgrid.streaming.runner import start_foreach_batch

MONTH_KEY = ["grid_id", "period"]
_MEASURE_FIELDS = {
    "hours": LONG,
    "priced_hours": LONG,
    "gas_fill_mwh": LONG,
    "cost_delta_dollars": DecimalType(28, 2),
    "co2_avoided_tonnes": DecimalType(28, 2),
}
MONTHLY_TOTALS = build_schema(
    grid_id=LONG, period=TIME, **_MEASURE_FIELDS, last_batch=LONG
)


def aggregate_monthly_totals(hourly_df: DataFrame) -> DataFrame:
    """Aggregate hourly counterfactual rows by grid and month. Totals are additive across disjoint sets of hours."""
    return hourly_df.groupBy(
        "grid_id", truncate_to_month("datetime").alias("period")
    ).agg(
        F.count("*").alias("hours"),
        F.count("cost_delta_dollars").alias("priced_hours"),
        F.sum("gas_fill_mw").alias("gas_fill_mwh"),
        sum_or_zero("cost_delta_dollars").alias("cost_delta_dollars"),
        sum_or_zero("co2_avoided_tonnes").alias("co2_avoided_tonnes"),
    )


def merge_totals_idempotently(
    existing_df: DataFrame, batch_totals_df: DataFrame
) -> DataFrame:
    """Add a batch's totals to the existing totals, skipping months whose ``last_batch`` shows it is already applied."""
    unapplied_df = batch_totals_df.join(
        existing_df, [*MONTH_KEY, "last_batch"], "left_anti"
    )
    sum_exprs = [F.sum(name).alias(name) for name in _MEASURE_FIELDS]
    return (
        existing_df.unionByName(unapplied_df)
        .groupBy(MONTH_KEY)
        .agg(*sum_exprs, F.max("last_batch").alias("last_batch"))
    )


def start_monthly_impact_stream(
    data_dir: str,
    totals_table: PartitionedTable,
    checkpoint: str,
    assumptions: Assumptions = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream generation from a data directory and incrementally update ``totals_table`` (``MONTHLY_TOTALS``).

    Each hour's impact is computed once, using the demand and price available when it arrives. Both tables are filtered
    to the batch's bounds before the join, whereas a stream-static join would shuffle them in full for every batch.
    """
    spark = totals_table.spark

    def process_batch(generation_df: DataFrame, batch_id: int) -> None:
        bounds = BatchBounds(generation_df)
        demand_df, price_df = (
            bounds.restrict(read_table(spark, data_dir, name))
            for name in ("raw_demand", "raw_price")
        )
        hydro_capacity_df = read_table(spark, data_dir, "hydro_seasonal_capacity")
        hourly_df = fact_counterfactual(
            fact_grid_demand(generation_df, demand_df, price_df),
            hydro_capacity_df,
            assumptions,
        )
        with ScratchFolder(spark) as scratch:
            batch_totals_df = scratch.keep(
                aggregate_monthly_totals(hourly_df).withColumn(
                    "last_batch", F.lit(batch_id).cast(LONG)
                )
            )
            totals_table.update(
                merge_totals_idempotently(
                    totals_table.rows_with_keys_of(batch_totals_df), batch_totals_df
                )
            )

    stream_df = stream_table(
        spark, data_dir, "raw_generation", files_per_batch, checkpoint
    )
    return start_foreach_batch(stream_df, process_batch, checkpoint, interval)


def read_monthly_totals(totals_table: PartitionedTable) -> DataFrame:
    """Read the running totals by ``year`` and ``month``, including the latest month."""
    return totals_table.read().select(
        "grid_id",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        *_MEASURE_FIELDS
    )
