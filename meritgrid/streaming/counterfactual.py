"""Incrementally update the counterfactual table as generation, demand and price arrive separately and in any order."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meritgrid.assumptions import DEFAULTS, Assumptions
from meritgrid.datasets import DATASETS
from meritgrid.jobs.parallel import run_concurrently
from meritgrid.operators.changes import assemble_hours
from meritgrid.operators.counterfactual import fact_counterfactual
from meritgrid.operators.staging import stage
from meritgrid.schemas import FACT_GRID_DEMAND
from meritgrid.sources.partitioned_table import PartitionedTable
from meritgrid.sources.scratch import ScratchFolder
from meritgrid.sources.tables import read_table, stream_table
from meritgrid.streaming.runner import start_foreach_batch


def start_counterfactual_stream(
    data_dir: str,
    fact_table: PartitionedTable,
    checkpoint: str,
    assumptions: Assumptions = DEFAULTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the three raw tables into ``fact_table`` (``FACT_COUNTERFACTUAL``), keeping it equal to a full rebuild.

    A state table in the checkpoint directory stores the values received for each hour, including demand and price with
    no matching generation yet. Each micro-batch is merged with that state, and only its hours are modelled and written.
    """
    spark = fact_table.spark
    state_table = PartitionedTable(spark, f"{checkpoint}/known_hours", FACT_GRID_DEMAND)
    read_stream = partial(
        stream_table,
        spark,
        data_dir,
        files_per_batch=files_per_batch,
        checkpoint=checkpoint,
    )
    staged_dfs = [
        stage(dataset, read_stream(dataset.raw_table)) for dataset in DATASETS
    ]
    stream_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), staged_dfs
    ).select(FACT_GRID_DEMAND.names)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        hydro_capacity_df = read_table(spark, data_dir, "hydro_seasonal_capacity")
        with ScratchFolder(spark) as scratch:
            hourly_df = scratch.keep(
                assemble_hours(state_table.rows_with_keys_of(batch_df), batch_df)
            )
            with_generation_df = hourly_df.filter(F.col("total_mw").isNotNull())
            updates = {
                state_table: hourly_df,
                fact_table: fact_counterfactual(
                    with_generation_df, hydro_capacity_df, assumptions
                ),
            }
            run_concurrently(
                spark,
                lambda table: table.update(updates[table], clustered=True),
                updates,
            )

    return start_foreach_batch(stream_df, process_batch, checkpoint, interval)
