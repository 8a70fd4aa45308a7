"""Completeness and data quality metrics for the stored hourly data.

Coverage is computed with bitmaps: each task packs up to 64 consecutive hours into one long before the shuffle,
so gaps and unmatched hours can be found without joining or sorting the hourly rows.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.assumptions import DEFAULTS, Assumptions
from meritgrid.datasets import GENERATION, Dataset
from meritgrid.functions.timestamps import from_epoch_hour, to_epoch_hour, year_of

BLOCK_HOURS = 64


def _build_hour_bitmaps(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Build one bitmap per dataset, grid and 64-hour block. Bit ``i`` of ``present`` is set if hour ``i`` exists."""
    tagged_dfs = [
        df.select(
            F.lit(dataset.name).alias("dataset"),
            "grid_id",
            "datetime",
            "source_year",
            "loaded_at",
        )
        for dataset, df in raw_tables.items()
    ]
    epoch_hour = to_epoch_hour("datetime")
    hour_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(epoch_hour, F.lit(BLOCK_HOURS)).cast("int"),
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("dataset", "grid_id", F.floor(epoch_hour / BLOCK_HOURS).alias("block"))
        .agg(
            F.bit_or(hour_mask).alias("present"),
            F.min("datetime").alias("first_hour"),
            F.max("datetime").alias("last_hour"),
            F.count_if(F.col("source_year") != year_of("datetime")).alias(
                "other_year_rows"
            ),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def coverage_summary(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Summarise the row count, date range and completeness of each raw table per grid.

    ``unmatched_hours`` counts hours with no generation row, which are excluded from the fact tables.
    """
    bitmap = F.col("present")
    generation_bitmap = F.max(F.when(F.col("dataset") == GENERATION.name, bitmap)).over(
        Window.partitionBy("grid_id", "block")
    )
    row_count = F.sum(F.bit_count(bitmap))
    expected_hours = (
        F.max(to_epoch_hour("last_hour")) - F.min(to_epoch_hour("first_hour")) + 1
    )
    return (
        _build_hour_bitmaps(raw_tables)
        .withColumn(
            "unmatched",
            bitmap.bitwiseAND(F.bitwise_not(F.coalesce(generation_bitmap, F.lit(0)))),
        )
        .groupBy("dataset", "grid_id")
        .agg(
            row_count.alias("row_count"),
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            (expected_hours - row_count).alias("missing_hours"),
            F.sum(F.bit_count("unmatched")).alias("unmatched_hours"),
            F.sum("other_year_rows").alias("other_year_rows"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def missing_hour_gaps(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return one row per gap between stored hours, by dataset and grid. Gaps are not split at year boundaries."""
    bitmap = F.col("present")
    next_hour_bitmap = F.shiftrightunsigned(bitmap, 1)
    # An hour can only border a gap if the previous or next hour is absent from its block.
    boundary_mask = bitmap.bitwiseAND(
        F.bitwise_not(F.shiftleft(bitmap, 1).bitwiseAND(next_hour_bitmap))
    )
    hour = F.col("hour")
    next_boundary = F.col("following")
    return (
        _build_hour_bitmaps(raw_tables)
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_HOURS - 1))))
        .filter(F.getbit(boundary_mask, "position") == 1)
        .select(
            "dataset",
            "grid_id",
            (F.col("block") * BLOCK_HOURS + F.col("position")).alias("hour"),
            (F.getbit(next_hour_bitmap, "position") == 0).alias("ends_run"),
        )
        .withColumn(
            "following",
            F.lead(hour).over(Window.partitionBy("dataset", "grid_id").orderBy(hour)),
        )
        .filter(F.col("ends_run") & (next_boundary > hour + 1))
        .select(
            "dataset",
            "grid_id",
            from_epoch_hour(hour + 1).alias("gap_start"),
            from_epoch_hour(next_boundary - 1).alias("gap_end"),
            (next_boundary - hour - 1).alias("missing_hours"),
        )
    )


def mart_quality_profile(
    fills_df: DataFrame, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Count the hours with missing or implausible model inputs per grid and year.

    ``fills_df`` is ``fact_grid_demand`` with the hydro ceiling and fill columns. An hour may fail several checks.
    """
    demand = F.col("demand_mw")
    quality_checks = {
        "missing_demand": demand.isNull(),
        "nonpositive_demand": demand <= 0,
        "missing_price": F.col("price").isNull(),
        "missing_ceiling": F.col("hydro_ceiling_mw").isNull(),
        "nonpositive_nuclear": F.col("nuclear_mw") <= 0,
        "zero_total": F.col("total_mw") == 0,
        "gas_over_ceiling": F.col("gas_mw") > assumptions.gas_ceiling_mw,
        "fill_over_demand": (demand > 0) & (F.col("gas_fill_mw") > demand),
    }
    return fills_df.groupBy("grid_id", year_of("datetime").alias("year")).agg(
        F.count("*").alias("hours"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ]
    )
