"""Parquet export of the counterfactual table, consumed by dashboards."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meritgrid.assumptions import ANALYSIS_YEARS
from meritgrid.functions.timestamps import date_parts, year_of
from meritgrid.schemas import FACT_COUNTERFACTUAL, HOUR_KEY, INT, build_schema
from meritgrid.sources.folders import Folder
from meritgrid.sources.tables import replace_table

logger = logging.getLogger(__name__)

EXPORT_SCHEMA = StructType([*FACT_COUNTERFACTUAL, *build_schema(year=INT)])


class ExportStats(NamedTuple):
    """Row count and size in bytes of an export."""

    rows: int
    size_bytes: int


def write_export(fact_df: DataFrame, path: str) -> ExportStats:
    """Write the counterfactual table partitioned by year, overwriting any previous export, complete or partial."""
    spark = fact_df.sparkSession
    export_df = fact_df.select(
        *FACT_COUNTERFACTUAL.names, year_of("datetime").alias("year")
    )
    replace_table(
        export_df.sortWithinPartitions("year", *HOUR_KEY), path, partition_by=["year"]
    )
    stats = ExportStats(
        read_export(spark, path).count(), Folder(spark, path).size_bytes()
    )
    logger.info("Exported %d rows (%d bytes) to %s", *stats, path)
    return stats


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the full export, including the ``year`` partition column."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def read_analysis_hours(
    spark: SparkSession, path: str, years: range = ANALYSIS_YEARS
) -> DataFrame:
    """Read the export for the given years and add calendar columns. Partitions for other years are pruned."""
    hourly_df = read_export(spark, path).filter(
        F.col("year").between(years.start, years.stop - 1)
    )
    return hourly_df.withColumns(
        {name: part for name, part in date_parts("datetime").items() if name != "year"}
    )
