"""Parse the raw text of landed reports into typed hourly records, for any dataset.

``reports_df`` is the output of ``manifest.get_landed_reports`` and ``lines_df`` holds the raw text. Only lines from
those reports are parsed. To keep one very large report from skewing a task, data is aggregated per report before
joining to ``reports_df`` where possible, and row-level joins use either a size-checked broadcast or salting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.datasets import DEMAND, GENERATION, PRICE, Dataset
from meritgrid.functions.timestamps import to_epoch_hour
from meritgrid.operators.csv_reports import demand_records, price_records
from meritgrid.operators.joins import join_lookup, filter_by_keys
from meritgrid.operators.xml_reports import (
    count_fuel_entry_outcomes,
    generation_records,
)
from meritgrid.schemas import REPORT_KEY

_PARSERS = {
    GENERATION: generation_records,
    DEMAND: demand_records,
    PRICE: price_records,
}
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def _get_report_lines(reports_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return filter_by_keys(lines_df, reports_df.select(REPORT_KEY), spread_by="line_no")


def parse_lines(
    dataset: Dataset, reports_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Parse report lines into three kinds of record.

    An hourly record has a ``datetime`` and the dataset's values. A malformed line has a ``fault`` and produces no
    hourly records. A generation record with a missing hour has neither ``datetime`` nor ``fault``.
    """
    return _PARSERS[dataset](_get_report_lines(reports_df, lines_df))


def position_columns(dataset: Dataset) -> list[str]:
    """Return the columns that order hourly records within a report."""
    return ["line_no", "record_no"] if dataset == GENERATION else ["line_no"]


def extract_hourly_records(
    dataset: Dataset, reports_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the hourly records, including duplicates, with their report's ``source_year`` and ``landed_at``."""
    hourly_df = records_df.filter(F.col("datetime").isNotNull())
    values_df = hourly_df.select(
        *REPORT_KEY, *position_columns(dataset), "datetime", *dataset.value_columns
    )
    return join_lookup(
        values_df,
        reports_df.select(*REPORT_KEY, "source_year", "landed_at"),
        REPORT_KEY,
        "line_no",
    )


def get_malformed_lines(
    dataset: Dataset, reports_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the malformed lines that cause a report to be rejected, with their original text and the ``reason``."""
    malformed_df = records_df.filter(F.col("fault").isNotNull())
    return join_lookup(
        malformed_df,
        reports_df.select(*REPORT_KEY, "source_year"),
        REPORT_KEY,
        "line_no",
    ).select(
        *REPORT_KEY,
        F.lit(dataset.name).alias("dataset"),
        "source_year",
        "line_no",
        "line_text",
        F.col("fault").alias("reason"),
    )


def fuel_entry_audit(reports_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count the fuel entries that the parser uses, overrides or silently ignores, per generation report and outcome."""
    return count_fuel_entry_outcomes(_get_report_lines(reports_df, lines_df)).join(
        reports_df, REPORT_KEY, "left_semi"
    )


def approx_count_distinct_hours(
    dataset: Dataset, reports_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Count parsed rows and approximate distinct hours per grid. The difference is republished duplicates."""
    sketches_df = (
        records_df.filter(F.col("datetime").isNotNull())
        .groupBy(REPORT_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(to_epoch_hour("datetime"), SKETCH_BITS).alias("sketch"),
        )
    )
    row_count = F.sum("rows")
    return (
        sketches_df.join(reports_df, REPORT_KEY, "left_semi")
        .groupBy("grid_id")
        .agg(
            F.lit(dataset.name).alias("dataset"),
            row_count.alias("row_count"),
            F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), row_count).alias(
                "distinct_hours"
            ),
        )
    )
