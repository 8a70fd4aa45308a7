"""Manifests of landed and missing annual reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.assumptions import REPORT_YEARS
from meritgrid.datasets import DATASETS, Dataset
from meritgrid.schemas import REPORT_KEY


def get_landed_reports(
    dataset: Dataset, files_df: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return the distinct files whose name exactly matches the dataset's report file name for one of ``years``.

    Replaces ``file_name`` with ``source_year``, which is parsed from the name regardless of the dates in the report.
    """
    file_names = [
        f"{dataset.file_prefix}{year}.{dataset.file_format}" for year in years
    ]
    year = F.substring("file_name", len(dataset.file_prefix) + 1, 4).try_cast(
        "smallint"
    )
    return (
        files_df.filter(F.col("file_name").isin(file_names))
        .withColumn("source_year", year)
        .drop("file_name")
        .distinct()
    )


def _build_expected_reports(grids_df: DataFrame, years: Sequence[int]) -> DataFrame:
    return grids_df.select(
        "grid_id",
        F.explode(F.lit(list(years)).cast("array<smallint>")).alias("source_year"),
    )


def find_missing_reports(
    dataset: Dataset, files_df: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return the ``grid_id`` and ``source_year`` of each missing report, for grids with at least one landed file."""
    expected_df = _build_expected_reports(files_df.select("grid_id").distinct(), years)
    return expected_df.join(
        get_landed_reports(dataset, files_df, years),
        ["grid_id", "source_year"],
        "left_anti",
    )


def report_manifest(
    grids_df: DataFrame,
    files_df: DataFrame,
    lines_by_dataset: Mapping[Dataset, DataFrame],
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Return the count of landed report versions (valid or not) and the latest one's size per grid, dataset and year."""
    line_bytes = F.coalesce(F.octet_length("line_text"), F.lit(0)) + 1
    report_dfs = [
        get_landed_reports(dataset, files_df, years)
        .join(
            lines_df.groupBy(REPORT_KEY).agg(F.sum(line_bytes).alias("bytes")),
            REPORT_KEY,
            "left",
        )
        .withColumn("dataset", F.lit(dataset.name))
        for dataset, lines_df in lines_by_dataset.items()
    ]
    key_cols = ["grid_id", "dataset", "source_year"]
    version = F.struct(
        "landed_at", "report_id", F.coalesce("bytes", F.lit(0)).alias("bytes")
    )
    landed_df = (
        reduce(DataFrame.union, report_dfs)
        .groupBy(key_cols)
        .agg(F.count("*").alias("files"), F.max(version).alias("latest"))
    )
    return (
        _build_expected_reports(grids_df, years)
        .withColumn(
            "dataset", F.explode(F.lit([dataset.name for dataset in lines_by_dataset]))
        )
        .join(landed_df, key_cols, "left")
        .select(
            *key_cols,
            F.when(F.col("files").isNull(), "missing")
            .otherwise("found")
            .alias("status"),
            F.coalesce("files", F.lit(0)).alias("file_count"),
            F.col("latest.report_id").alias("latest_report_id"),
            F.col("latest.bytes").alias("latest_bytes"),
        )
    )


def build_folder_manifest(
    files_df: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return the latest file, if any, per dataset and year for each grid in the ``list_report_files`` output."""
    key_cols = ["grid_id", "dataset", "source_year"]
    report_dfs = [
        get_landed_reports(dataset, files_df, years).withColumn(
            "dataset", F.lit(dataset.name)
        )
        for dataset in DATASETS
    ]
    latest_file = F.max(F.struct("landed_at", "file_path", "size_bytes")).alias(
        "latest"
    )
    return (
        _build_expected_reports(files_df.select("grid_id").dropna().distinct(), years)
        .withColumn("dataset", F.explode(F.lit([dataset.name for dataset in DATASETS])))
        .join(
            reduce(DataFrame.union, report_dfs).groupBy(key_cols).agg(latest_file),
            key_cols,
            "left",
        )
        .select(
            *key_cols,
            F.when(F.col("latest").isNull(), "missing")
            .otherwise("found")
            .alias("status"),
            "latest.file_path",
            "latest.size_bytes",
            F.col("latest.landed_at").alias("modified_at"),
        )
    )
