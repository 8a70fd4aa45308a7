"""Read landed reports from tables of report lines or from a directory of XML and CSV files."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritgrid.datasets import GENERATION, Dataset
from meritgrid.schemas import REPORT_FILES, REPORT_KEY, REPORT_LINES
from meritgrid.session import session_defaults
from meritgrid.sources.folders import Folder
from meritgrid.sources.tables import escape_glob_path, read_table, stream_table
from meritgrid.sources.xml_days import day_lines

_LISTING_SCHEMA = pa.schema(
    {"uri": pa.string(), "size_bytes": pa.int64(), "modified_ms": pa.int64()}
)


class Reports(NamedTuple):
    """Landed ``files`` and a function that reads the lines for a subset of them, possibly with other reports' lines."""

    files: DataFrame
    lines_of: Callable[[DataFrame], DataFrame]


# Provides a job with the reports for a given dataset.
ReportSource = Callable[[Dataset], Reports]


def reports_in_tables(
    spark: SparkSession, data_dir: str, dataset: Dataset, follow: bool = False
) -> Reports:
    """Read reports from a data directory's ``report_files`` table and the dataset's lines table.

    If ``follow`` is set, ``files`` is a streaming DataFrame. A report's lines must be written before it is listed.
    """
    files_df = (stream_table if follow else read_table)(spark, data_dir, "report_files")
    return Reports(
        files_df.select(REPORT_FILES.names),
        lambda _: read_table(spark, data_dir, dataset.lines_table),
    )


def _read_binary_files(
    spark: SparkSession, paths: list[str], **options: str
) -> DataFrame:
    """Read the files at or under the paths. Listing uses two tasks per core instead of Spark's one per path."""
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        )
    }
    with session_defaults(spark, conf):
        return (
            spark.read.format("binaryFile")
            .options(**options)
            .load([escape_glob_path(path) for path in paths])
        )


def _list_files(root: Folder, pattern: str | None) -> DataFrame:
    """List the files under a directory in parallel, returning their ``uri``, ``size_bytes`` and ``modified_ms``.

    Spark returns no rows for empty files and does not list hidden files, so those few are looked up individually.
    """
    spark = root.spark
    options = {"recursiveFileLookup": "true", "pathGlobFilter": pattern or "*"}
    scan_df = _read_binary_files(spark, [root.path], **options)
    non_empty_df = scan_df.select(
        "_metadata.file_path", "length", F.unix_millis("modificationTime")
    ).toDF(*_LISTING_SCHEMA.names)
    input_files_df = spark.createDataFrame(
        pa.table([pa.array(scan_df.inputFiles(), pa.string())], ["uri"])
    )
    empty_files = (
        input_files_df.select(F.regexp_replace("uri", ":///", ":/"))
        .subtract(non_empty_df.select("uri"))
        .collect()
    )
    skipped_paths = [
        *[unquote(row[0]) for row in empty_files],
        *([] if pattern else root.find("grid_id=*/[._]*")),
    ]
    skipped_rows = [
        (quote(f.path, "/:="), f.size_bytes(), f.modified_ms())
        for f in map(partial(Folder, spark), skipped_paths)
    ]
    skipped_table = pa.Table.from_pylist(
        [dict(zip(_LISTING_SCHEMA.names, row, strict=True)) for row in skipped_rows],
        _LISTING_SCHEMA,
    )
    return non_empty_df.union(spark.createDataFrame(skipped_table))


def list_report_files(
    spark: SparkSession,
    folder: str,
    grid_id: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """List all files under ``folder``, even empty ones, as ``report_files`` rows with ``file_path`` and ``size_bytes``.

    A file's grid comes from a ``grid_id=<n>`` directory in its path, falling back to ``grid_id``. Its landing time is
    its modification time in UTC, and a rewritten file counts as a new report. ``file_path`` is relative to ``folder``.
    An optional glob ``pattern`` filters by file name.
    """
    root = Folder(spark, folder)
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    return _list_files(root, pattern).select(
        *_report_key_columns(F.col("uri"), F.timestamp_millis("modified_ms"), grid_id),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.expr(
            "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MILLISECOND * modified_ms AS landed_at"
        ),
        F.substr(path, F.lit(len(root.uri()) + 2)).alias("file_path"),
        "size_bytes",
        "uri",
    )


def reports_in_folder(
    spark: SparkSession, folder: str, dataset: Dataset, grid_id: int | None = None
) -> Reports:
    """Return the dataset's reports currently found by ``list_report_files``. Only requested files are opened."""

    def read_lines(reports_df: DataFrame) -> DataFrame:
        # Safe to collect: listing the directory already loaded these paths on the driver.
        paths = [
            unquote(uri)
            for uri in reports_df.select("uri").toArrow()["uri"].to_pylist()
        ]
        if not paths:
            return spark.createDataFrame([], REPORT_LINES)
        # Each file covers one grid and year and is only a few megabytes, so parallelize across files, not within them.
        lines_col = (
            day_lines("content")
            if dataset == GENERATION
            else F.split(F.col("content").cast("string"), r"\r?\n")
        )
        key_cols = _report_key_columns(
            F.col("_metadata.file_path"), F.col("modificationTime"), grid_id
        )
        files_df = _read_binary_files(spark, paths).select(
            *key_cols, lines_col.alias("lines")
        )
        lines_df = files_df.select(
            *REPORT_KEY, F.posexplode("lines").alias("position", "line_text")
        )
        return lines_df.select(
            *REPORT_KEY, (F.col("position") + 1).alias("line_no"), "line_text"
        )

    missing_grid_error = F.raise_error(
        F.concat(F.lit("No grid_id was given and none is in the path "), "uri")
    )
    report_files_df = list_report_files(
        spark, folder, grid_id, f"{dataset.file_prefix}????.{dataset.file_format}"
    )
    return Reports(
        report_files_df.withColumn(
            "grid_id", F.coalesce("grid_id", missing_grid_error)
        ),
        read_lines,
    )


def _report_key_columns(
    uri: Column, modified_at: Column, grid_id: int | None
) -> list[Column]:
    path_grid_id = F.regexp_extract(uri, r"/grid_id=(-?\d+)/", 1).try_cast("long")
    return [
        F.xxhash64(uri, modified_at).alias("report_id"),
        F.coalesce(path_grid_id, F.lit(grid_id)).alias("grid_id"),
    ]
