"""Read and write tables in a data directory. Each table is a Parquet file or directory named ``<name>.parquet``."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meritgrid.schemas import INT, TABLES, build_schema
from meritgrid.session import WRITE_SETTINGS, session_defaults
from meritgrid.sources.folders import Folder

# Consecutive hours have similar values, so delta encoding is faster than dictionary encoding and halves the file size.
PARQUET_OPTIONS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
TARGET_FILE_BYTES = 256 << 20
# An hourly row takes a few bytes on disk, but 10x that in a shuffle and 30x in the sort before the write.
TARGET_FILE_ROWS = 3_000_000

# A raw table has one partition per load. A partition with the compaction marker also contains all earlier loads.
LOAD_PREFIX = "load_id="
COMPACTION_MARKER = "_compacted"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", str(path))


def compute_file_count(size_bytes: int, row_count: int) -> int:
    """Return the number of output files, one per task, for the given Parquet size and row count."""
    return max(size_bytes // TARGET_FILE_BYTES, row_count // TARGET_FILE_ROWS) + 1


def get_last_compaction_id(table_dir: Folder) -> int:
    """Return the ID of a raw table's latest compacted load, which supersedes all earlier loads, or 0 if none exists."""
    marker_paths = table_dir.find(f"{LOAD_PREFIX}*/{COMPACTION_MARKER}")
    return max(
        (int(path.split("/")[-2].removeprefix(LOAD_PREFIX)) for path in marker_paths),
        default=0,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, followed by any partition columns."""
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLES[name]).parquet(path)
    return (
        df.filter(F.col("load_id") >= get_last_compaction_id(Folder(spark, path)))
        if "load_id" in df.columns
        else df
    )


def _get_initial_compaction_id(
    table_dir: Folder, name: str, checkpoint: str | None
) -> int:
    if checkpoint is None:
        return get_last_compaction_id(table_dir)
    checkpoint_dir = Folder(table_dir.spark, checkpoint).create()
    if checkpoint_dir.read_note(name) is None:
        checkpoint_dir.write_note(name, get_last_compaction_id(table_dir))
    return checkpoint_dir.read_note(name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read a table's files as a stream, oldest first, with its declared schema.

    A raw table is read starting from its latest compaction as of the stream's first run with this ``checkpoint``.
    Later compactions are skipped because they only contain rows that the stream has already read.
    """
    is_new = F.col("first_load").isNull()
    if start_load_id := _get_initial_compaction_id(
        Folder(spark, table_path(data_dir, name)), name, checkpoint
    ):
        load_id = F.substring_index(
            F.substring_index("_metadata.file_path", LOAD_PREFIX, -1), "/", 1
        ).cast("int")
        is_new = F.when(is_new, load_id > start_load_id).otherwise(
            load_id == start_load_id
        )
    # By default, Spark skips files that are more than a week older than the newest file.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires a directory unless given a glob, so use a glob that matches only this table.
    pattern = table_path(escape_glob_path(data_dir), f"{{{name}}}")
    df = reader.schema(
        StructType([*TABLES[name], *build_schema(first_load=INT)])
    ).parquet(pattern)
    return df.filter(is_new).drop("first_load")


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    full_overwrite: bool = True,
) -> None:
    """Overwrite a Parquet table, or only the partitions present in ``df`` if ``full_overwrite`` is False.

    Raises ``FileExistsError`` instead of overwriting a path with a different layout, such as a data directory.
    """
    if not Folder(df.sparkSession, path).holds_only(
        "part-", *[f"{column}=" for column in partition_by[:1]]
    ):
        raise FileExistsError(
            f"{path} holds something other than the table that was to be replaced"
        )
    writer = df.write.options(
        **PARQUET_OPTIONS,
        partitionOverwriteMode="static" if full_overwrite else "dynamic",
    )
    with session_defaults(df.sparkSession, WRITE_SETTINGS):
        writer.mode("overwrite").partitionBy(*partition_by).parquet(str(path))
