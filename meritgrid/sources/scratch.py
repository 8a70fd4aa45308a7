"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meritgrid.sources.folders import Folder, ManagedFolder
from meritgrid.sources.tables import PARQUET_OPTIONS


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meritgrid-"))
    return sc.getCheckpointDir()


class ScratchFolder(ManagedFolder):
    """A temporary directory for one job, deleted when its ``with`` block ends or, failing that, on application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(Folder(spark, get_checkpoint_dir(spark)), "meritgrid")
        self.remove_at_exit()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, truncating its lineage and giving the planner its true size."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize with ``ScratchFolder.keep``, retaining the files until application exit for lazy downstream reads."""
    return ScratchFolder(df.sparkSession).keep(df)
