"""Spark session configuration tuned for this workload. These settings affect performance only, not results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    # Lets the hourly joins, the ceiling lookup and monthly totals share a single shuffle by grid and month.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Split partitions skewed by a hot report or hour key, even if the downstream aggregation needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Report text compresses about 100x, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "128k",
    # A load compiles more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings that hourly table writes rely on, including in externally created sessions.
WRITE_SETTINGS = {
    # Joined rows stay partitioned by grid and month, so they can be written without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # 16 MB of Parquet holds millions of hourly rows, about as many as a task can sort without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
}

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``SETTINGS`` and any overrides. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("meritgrid").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys. Each is reference-counted and unset when the last job using it exits."""
    with _defaults_lock:
        keys = [
            key
            for key in settings
            if _default_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in keys:
            spark.conf.set(key, settings[key])
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)
