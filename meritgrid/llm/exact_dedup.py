"""Exact duplicate detection using most-significant-digit (MSD) radix partitioning on raw text bytes.

All documents start in one group. Each level splits every unresolved group by the next byte prefix (the radix digit) and
passes on only the suffix. A group is resolved when it has one member or its texts are exhausted, so its members are
byte-for-byte equal, with no risk of hash collisions. Most documents are singletons after the first level, and the
prefix width grows eightfold per level, so a megabyte of common text takes six levels.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.frames import (
    Workspace,
    materialize,
    select_texts,
    with_group_aggregates,
)
from meritgrid.llm.words import split_batches

PREFIX_GROWTH_FACTOR = 8
MAX_PREFIX_BYTES = 4 << 20


def lower_ascii(texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, lowercasing ASCII letters and leaving other characters unchanged."""

    def lowercase_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pc.ascii_lower(batch["text"])}
            )

    return texts.mapInArrow(lowercase_batches, "doc_id LONG, text STRING")


def _split_groups_by_prefix(members: DataFrame, width: int) -> DataFrame:
    """Split each group, keyed by ``keep_id``, on the first ``width`` bytes of the ``rest`` column."""
    prefixes = members.select(
        "doc_id",
        F.col("keep_id").alias("parent"),
        F.substring("rest", 1, width).alias("digit"),
        F.substr("rest", F.lit(width + 1)).alias("rest"),
    )
    subgroups = with_group_aggregates(
        prefixes,
        ["parent", "digit"],
        ["doc_id"],
        keep_id=F.max("doc_id"),
        group_size=F.count("*"),
    )
    is_unresolved = (F.col("group_size") > 1) & (F.length("digit") == width)
    suffix = F.when(is_unresolved, F.col("rest"))
    return subgroups.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_unresolved.alias("is_open"),
        suffix.alias("rest"),
    )


def find_exact_duplicates(
    documents: DataFrame, ignore_case: bool = True, first_digit_bytes: int = 256
) -> DataFrame:
    """Return ``keep_id`` (the largest id with the same ``text``), ``group_size`` and a ``kept`` flag per ``doc_id``.

    ``ignore_case`` applies to ASCII letters only. Null text is treated as empty, and a prefix match is not a duplicate.
    Texts of any length are compared in full, and groups of any size are distributed across all tasks. Rows with a null
    id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    """
    if first_digit_bytes < 1:
        raise ValueError("A digit needs at least one byte")
    texts = (
        lower_ascii(select_texts(documents)) if ignore_case else select_texts(documents)
    )
    members = texts.selectExpr("doc_id", "0 AS keep_id", "binary(text) AS rest")
    width, resolved = first_digit_bytes, []
    with Workspace(documents.sparkSession) as workspace:
        while not resolved or not members.isEmpty():
            level = workspace.keep(_split_groups_by_prefix(members, width))
            resolved.append(
                level.filter("NOT is_open").select("doc_id", "keep_id", "group_size")
            )
            members, width = level.filter("is_open"), min(
                width * PREFIX_GROWTH_FACTOR, MAX_PREFIX_BYTES
            )
        return materialize(
            reduce(DataFrame.union, resolved).withColumn(
                "kept", F.col("doc_id") == F.col("keep_id")
            )
        )
