"""Exact ranking within groups that are too large to sort in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.operators.joins import SALTS

# Each log-scale bucket spans 0.1% of its values' magnitude, so a group has a few thousand regardless of row count.
BUCKETS_PER_LOG_UNIT = 1_000


def with_descending_rank(
    df: DataFrame, group_col: str, rank_cols: Mapping[str, str]
) -> DataFrame:
    """For each ``measure: rank_col`` entry, add a rank: 1 plus the number of rows in the group with a higher measure.

    Equivalent to ``rank()`` over the group, without moving a whole group into one partition. Rows are counted per
    distinct value, those values are ranked within narrow buckets, and only bucket counts go through a per-group window.
    Ranks are joined back with a salt, since common values such as 0 cause skew. Measures must not be null.
    """
    ranked_df = salted_df = df.withColumn(
        "salt", F.pmod(F.hash(*df.columns), F.lit(SALTS))
    )
    for measure, rank_col in rank_cols.items():
        lookup_df = _rank_distinct_values(
            salted_df, group_col, measure, rank_col
        ).withColumn("salt", F.explode("salt"))
        ranked_df = ranked_df.join(
            lookup_df.repartition(group_col, measure, "salt"),
            [group_col, measure, "salt"],
        )
    return ranked_df.drop("salt")


def _rank_distinct_values(
    df: DataFrame, group_col: str, measure: str, rank_col: str
) -> DataFrame:
    value = F.col(measure).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    counts_df = df.groupBy(group_col, measure).agg(
        F.count("*").alias("count"), F.collect_set("salt").alias("salt")
    )
    values_df = counts_df.withColumn("band", bucket)
    buckets_df = values_df.groupBy(group_col, "band").agg(F.sum("count").alias("count"))
    offsets_df = buckets_df.select(
        group_col, "band", _count_above("band", group_col).alias("in_higher_bands")
    )
    rank = 1 + F.col("in_higher_bands") + _count_above(measure, group_col, "band")
    return values_df.join(offsets_df, [group_col, "band"]).select(
        group_col, measure, "salt", rank.cast("int").alias(rank_col)
    )


def _count_above(order_col: str, *partition_cols: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("count").over(window), F.lit(0))
