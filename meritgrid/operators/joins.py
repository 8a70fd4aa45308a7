"""Join strategies for growing tables: co-partitioned sort-merge joins and size-checked broadcast joins."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.timestamps import from_epoch_hour, to_epoch_hour, month_of

# Maximum row count for broadcasting a narrow table (tens of megabytes), checked against an actual count.
BROADCAST_ROWS = 500_000
SALTS = 64
# Maximum number of id ranges pushed down to a scan, where they are checked against file and page statistics.
SCAN_RANGES = 64


def repartition_by_grid_month(
    hours: DataFrame, grid_col: str = "grid_id", hour: str = "datetime"
) -> DataFrame:
    """Repartition an hourly table by grid and calendar month.

    This matches the hydro ceilings' join key and co-locates each month's rows for later aggregation. Skew is bounded:
    each key has at most 744 rows per year of history.
    """
    return hours.repartition(grid_col, month_of(hour))


def join_hourly(
    left_df: DataFrame, right_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two hourly tables on grid and hour, preserving ``repartition_by_grid_month`` partitioning on ``left_df``.

    Both sides grow, so neither is broadcast: a sort-merge join spills instead of running out of memory. If the session
    requires all join keys for co-partitioning (see ``session.SETTINGS``), Spark shuffles by grid and hour instead.
    """
    renamed_df = right_df.withColumnsRenamed(
        {"grid_id": "other_grid", "datetime": "other_hour"}
    )
    partitioned_df = repartition_by_grid_month(renamed_df, "other_grid", "other_hour")
    same_hour = F.expr("grid_id = other_grid AND datetime = other_hour")
    same_month = month_of("datetime") == month_of("other_hour")
    return left_df.join(partitioned_df.hint("merge"), same_hour & same_month, how).drop(
        "other_grid", "other_hour"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``BROADCAST_ROWS``, otherwise a sort-merge hint.

    Spark's size estimate is unreliable for exploded rows because it does not account for ``explode``.
    """
    return rows.hint("broadcast" if rows.count() <= BROADCAST_ROWS else "merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup table on potentially skewed keys.

    A plain shuffle would send all rows for a key to one task. The lookup is therefore broadcast if it has at most
    ``BROADCAST_ROWS`` rows; otherwise the join is salted with a hash of ``spread_by``.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return _salted_join(rows, lookup, join_keys, spread_by, how)


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str,
) -> DataFrame:
    salted_df = rows.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(SALTS)))
    replicated_df = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    # Repartition explicitly, or Spark may reuse the lookup's partitioning on the join keys and defeat the salting.
    return salted_df.join(
        replicated_df.repartition(*join_keys, "salt").hint("merge"),
        [*join_keys, "salt"],
        how,
    ).drop("salt")


def join_by_year(
    annual_df: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join annual per-grid rows on ``year`` to a lookup table shared by all grids."""
    return join_lookup(annual_df, lookup, ["year"], "grid_id", how)


def _build_or_predicate(predicates: Sequence[str]) -> str:
    mid = len(predicates) // 2
    return (
        f"({_build_or_predicate(predicates[:mid])} OR {_build_or_predicate(predicates[mid:])})"
        if mid
        else predicates[0]
    )


def _build_range_filter(id_col: str, ids: Sequence[int]) -> Column:
    """Build a predicate that covers all ``ids`` with at most ``SCAN_RANGES`` ranges, split at the largest gaps."""
    ids = np.unique(ids)
    if not len(ids):
        return F.lit(False)
    gaps = np.diff(ids).astype(np.uint64)
    largest_gap_indices = np.argsort(gaps)[::-1][: SCAN_RANGES - 1]
    id_groups = np.split(
        ids, np.sort(largest_gap_indices[gaps[largest_gap_indices] > 1]) + 1
    )
    return F.expr(
        _build_or_predicate(
            [
                f"{id_col} >= {group[0]} AND {id_col} <= {group[-1]}"
                for group in id_groups
            ]
        )
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, spread_by: str) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys_df``, whose first column must be an id.

    If ``keys_df`` has at most ``BROADCAST_ROWS`` rows, it is broadcast and its ids are pushed down as range filters,
    so the scan can skip files and pages even when the ids are scattered. Larger key sets use a salted join.
    """
    id_col = keys_df.columns[0]
    ids = keys_df.select(id_col).limit(BROADCAST_ROWS + 1).toArrow()[id_col]
    if len(ids) > BROADCAST_ROWS:
        return _salted_join(rows, keys_df, keys_df.columns, spread_by, "left_semi")
    return rows.filter(_build_range_filter(id_col, ids)).join(
        F.broadcast(keys_df), keys_df.columns, "left_semi"
    )


class BatchBounds:
    """The grids in an hourly batch and the time range it covers for each.

    Pruning a stored table to these bounds makes the cost of joining it to the batch scale with the batch size rather
    than the table's full history.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        start_col: str = "datetime",
        end_col: str = "datetime",
    ):
        """Compute each grid's bounds from the minimum of ``start_col`` and the maximum of ``end_col``."""
        bounds_df = batch_df.groupBy(F.col("grid_id").alias("span_grid")).agg(
            F.min(to_epoch_hour(start_col)).alias("span_first"),
            F.max(to_epoch_hour(end_col)).alias("span_last"),
        )
        bounds = bounds_df.limit(BROADCAST_ROWS + 1).toArrow()
        if len(bounds) > BROADCAST_ROWS:
            self._spans = bounds_df.hint("merge")
            self._grids = F.lit(True)
            self._hours = bounds_df.agg(F.min("span_first"), F.max("span_last")).first()
        else:
            self._spans = F.broadcast(batch_df.sparkSession.createDataFrame(bounds))
            self._grids = _build_range_filter("grid_id", bounds["span_grid"])
            self._hours = (
                (np.min(bounds["span_first"]), np.max(bounds["span_last"]))
                if len(bounds)
                else (0, 0)
            )

    def restrict(self, df: DataFrame, time_col: str = "datetime") -> DataFrame:
        """Filter ``df`` to the batch bounds, pruning ``year`` partitions outside them."""
        start, end = (from_epoch_hour(F.lit(int(hour))) for hour in self._hours)
        scan_filter = self._grids & F.col(time_col).between(start, end)
        if "year" in df.columns:
            scan_filter &= F.col("year").between(F.year(start), F.year(end))
        in_bounds = F.expr("grid_id = span_grid") & to_epoch_hour(time_col).between(
            F.col("span_first"), F.col("span_last")
        )
        return df.filter(scan_filter).join(self._spans, in_bounds, "left_semi")
