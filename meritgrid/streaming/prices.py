"""Monitor streaming prices for implausible values and surplus episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, ShortType

from meritgrid.functions.timestamps import truncate_to_month
from meritgrid.operators.episodes import (
    SURPLUS_MEASURES,
    merge_spans_across_months,
    merge_spans_within_months,
    surplus_hours,
)
from meritgrid.operators.validation import DEFAULT_RULES, QualityRules
from meritgrid.schemas import LONG, PRICE_TYPE, TEXT, TIME, build_schema
from meritgrid.sources.partitioned_table import PartitionedTable
from meritgrid.streaming.runner import start_foreach_batch, start

PRICE_WARNINGS = build_schema(
    grid_id=LONG, datetime=TIME, warning=TEXT, price=PRICE_TYPE, source_year=ShortType()
)
SURPLUS_EPISODES = build_schema(
    grid_id=LONG,
    period=TIME,
    start_hour=TIME,
    end_hour=TIME,
    hours=LONG,
    min_price=PRICE_TYPE,
    price_sum=DecimalType(20, 4),
)


def detect_price_warnings(
    prices_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return prices flagged as ``missing``, ``too_high`` or ``too_low``. Prices equal to a threshold are valid."""
    price = F.col("price")
    warning = (
        F.when(price.isNull(), "missing")
        .when(price > rules.highest_plausible_price, "too_high")
        .when(price < rules.lowest_plausible_price, "too_low")
    )
    return (
        prices_df.withColumn("warning", warning)
        .filter(warning.isNotNull())
        .select(PRICE_WARNINGS.names)
    )


def start_price_warning_stream(
    prices_df: DataFrame,
    path: str,
    checkpoint: str,
    rules: QualityRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append warnings for a stream of raw prices to a ``PRICE_WARNINGS`` table with exactly-once semantics."""
    writer = (
        detect_price_warnings(prices_df, rules)
        .writeStream.format("parquet")
        .option("path", str(path))
    )
    return start(writer, checkpoint, interval)


def start_surplus_episode_stream(
    prices_df: DataFrame,
    spans_table: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track episodes of zero or negative prices in ``spans_table`` (``SURPLUS_EPISODES``) without storing hourly rows.

    Episodes are stored as spans split at month boundaries, so a late record only extends or merges spans within its own
    grid and month. ``read_surplus_episodes`` returns the complete episodes.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        period = truncate_to_month("start_hour")
        existing_df = spans_table.rows_with_keys_of(
            batch_df.withColumn("period", period)
        ).drop("period")
        spans_table.update(
            merge_spans_within_months(
                existing_df.unionByName(batch_df), SURPLUS_MEASURES
            ).withColumn("period", period)
        )

    return start_foreach_batch(
        surplus_hours(prices_df), process_batch, checkpoint, interval
    )


def read_surplus_episodes(spans_table: PartitionedTable) -> DataFrame:
    """Read the episodes recorded so far by ``start_surplus_episode_stream``, including ongoing ones."""
    return merge_spans_across_months(
        spans_table.read().drop("period"), SURPLUS_MEASURES
    )
