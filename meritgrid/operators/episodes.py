"""Gaps-and-islands detection of episodes: runs of consecutive hours that meet a condition.

An episode ends only at a missing or non-qualifying hour, so it can cross a year boundary. Spans are first merged
within each month, and only those at a month boundary are merged further, so no task sorts a grid's full history.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.functions.timestamps import to_epoch_hour, month_of

# Maps each measure column to the aggregate function used when merging adjacent spans.
Measures = Mapping[str, Callable[[str], Column]]

IMPORT_MEASURES: Measures = {
    "hours": F.sum,
    "import_mwh": F.sum,
    "peak_import_mw": F.max,
}
SURPLUS_MEASURES: Measures = {"hours": F.sum, "min_price": F.min, "price_sum": F.sum}

_ONE_HOUR_SPAN = [
    "grid_id",
    "datetime AS start_hour",
    "datetime AS end_hour",
    "1L AS hours",
]


def _merge_spans(spans_df: DataFrame, measures: Measures, within: Column) -> DataFrame:
    start = to_epoch_hour("start_hour")
    end = to_epoch_hour("end_hour")
    window = Window.partitionBy("grid_id", "part").orderBy(
        "start_hour", F.desc("end_hour")
    )
    dtypes = dict(spans_df.dtypes)
    return (
        spans_df.withColumn("part", within)
        .withColumn(
            "reached",
            F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(F.col("reached").isNull() | (end > F.col("reached")))
        .withColumn("breaks", F.count_if(start > F.col("reached") + 1).over(window))
        .groupBy("grid_id", "part", "breaks")
        .agg(
            F.min("start_hour").alias("start_hour"),
            F.max("end_hour").alias("end_hour"),
            *[
                agg_func(name).cast(dtypes[name]).alias(name)
                for name, agg_func in measures.items()
            ],
        )
        .drop("part", "breaks")
    )


def merge_spans_within_months(spans_df: DataFrame, measures: Measures) -> DataFrame:
    """Merge contiguous spans (``start_hour`` to ``end_hour``) within each grid and month.

    A span contained in another is dropped as already counted, so reprocessing the same hours is idempotent.
    """
    return _merge_spans(spans_df, measures, within=month_of("start_hour"))


def merge_spans_across_months(
    monthly_spans_df: DataFrame, measures: Measures
) -> DataFrame:
    """Merge the output of ``merge_spans_within_months`` across month boundaries into complete episodes."""
    is_interior_span = F.expr(
        "month(start_hour - INTERVAL 1 HOUR) = month(end_hour + INTERVAL 1 HOUR)"
    )
    return _merge_spans(
        monthly_spans_df, measures, within=F.when(is_interior_span, F.col("start_hour"))
    )


def import_episodes(fills_df: DataFrame) -> DataFrame:
    """Return episodes in which hydro and gas could not replace nuclear output, with the imports required."""
    imports_df = fills_df.filter("import_fill_mw > 0")
    spans_df = imports_df.selectExpr(
        *_ONE_HOUR_SPAN,
        "import_fill_mw AS import_mwh",
        "import_fill_mw AS peak_import_mw",
    )
    return merge_spans_across_months(
        merge_spans_within_months(spans_df, IMPORT_MEASURES), IMPORT_MEASURES
    )


def surplus_hours(prices_df: DataFrame) -> DataFrame:
    """Return a one-hour span with ``SURPLUS_MEASURES`` for each hour with a non-positive price."""
    surplus_df = prices_df.filter("price <= 0")
    return surplus_df.selectExpr(
        *_ONE_HOUR_SPAN,
        "price AS min_price",
        "CAST(price AS DECIMAL(20,4)) AS price_sum",
    )


def surplus_episodes(prices_df: DataFrame) -> DataFrame:
    """Return episodes of non-positive prices, with the minimum and sum of the prices in each."""
    return merge_spans_across_months(
        merge_spans_within_months(surplus_hours(prices_df), SURPLUS_MEASURES),
        SURPLUS_MEASURES,
    )
