"""Fuel share and price profiles by month and hour of day, and the correlations between them.

``hourly_df`` is priced generation with calendar columns. ``profile_df`` comes from ``month_hour_profile``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.arithmetic import mean_price
from meritgrid.functions.labels import hour_label, month_label
from meritgrid.functions.statistics import pearson, t_statistic
from meritgrid.operators.staging import with_shares

METRICS = ["nuclear_share", "gas_share", "avg_price"]
# Values equal to this many decimal places are treated as ties, since a mean's last digits depend on summation order.
TIE_DECIMAL_PLACES = 10


def month_hour_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute the mean hourly nuclear share, gas share and price by month and hour of day, across all years."""
    return (
        with_shares(hourly_df, ("nuclear", "gas"))
        .groupBy("grid_id", "month", "hour")
        .agg(
            F.count("*").alias("hours"),
            F.avg("nuclear_share").alias("nuclear_share"),
            F.avg("gas_share").alias("gas_share"),
            mean_price(F.col("price")).alias("avg_price"),
        )
    )


def _unpivot_metrics(profile_df: DataFrame) -> DataFrame:
    return profile_df.unpivot(
        ["grid_id", "month", "hour"], METRICS, "metric", "cell_value"
    )


def heatmap_matrix(profile_df: DataFrame) -> DataFrame:
    """Pivot the profile to one row per grid, metric and month, with hour-of-day columns ``h00`` to ``h23``."""
    hour_cols = [
        F.max(F.when(F.col("hour") == hour, F.col("cell_value"))).alias(f"h{hour:02d}")
        for hour in range(24)
    ]
    return (
        _unpivot_metrics(profile_df)
        .groupBy("grid_id", "metric", "month")
        .agg(*hour_cols)
    )


def heatmap_extremes(profile_df: DataFrame) -> DataFrame:
    """Return each heatmap's maximum and minimum cell, with labels. Ties are broken by earliest month, then hour."""

    def extreme_cell_agg(name: str, sign: int) -> Column:
        cell = F.struct(F.lit(name).alias("extreme"), "month", "hour", "cell_value")
        return F.min_by(
            cell,
            F.struct(
                F.round(F.col("cell_value") * sign, TIE_DECIMAL_PLACES), "month", "hour"
            ),
        )

    return (
        _unpivot_metrics(profile_df)
        .filter(F.col("cell_value").isNotNull())
        .groupBy("grid_id", "metric")
        .agg(
            F.array(extreme_cell_agg("max", -1), extreme_cell_agg("min", 1)).alias(
                "extremes"
            )
        )
        .select("grid_id", "metric", F.inline("extremes"))
        .withColumns(
            {
                "month_label": month_label(F.col("month")),
                "hour_label": hour_label(F.col("hour")),
                "unit": F.when(F.col("metric") == "avg_price", "$/MWh").otherwise("%"),
            }
        )
    )


def _compute_correlations(df: DataFrame, price: Column) -> DataFrame:
    gas = F.col("gas_share")
    nuclear = F.col("nuclear_share")
    pairs = {
        "gas_price": (gas, price),
        "nuclear_price": (nuclear, price),
        "nuclear_gas": (nuclear, gas),
    }
    pair_aggs = [
        F.struct(
            F.lit(name).alias("pair"),
            F.regr_count(x, y).alias("n"),
            pearson(x, y).alias("r"),
        )
        for name, (x, y) in pairs.items()
    ]
    return (
        df.groupBy("grid_id")
        .agg(F.array(*pair_aggs).alias("pairs"))
        .select("grid_id", F.inline("pairs"))
    )


def share_correlations(profile_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations of gas share, nuclear share and price over equally weighted profile cells."""
    return _compute_correlations(profile_df, F.col("avg_price"))


def hourly_correlations(hourly_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations of hourly gas share, nuclear share and price, each with its t-statistic."""
    correlations_df = _compute_correlations(
        with_shares(hourly_df, ("nuclear", "gas")), F.col("price").cast("double")
    )
    return correlations_df.withColumn("t_stat", t_statistic(F.col("r"), F.col("n")))
