"""Fit the price model's gas cost to observed prices by least absolute deviations, which is robust to price spikes."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_HOURS = 100
# The search stops once the mean absolute error is guaranteed to be within this many dollars of the minimum.
TOLERANCE = 1e-7
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2
_RESULT_SCHEMA = (
    "grid_id long, n long, base_price double, gas_cost double, mean_abs_error double"
)


def _mean_absolute_deviation(values: np.ndarray) -> float:
    return float(np.abs(values - np.median(values)).mean())


def fit_median_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return the intercept and slope that minimise the mean absolute error of ``y`` on a non-constant ``x``.

    For any slope the optimal intercept is the median residual, and the resulting error is convex in the slope, so a
    golden-section search finds the global minimum. No slope outside the initial bracket fits better than a zero slope.
    """
    scale = _mean_absolute_deviation(x)
    high = 2 * _mean_absolute_deviation(y) / scale
    low = -high
    left = high - _INVERSE_GOLDEN_RATIO * (high - low)
    right = low + _INVERSE_GOLDEN_RATIO * (high - low)
    left_error = _mean_absolute_deviation(y - left * x)
    right_error = _mean_absolute_deviation(y - right * x)
    while (high - low) * scale > TOLERANCE:
        if left_error <= right_error:
            high, right, right_error = right, left, left_error
            left = high - _INVERSE_GOLDEN_RATIO * (high - low)
            left_error = _mean_absolute_deviation(y - left * x)
        else:
            low, left, left_error = left, right, right_error
            right = low + _INVERSE_GOLDEN_RATIO * (high - low)
            right_error = _mean_absolute_deviation(y - right * x)
    slope = (low + high) / 2
    return float(np.median(y - slope * x)), slope


def calibrate_gas_cost(hourly_df: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Fit each grid's ``base_price`` (price at 0% gas) and ``gas_cost`` (price at 100% gas).

    Grids with too few priced hours or a constant gas share are omitted. ``hourly_df`` is priced generation for the
    analysis years, so each group has at most 87,672 (share, price) pairs (1.4 MB) regardless of table size.
    Fitting each group in memory takes one shuffle, whereas iterating over the whole table would take dozens.
    """

    def fit_grid(grid: pa.Table) -> pa.Table:
        share = grid["share"].to_numpy()
        price = grid["price"].to_numpy()
        if len(grid) < min_hours or share.min() == share.max():
            return pa.table({})
        intercept, slope = fit_median_line(share, price)
        mae = np.abs(price - intercept - slope * share).mean()
        fit = {
            "n": [len(grid)],
            "base_price": [intercept],
            "gas_cost": [intercept + slope],
            "mean_abs_error": [mae],
        }
        return pa.table({"grid_id": grid["grid_id"][:1], **fit})

    return (
        hourly_df.filter((F.col("total_mw") > 0) & F.col("price").isNotNull())
        .select(
            "grid_id",
            (F.col("gas_mw") / F.col("total_mw")).alias("share"),
            F.col("price").cast("double"),
        )
        .groupBy("grid_id")
        .applyInArrow(fit_grid, _RESULT_SCHEMA)
    )
