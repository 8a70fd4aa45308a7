"""Layers of a stacked chart."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stacked_layers(heights: Mapping[str, Column], label_column: str) -> Column:
    """Build an array of layer structs, bottom first, each with a number, label, height, and lower and upper bounds.

    The heights are columns of the same row, so the running total needs no window. Explode the result with ``inline``.
    """
    layers, lower = [], F.lit(0.0)
    for layer_no, (label, height) in enumerate(heights.items(), start=1):
        upper = lower + height
        layers.append(
            F.struct(
                F.lit(layer_no).alias("layer_no"),
                F.lit(label).alias(label_column),
                height.alias("mean_mw"),
                lower.alias("lower_mw"),
                upper.alias("upper_mw"),
            )
        )
        lower = upper
    return F.array(*layers)
