"""Text labels for charts and tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "January February March April May June July August September October November December".split()


def month_name(month: Column) -> Column:
    """Return the full month name, e.g. ``January`` for month 1."""
    return F.element_at(F.lit(MONTH_NAMES), month)


def month_label(month: Column) -> Column:
    """Return the abbreviated month name, e.g. ``Jan`` for month 1."""
    return F.substring(month_name(month), 1, 3)


def hour_label(hour: Column) -> Column:
    """Format an hour of the day, e.g. ``08:00`` for hour 8."""
    return F.format_string("%02d:00", hour)


def value_label(value: Column, unit: str) -> Column:
    """Format a decimal with a unit suffix, preserving its scale, e.g. ``74.0%``."""
    return F.concat(value.cast("string"), F.lit(unit))


def span_label(first: Column, last: Column) -> Column:
    """Format a year range with an en dash."""
    return F.concat(first.cast("string"), F.lit("\N{EN DASH}"), last.cast("string"))
