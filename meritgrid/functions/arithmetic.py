"""Fixed-point money arithmetic and null-safe ratios.

Prices have four decimal places, so they can be represented as integer ten-thousandths of a dollar. Integer arithmetic
is exact, independent of summation order, and cheaper than decimal division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_DOLLAR = 10_000
KG_PER_TONNE = 1_000
MILLION = 1e6
BILLION = 1e9


def price_units(price: Column) -> Column:
    """Convert a decimal price to integer ten-thousandths of a dollar."""
    return (price * UNITS_PER_DOLLAR).cast("long")


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", numerator, denominator)


def rounded_decimal(
    numerator: str, denominator: str | int, places: int, offset: str | int = 0
) -> Column:
    """Return ``offset + numerator / denominator`` as a decimal, rounded once with ties away from zero.

    The operands are integer SQL expressions, and their result is in units of ``10 ** -places``. For numerators below
    2^50, which far exceeds any hourly cost, double division produces a rounding tie only if the exact quotient is one.
    """
    quotient = f"({numerator}) / ({denominator})"
    units = f"{offset} + IF({offset} + {quotient} >= 0, FLOOR({quotient} + 0.5D), CEIL({quotient} - 0.5D))"
    return F.expr(
        f"CAST(CAST({units} AS DECIMAL(18,0)) * 1E-{places}BD AS DECIMAL(18,{places}))"
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null instead of NaN or infinity for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(part.cast("double") * 100, total)


def scale_to_unit(amount: Column, unit: float) -> Column:
    """Scale an amount to a larger unit, such as billions of dollars, and return it as a double."""
    return amount.cast("double") / unit


def at_least_zero(value: Column) -> Column:
    """Return the value, or 0 if it is negative or null."""
    return F.greatest(value, F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean_from_sums(sum_col: str, count_col: str) -> Column:
    """Aggregate partial sums and counts into an overall mean, or null if the total count is zero."""
    return F.try_divide(F.sum(sum_col), F.sum(count_col))


def mean_price(price: Column) -> Column:
    """Compute the unrounded mean of a decimal price. Equal means produce equal doubles, so ties compare reliably."""
    return F.avg(price_units(price)) / UNITS_PER_DOLLAR
