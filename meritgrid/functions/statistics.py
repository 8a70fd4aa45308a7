"""Statistical functions that return null, never NaN or an error, on degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritgrid.functions.arithmetic import clamp

# A standard deviation this small relative to the mean is treated as floating-point noise on a constant.
VARIANCE_TOLERANCE = 1e-12
# Below this fraction of unexplained variance, a correlation is treated as perfect and has no finite test statistic.
PERFECT_FIT_TOLERANCE = 1e-9


def has_variance(variance: Column, mean: Column) -> Column:
    """Check whether a variable with this variance and mean is non-constant, allowing for floating-point noise."""
    return variance > F.pow(mean * VARIANCE_TOLERANCE, 2)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs into a Pearson correlation, or null if either column is constant."""
    n = F.regr_count(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    is_defined = has_variance(F.try_divide(sxx, n), F.regr_avgx(y, x)) & has_variance(
        F.try_divide(syy, n), F.regr_avgy(y, x)
    )
    return F.when(
        is_defined, clamp(F.try_divide(F.regr_sxy(y, x), F.sqrt(sxx * syy)), -1.0, 1.0)
    )


def t_statistic(r: Column, n: Column) -> Column:
    """Compute Student's t-statistic for a correlation ``r`` over ``n`` pairs."""
    unexplained = 1 - r * r
    return F.when(
        (n >= 3) & (unexplained >= PERFECT_FIT_TOLERANCE),
        r * F.sqrt((n - 2) / unexplained),
    )
