"""Ordinary least squares of price on nuclear share, gas share and demand, for every grid in one aggregation."""

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.arithmetic import percentage
from meritgrid.functions.statistics import has_variance

MIN_HOURS = 100
# A predictor is treated as collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11
PREDICTORS = ("nuclear", "gas", "demand")
VARIABLES = (*PREDICTORS, "price")


def _matrix_cell(row: str, column: str) -> Column:
    return F.col(f"{row}_{column}")


def _gauss_jordan_step(matrix: DataFrame, pivot: str) -> DataFrame:
    """Apply one Gauss-Jordan elimination step to the covariance matrix stored in each row's columns."""

    def reduce_cell(row: str, column: str) -> Column:
        scaled = F.try_divide(_matrix_cell(pivot, column), _matrix_cell(pivot, pivot))
        return (
            scaled
            if row == pivot
            else _matrix_cell(row, column) - _matrix_cell(row, pivot) * scaled
        )

    variance = F.col(f"variance_{pivot}")
    is_independent = has_variance(variance, F.col(f"mean_{pivot}")) & (
        _matrix_cell(pivot, pivot) > variance * COLLINEARITY_TOLERANCE
    )
    remaining = VARIABLES[VARIABLES.index(pivot) + 1 :]
    cells = {
        f"{row}_{column}": reduce_cell(row, column)
        for row, column in product(VARIABLES, remaining)
    }
    return matrix.withColumns({**cells, "unique": F.col("unique") & is_independent})


def price_share_regression(
    hourly_df: DataFrame, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Fit each grid's price change in dollars per percentage point of nuclear or gas share and per GW of demand.

    All estimates are null when there is no unique solution, for example in a grid without reactors.
    """
    total = F.col("total_mw")
    demand = F.col("demand_mw")
    observations = hourly_df.filter(
        F.col("price").isNotNull() & (total > 0) & (demand > 0)
    ).select(
        "grid_id",
        percentage(F.col("nuclear_mw"), total).alias("nuclear"),
        percentage(F.col("gas_mw"), total).alias("gas"),
        (demand / 1000).alias("demand"),
        F.col("price").cast("double"),
    )
    covariances = {}
    for first, second in combinations_with_replacement(VARIABLES, 2):
        covariances[f"{first}_{second}"] = covariances[f"{second}_{first}"] = (
            F.covar_pop(first, second)
        )
    matrix = observations.groupBy("grid_id").agg(
        F.count("*").alias("n"),
        F.lit(True).alias("unique"),
        *[F.avg(name).alias(f"mean_{name}") for name in VARIABLES],
        *[
            covariances[f"{name}_{name}"].alias(f"variance_{name}")
            for name in VARIABLES
        ],
        *[covariance.alias(name) for name, covariance in covariances.items()],
    )
    for predictor in PREDICTORS:
        matrix = _gauss_jordan_step(matrix, predictor)

    # The matrix's price column now holds the coefficients, with the residual variance in its last cell.
    variance = F.col("variance_price")
    fit = {
        "intercept": F.col("mean_price")
        - sum(
            _matrix_cell(name, "price") * F.col(f"mean_{name}") for name in PREDICTORS
        ),
        **{f"{name}_coef": _matrix_cell(name, "price") for name in PREDICTORS},
        "r_squared": F.when(
            has_variance(variance, F.col("mean_price")),
            1 - F.try_divide(_matrix_cell("price", "price"), variance),
        ),
    }
    results = [
        F.when(F.col("unique"), value).alias(name) for name, value in fit.items()
    ]
    return matrix.filter(F.col("n") >= min_hours).select("grid_id", "n", *results)
