"""Ordinary least squares per group, from aggregated moments."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A regressor is collinear if the preceding ones leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, regressors: Sequence[str]
) -> DataFrame:
    """Fit OLS per group and return ``row_count``, ``intercept``, ``<regressor>_coef`` and ``r_squared``.

    Input columns must be non-null. Covariances come from a single aggregation, so groups can be of any size,
    and Gaussian elimination runs on them as column expressions. A constant regressor gets a coefficient of 0.
    If the remaining regressors are collinear, all results except ``row_count`` are null.
    """
    variables = [*regressors, target]
    fits_df = _compute_moments(df, keys, variables)
    for next_index, pivot in enumerate(regressors, start=1):
        fits_df = _eliminate_pivot(fits_df, pivot, variables[next_index:])
    for next_index, name in reversed(list(enumerate(regressors, start=1))):
        solved_terms = sum(
            _covariance(name, other) * _coefficient(other)
            for other in regressors[next_index:]
        )
        coefficient = _divide_or_zero(
            _covariance(name, target) - solved_terms, _covariance(name, name)
        )
        fits_df = fits_df.withColumn(f"{name}_coef", coefficient)

    mean_offset = sum(_coefficient(name) * F.col(f"{name}_mean") for name in regressors)
    results = {
        "intercept": F.col(f"{target}_mean") - mean_offset,
        **{f"{name}_coef": _coefficient(name) for name in regressors},
        "r_squared": 1
        - F.try_divide(_covariance(target, target), f"{target}_variance"),
    }
    independence_checks = (
        _covariance(name, name) >= COLLINEARITY_TOLERANCE * F.col(f"{name}_variance")
        for name in regressors
    )
    is_solvable = reduce(operator.and_, independence_checks)
    result_cols = (
        F.when(is_solvable, value).alias(name) for name, value in results.items()
    )
    return fits_df.select(*keys, "row_count", *result_cols)


def _compute_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute means, variances and covariances. A constant's (co)variances are set to 0 to avoid rounding error."""
    is_non_constant = {name: F.min(name) < F.max(name) for name in variables}
    covariances = {
        (x, y): F.when(
            is_non_constant[x] & is_non_constant[y], F.covar_pop(x, y)
        ).otherwise(0.0)
        for x, y in combinations_with_replacement(variables, 2)
    }
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(f"{name}_mean") for name in variables),
        *(covariances[name, name].alias(f"{name}_variance") for name in variables),
        *(
            value.alias(_covariance_column_name(*pair))
            for pair, value in covariances.items()
        ),
    )


def _eliminate_pivot(
    moments_df: DataFrame, pivot: str, variables: Sequence[str]
) -> DataFrame:
    """Apply one Gaussian elimination step, removing the effect of ``pivot`` from the covariances of ``variables``."""
    multipliers = {
        name: _divide_or_zero(_covariance(pivot, name), _covariance(pivot, pivot))
        for name in variables
    }
    residual_covariances = {
        _covariance_column_name(x, y): _covariance(x, y)
        - multipliers[x] * _covariance(pivot, y)
        for x, y in combinations_with_replacement(variables, 2)
    }
    return moments_df.withColumns(residual_covariances)


def _covariance_column_name(x: str, y: str) -> str:
    return f"{x}_with_{y}"


def _covariance(x: str, y: str) -> Column:
    return F.col(_covariance_column_name(x, y))


def _coefficient(regressor: str) -> Column:
    return F.col(f"{regressor}_coef")


def _divide_or_zero(dividend: Column, divisor: Column) -> Column:
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))
