"""Least squares regression with a few features, for any number of groups in one aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, struct, when

# Relative tolerance below which a variance or determinant is treated as rounding error.
_NEGLIGIBLE = 1e-12


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, group: Sequence[str] = ()
) -> DataFrame:
    """Regress ``target`` on the non-null ``features`` per group, or globally if ``group`` is empty.

    Returns ``row_count``, ``model`` and ``rmse``. The model is a struct of ``intercept`` and one
    slope named after each feature. ``model`` and ``rmse`` are null if there is no unique solution.

    Only means and covariances are shuffled. The normal equations are solved by Cramer's rule,
    which is practical for up to about four features.
    """
    names = [*features, target]
    dims, y_idx = range(len(features)), len(features)
    pairs = combinations_with_replacement(range(len(names)), 2)
    moments_df = df.groupBy(*group).agg(
        count("*").alias("row_count"),
        *(avg(name).alias(f"_mean_{i}") for i, name in enumerate(names)),
        *(covar_pop(names[i], names[j]).alias(f"_cov_{i}_{j}") for i, j in pairs),
    )

    def mean(i: int) -> Column:
        return col(f"_mean_{i}")

    def covariance(i: int, j: int) -> Column:
        return col(f"_cov_{min(i, j)}_{max(i, j)}")

    def slope(feature_idx: int) -> Column:
        matrix = [
            [covariance(i, y_idx if j == feature_idx else j) for j in dims]
            for i in dims
        ]
        return _determinant(matrix) / col("_determinant")

    determinant = _determinant([[covariance(i, j) for j in dims] for i in dims])
    scale = math.prod(covariance(i, i) + _NEGLIGIBLE * mean(i) * mean(i) for i in dims)
    fitted_df = moments_df.withColumn(
        "_determinant", when(determinant > _NEGLIGIBLE * scale, determinant)
    ).withColumns({name: slope(i) for i, name in enumerate(features)})

    slopes = [col(name) for name in features]
    intercept = mean(y_idx) - sum(slopes[i] * mean(i) for i in dims)
    mse = covariance(y_idx, y_idx) - sum(slopes[i] * covariance(i, y_idx) for i in dims)
    model = struct(intercept.alias("intercept"), *slopes)
    return fitted_df.select(
        *group,
        "row_count",
        when(col("_determinant").isNotNull(), model).alias("model"),
        sqrt(F.abs(mse)).alias("rmse"),
    )


def predict(model: Column, features: Sequence[str]) -> Column:
    """Predict the target from a row's features using a model from ``fit_linear``."""
    return model["intercept"] + sum(model[name] * col(name) for name in features)


def _determinant(matrix: list[list[Column]]) -> Column:
    first, *rest = matrix
    if not rest:
        return first[0]
    return sum(
        (-1) ** j * entry * _determinant([row[:j] + row[j + 1 :] for row in rest])
        for j, entry in enumerate(first)
    )
