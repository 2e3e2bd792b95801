"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The estimate is the mean and covariance of the most tightly clustered fraction of a group's points.
It is computed with concentration steps (Rousseeuw and Van Driessen, 1999), starting from the points
nearest to the median. As in the regularised form of the method (Boudt et al., 2020), the identity
is added to the covariance: a feature that is constant in most of a group would otherwise make
every other value infinitely distant. Features must be scaled so that a difference of 1 is insignificant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.operators.joins import Lookup

# Quantize points to a power-of-two grid so that sums are exact in any order and medians use bounded memory.
_GRID = 64

# Points are aggregated into logarithmic distance bins (shells), with this many bins per factor of e.
_SHELLS = 32

_MIN_IMPROVEMENT = 0.01
_MAX_ITERATIONS = 50


def fit_mcd(points: DataFrame, features: Sequence[str], support: float) -> DataFrame:
    """Fit one MCD model per `group` on all of its finite points. The `group` column must not be null.

    A model has `n_points`, `mean_i`, the inverse covariance `precision_i_j` for i <= j, and
    `log_determinant`. `support` is the fraction of points used in the estimate. Iteration stops when
    no group's determinant decreases by at least 1%. Each iteration is one pre-aggregated pass over
    `points`, so no task has to hold an entire group.
    """
    feature_indices = range(len(features))
    points = points.select(
        "group",
        *((F.rint(F.col(name) * _GRID) / _GRID).alias(name) for name in features),
    )
    initial_models = points.groupBy("group").agg(
        *(F.median(features[i]).alias(f"mean_{i}") for i in feature_indices),
        *(
            F.lit(float(i == j)).alias(f"precision_{i}_{j}")
            for i, j in _feature_index_pairs(features)
        ),
        F.lit(math.inf).alias("log_determinant"),
    )
    models = Lookup.of(initial_models, ["group"])
    for _ in range(_MAX_ITERATIONS):
        updated_models = _invert_covariance(
            _compute_support_moments(models.join(points), features, support), features
        )
        models = Lookup.of(
            updated_models, ["group"], gain="coalesce(max(before - log_determinant), 0)"
        )
        if models.metrics["gain"] < _MIN_IMPROVEMENT:
            break
    return models.rows.drop("before")


def squared_distance(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance for rows containing both feature and model columns."""
    terms = (
        f"{1 if i == j else 2} * precision_{i}_{j} * ({features[i]} - mean_{i}) * ({features[j]} - mean_{j})"
        for i, j in _feature_index_pairs(features)
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance enclosing `probability` of a normal distribution."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value = value / 2
    exponents = (dof / 2 + term for term in range(math.ceil(value) + 50))
    return math.fsum(
        math.exp(
            exponent * math.log(half_value) - half_value - math.lgamma(exponent + 1)
        )
        for exponent in exponents
    )


def _feature_index_pairs(features: Sequence[str]) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(len(features)), 2))


def _compute_support_moments(
    points: DataFrame, features: Sequence[str], support: float
) -> DataFrame:
    """Compute `mean_i` and the covariance `cell_i_j` of the closest points under each group's current model.

    The distance bin at the `support` cutoff gets a fractional weight, which also handles ties.
    """
    index_pairs = _feature_index_pairs(features)
    num_features = len(features)
    moments = {f"mean_{i}": name for i, name in enumerate(features)}
    moments |= {
        f"product_{i}_{j}": f"{features[i]} * {features[j]}" for i, j in index_pairs
    }
    distance_bin = F.floor(_SHELLS * F.log1p(squared_distance(features)))
    remaining_support_sql = f"{support}D * sum(n) OVER (PARTITION BY group) - (sum(n) OVER (PARTITION BY group ORDER BY shell) - n)"
    # Consistency correction: trimming distant points shrinks a normal distribution's covariance by this factor.
    shrinkage = (
        _chi_square_cdf(chi_square_quantile(support, num_features), num_features + 2)
        / support
    )
    return (
        points.groupBy(
            "group",
            F.col("log_determinant").alias("before"),
            distance_bin.alias("shell"),
        )
        .agg(
            F.expr("count(*) AS n"),
            *(F.expr(f"sum({value}) AS {name}") for name, value in moments.items()),
        )
        .selectExpr("*", f"least(1, greatest(0, {remaining_support_sql}) / n) AS part")
        .groupBy("group", "before")
        .agg(
            F.expr("sum(n) AS n_points"),
            *(
                F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
                for name in moments
            ),
        )
        .selectExpr(
            *_carried(features),
            *(
                f"(product_{i}_{j} - mean_{i} * mean_{j}) / {shrinkage}D + {int(i == j)} AS cell_{i}_{j}"
                for i, j in index_pairs
            ),
        )
    )


def _invert_covariance(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the covariance with its inverse and `log_determinant` by applying the sweep operator to each pivot."""
    index_pairs = _feature_index_pairs(features)
    passthrough_cols = _carried(features)
    models = models.withColumn("log_determinant", F.lit(0.0))
    for pivot in range(len(features)):
        models = models.selectExpr(
            *passthrough_cols,
            *(
                f"{_sweep_sql(i, j, pivot)} AS {_cell_name(i, j)}"
                for i, j in index_pairs
            ),
            f"log_determinant + ln({_cell_name(pivot, pivot)}) AS log_determinant",
        )
    return models.selectExpr(
        *passthrough_cols,
        *(f"-{_cell_name(i, j)} AS precision_{i}_{j}" for i, j in index_pairs),
        "log_determinant",
    )


def _sweep_sql(i: int, j: int, pivot: int) -> str:
    if i == j == pivot:
        return f"-1 / {_cell_name(pivot, pivot)}"
    if pivot in (i, j):
        return f"{_cell_name(i, j)} / {_cell_name(pivot, pivot)}"
    return f"{_cell_name(i, j)} - {_cell_name(i, pivot)} * {_cell_name(pivot, j)} / {_cell_name(pivot, pivot)}"


def _cell_name(i: int, j: int) -> str:
    return f"cell_{min(i, j)}_{max(i, j)}"


def _carried(features: Sequence[str]) -> list[str]:
    return ["group", "before", "n_points", *(f"mean_{i}" for i in range(len(features)))]
