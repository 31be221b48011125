"""Full-batch gradient descent for squared error from sufficient statistics.

With x extended by 1.0 for the intercept, the mean gradient at w is
``(X^T X w - X^T y) / m``. One Spark aggregation gives ``X^T X``, ``X^T y``
and ``m``, after which every step is a ``(d+1) x (d+1)`` product on the
driver: the same iterates as a pass over the rows per step, at the cost of
one scan.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import all_finite, element
from quarry.operators.dense import gram
from quarry.operators.least_squares import gram as column_gram


class DivergenceError(ArithmeticError):
    """Gradient descent produced non-finite weights."""


def valid_features(features: Column, dim: int) -> Column:
    return features.isNotNull() & (F.size(features) == dim) & all_finite(features)


def usable(df: DataFrame, features: str, label: str, dim: int) -> DataFrame:
    """Rows with ``dim`` finite features and a finite label."""
    lab = F.col(label)
    ok = valid_features(F.col(features), dim) & lab.isNotNull() & ~F.isnan(lab) & (F.abs(lab) != F.lit(float("inf")))
    return df.where(ok)


def extended_columns(features: str, dim: int) -> list[Column]:
    return [element(F.col(features), i) for i in range(dim)] + [F.lit(1.0)]


def statistics(df: DataFrame, features: str, label: str, dim: int):
    """``(X^T X, X^T y, m)`` of usable rows with the intercept column."""
    return column_gram(usable(df, features, label, dim), extended_columns(features, dim), F.col(label))


def dense_statistics(df: DataFrame, features: str, label: str, dim: int, standardize: bool = False):
    """``(X^T X, X^T y, m, centre, spread)`` of usable rows, for vectors of any width.

    With ``standardize`` they are those of features with mean 0 and population
    standard deviation 1 over these rows; a constant feature is 0 everywhere.
    ``centre`` and ``spread`` are what was subtracted and divided by. Sums are
    taken around the first row, so values far from zero lose no digits.
    """
    rows = usable(df, features, label, dim).select(F.concat(F.col(features), F.array(F.lit(1.0), F.col(label).cast("double"))).alias("z"))
    first = rows.first()
    if first is None:
        raise ValueError("gradient descent needs at least one usable row")
    shift = np.array([*first.z[:dim], 0.0, 0.0]) if standardize else np.zeros(dim + 2)
    sums = gram(rows, "z", shift=shift)[0]
    m, centre, spread = int(sums[dim, dim]), np.zeros(dim), np.ones(dim)
    if standardize:
        mean = sums[:dim, dim] / m
        centre, spread = shift[:dim] + mean, np.sqrt(np.maximum(np.diag(sums)[:dim] / m - mean**2, 0.0))
        scale = np.where(spread > 0, 1 / np.where(spread > 0, spread, 1), 0.0)
        sums[:dim] -= np.outer(mean, sums[dim])
        sums[:dim, :dim] *= np.outer(scale, scale)
        sums[:dim, dim + 1] *= scale
        sums[:dim, dim] = sums[dim, :dim] = 0.0
    return sums[: dim + 1, : dim + 1], sums[: dim + 1, dim + 1], m, centre, spread


def descend(xtx: np.ndarray, xty: np.ndarray, m: int, steps: int, step_size: float, start=None) -> np.ndarray:
    """Exactly ``steps`` updates ``w := w - step_size * (X^T X w - X^T y) / m``; no early stop."""
    if m == 0:
        raise ValueError("gradient descent needs at least one usable row")
    w = np.zeros(len(xty)) if start is None else np.asarray(start, dtype=float)
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(steps):
            w = w - step_size * (xtx @ w - xty) / m
            if not np.all(np.isfinite(w)):
                raise DivergenceError("gradient descent diverged: weights are no longer finite")
    return w


def mean_gradient(xtx: np.ndarray, xty: np.ndarray, m: int, w) -> np.ndarray:
    return (xtx @ np.asarray(w, dtype=float) - xty) / m
