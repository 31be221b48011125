"""Linear least squares from sufficient statistics.

Every pass over the rows is one Spark aggregation of the cross products
``X^T X`` and ``X^T y``; only the ``d x d`` sums reach the driver, where the
normal equations are solved after scaling by the diagonal. A singular or
numerically rank-deficient system raises ``SingularSystemError``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_global_position

CONDITION_LIMIT = 1e12


class SingularSystemError(ValueError):
    """The normal equations have no unique solution."""


def _pair_name(i: int, j: int) -> str:
    return f"_s_{i}_{j}"


def cross_product_aggs(cols: Sequence[Column], label: Column) -> list[Column]:
    """Sums of x_i x_j for i <= j, x_i y, y y and the row count, as aggregate expressions."""
    out = []
    d = len(cols)
    for i in range(d):
        for j in range(i, d):
            out.append(F.sum(cols[i] * cols[j]).alias(_pair_name(i, j)))
        out.append(F.sum(cols[i] * label).alias(_pair_name(i, d)))
    out.append(F.count(F.lit(1)).alias("_n"))
    return out


def sums_to_arrays(row, d: int) -> tuple[np.ndarray, np.ndarray, int]:
    """``(X^T X, X^T y, n)`` from one row of ``cross_product_aggs``; empty sums are zero."""
    xtx = np.zeros((d, d))
    xty = np.zeros(d)
    for i in range(d):
        for j in range(i, d):
            v = row[_pair_name(i, j)] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = row[_pair_name(i, d)] or 0.0
    return xtx, xty, int(row["_n"] or 0)


def gram(df: DataFrame, cols: Sequence[Column], label: Column) -> tuple[np.ndarray, np.ndarray, int]:
    row = df.agg(*cross_product_aggs(cols, label)).first()
    return sums_to_arrays(row, len(cols))


def cross_products_table(df: DataFrame, names: Sequence[str], label: str) -> DataFrame:
    """``(left, right, value)`` for every feature ``left`` and feature-or-label ``right``; lazy, one aggregation."""
    cols = [F.col(c) for c in names]
    d = len(names)
    sums = df.agg(*cross_product_aggs(cols, F.col(label)))
    right_names = list(names) + [label]
    entries = []
    for i in range(d):
        for j in range(d + 1):
            a, b = (i, j) if i <= j else (j, i)
            entries.append(F.struct(F.lit(names[i]).alias("left"), F.lit(right_names[j]).alias("right"),
                                    F.col(_pair_name(a, b)).cast("double").alias("value")))
    return sums.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve ``(X^T X) w = X^T y`` after symmetric diagonal scaling; raise on a singular system.

    ``xty`` may have one column for each of many targets.
    """
    diag = np.sqrt(np.diag(xtx))
    if xtx.size == 0 or np.any(~np.isfinite(xtx)) or np.any(diag == 0):
        raise SingularSystemError("normal equations are singular: a feature is identically zero")
    a = xtx / np.outer(diag, diag)
    b = (xty.T / diag).T
    cond = np.linalg.cond(a)
    if not np.isfinite(cond) or cond > CONDITION_LIMIT:
        raise SingularSystemError(f"normal equations are singular (condition number {cond:.3g})")
    return (np.linalg.solve(a, b).T / diag).T


def fit(df: DataFrame, features: Sequence[str], label: str) -> np.ndarray:
    """No-intercept, unregularised least-squares weights over all rows."""
    xtx, xty, _ = gram(df, [F.col(c) for c in features], F.col(label))
    return solve_normal_equations(xtx, xty)


def score(features: Sequence[str], weights: Sequence[float]) -> Column:
    """x . w with literal weights, unrolled into plain arithmetic."""
    out = F.col(features[0]) * F.lit(float(weights[0]))
    for c, w in zip(features[1:], weights[1:]):
        out = out + F.col(c) * F.lit(float(w))
    return out


def mean_absolute_error(df: DataFrame, label: str, prediction: Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col(label) - prediction)).alias("mae"))


def contiguous_folds(df: DataFrame, order_col: str, k: int) -> tuple[DataFrame, int, int]:
    """Rows with ``fold``: positions in ``order_col`` order divided by ``step = floor(n / k)``.

    Rows at positions ``k * step`` and beyond get fold ``k``: they always train
    and never validate. Returns the frame, ``n`` and ``step``.
    """
    if k < 2:
        raise ValueError("cross-validation needs at least two folds")
    n = df.count()
    if n < k:
        raise ValueError(f"cross-validation with {k} folds needs at least {k} rows, got {n}")
    step = n // k
    positioned = with_global_position(df, [F.col(order_col).asc()], "_pos")
    fold = F.least(F.floor(F.col("_pos") / F.lit(step)), F.lit(k)).cast("int")
    return positioned.withColumn("fold", fold).drop("_pos"), n, step


def cross_validate(df: DataFrame, features: Sequence[str], label: str, order_col: str, k: int) -> DataFrame:
    """``(fold, n_train, n_valid, mae)`` for unshuffled contiguous folds.

    One grouped aggregation gives the cross products of every fold; a fold's
    training sums are the total minus its own. One scoring pass, joined with
    the ``k`` weight vectors (a bounded, broadcast table), gives each MAE.
    """
    return cross_validate_and_fit(df, features, label, order_col, k)[0]


def cross_validate_and_fit(df: DataFrame, features: Sequence[str], label: str, order_col: str, k: int):
    """The fold report and the weights fitted on every row, from the same per-fold sums."""
    spark = df.sparkSession
    folded, n, _ = contiguous_folds(df, order_col, k)
    cols = [F.col(c) for c in features]
    rows = folded.groupBy("fold").agg(*cross_product_aggs(cols, F.col(label))).collect()
    d = len(features)
    per_fold = {r["fold"]: sums_to_arrays(r, d) for r in rows}
    total_xtx = sum(v[0] for v in per_fold.values())
    total_xty = sum(v[1] for v in per_fold.values())
    weight_rows = []
    for i in range(k):
        xtx_i, xty_i, n_i = per_fold.get(i, (np.zeros((d, d)), np.zeros(d), 0))
        w = solve_normal_equations(total_xtx - xtx_i, total_xty - xty_i)
        weight_rows.append((i, [float(x) for x in w], n - n_i))
    weights = spark.createDataFrame(weight_rows, "fold int, w array<double>, n_train long")
    pred = cols[0] * F.col("w")[0]
    for j in range(1, d):
        pred = pred + cols[j] * F.col("w")[j]
    scored = folded.where(F.col("fold") < k).join(F.broadcast(weights), "fold")
    report = scored.groupBy("fold", "n_train").agg(
        F.count(F.lit(1)).alias("n_valid"), F.avg(F.abs(F.col(label) - pred)).alias("mae")
    ).select("fold", "n_train", "n_valid", "mae")
    return report, solve_normal_equations(total_xtx, total_xty)
