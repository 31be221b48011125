"""Least-squares classification: one 0/1 target per label, all fitted from the same sums."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.dense import class_sums, gram
from quarry.operators.least_squares import contiguous_folds, solve_normal_equations

#: Labels in ascending order, and one column of weights for each.
Weights = tuple[np.ndarray, np.ndarray]


def solve(products: np.ndarray, sums: Mapping[int, np.ndarray]) -> Weights:
    """Weights of every label from ``X^T X`` and the sum of the vectors of each label; no intercept."""
    labels = sorted(sums)
    return np.array(labels, np.int64), solve_normal_equations(products, np.stack([sums[k] for k in labels], 1))


def fit_and_validate(rows: DataFrame, vector: str, label: str, order: str, folds: int = 5) -> tuple[Weights, DataFrame]:
    """Weights from all rows, and ``(fold, n_train, n_valid, accuracy)`` of contiguous folds in ``order``.

    Vectors are ``array<double>`` of one length, labels are ints; neither is
    NULL. Sums are taken once for each fold, and those of the other folds are
    the total without its own.
    """
    rows, n, _ = contiguous_folds(rows.select(order, vector, label), order, folds)
    products, sums = gram(rows, vector, "fold"), class_sums(rows, vector, label, "fold")
    everything, total = sum(products.values()), _total(sums.values())
    others = {k: solve(everything - products[k], _total(own for f, own in sums.items() if f != k)) for k in range(folds)}
    guesses = classify(rows.filter(F.col("fold") < folds), others, vector, ["fold", label], "fold")
    report = guesses.groupBy("fold").agg(F.count("*").alias("n_valid"), F.avg((F.col("predicted_label") == F.col(label)).cast("int")).alias("accuracy"))
    return solve(everything, total), report.select("fold", (n - F.col("n_valid")).alias("n_train"), "n_valid", "accuracy")


def _total(parts) -> dict[int, np.ndarray]:
    total: dict[int, np.ndarray] = {}
    for own in parts:
        for k, v in own.items():
            total[k] = total[k] + v if k in total else v
    return total


def classify(rows: DataFrame, weights: Mapping[int, Weights], vector: str, keep: list[str], group: str | None = None) -> DataFrame:
    """The ``keep`` columns with ``predicted_label``, that of the largest score, ties to the smallest, and ``score``.

    ``weights`` holds those for each value of the int column ``group``, or for 0 without one.
    """
    own = F.col(group).cast("int") if group else F.lit(0)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep) + ", predicted_label int, score double"
    shared = rows.sparkSession.sparkContext.broadcast(dict(weights))
    return rows.select(F.col(vector).alias("vector"), own.alias("group"), *keep).mapInArrow(partial(_classify, shared), schema)


def _classify(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column(1).to_numpy()
        label, score = np.zeros(len(batch), np.int32), np.zeros(len(batch))
        vectors = batch.column(0).flatten().to_numpy().reshape(len(batch), -1) if len(batch) else None
        for group in np.unique(groups):
            labels, weights = shared.value[int(group)]
            own = np.flatnonzero(groups == group)
            scores = vectors[own] @ weights
            label[own], score[own] = labels[scores.argmax(1)], scores.max(1)
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(label), pa.array(score)], [*batch.schema.names[2:], "predicted_label", "score"])
