"""Sums of matrix products over wide dense vectors.

Rows come in Arrow batches, and each task multiplies them as matrices. What it
emits are partial sums, which Spark adds up, so only matrices as wide as a
vector are shuffled and reach the driver, however many rows there are. Partial
sums are added in the order of their values, not as they arrive from the
network, so the same rows give the same sums each time, to the last bit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns of a matrix that one emitted row holds.
BLOCK = 64


def gram(rows: DataFrame, vector: str, group: str | None = None, shift: Sequence[float] | None = None) -> dict[int, np.ndarray]:
    """``X^T X`` of the vectors in each ``group`` (an int column; everything is group 0 without one).

    Vectors are ``array<double>`` of one length. ``shift`` is subtracted from
    each first, which keeps sums exact for values far from zero.
    """
    return _summed(rows, vector, group, None, shift)


def class_sums(rows: DataFrame, vector: str, label: str, group: str | None = None) -> dict[int, dict[int, np.ndarray]]:
    """For each ``group``, the sum of the vectors of every ``label`` (an int column).

    These are the products of the vectors with one 0/1 target per label. All of
    them reach the driver: one vector per group and label.
    """
    return _summed(rows, vector, group, label, None)


def _summed(rows: DataFrame, vector: str, group: str | None, label: str | None, shift) -> dict:
    keys = [F.col(c).cast("int") if c else F.lit(0) for c in (group, label)]
    rows = rows.select(F.col(vector).alias("vector"), keys[0].alias("group"), keys[1].alias("label"))
    columns = [f"c{k}" for k in range(BLOCK)]
    schema = "group int, line int, block int, " + ", ".join(f"{c} double" for c in columns)
    products = rows.mapInArrow(partial(_multiply, label is not None, None if shift is None else np.array(shift, float)), schema)
    lines = defaultdict(lambda: defaultdict(dict))
    for r in products.groupBy("group", "line", "block").agg(*[_ordered_sum(c).alias(c) for c in columns]).collect():
        lines[r.group][r.line][r.block] = [x for x in r[3:] if x is not None]
    joined = {g: {i: np.concatenate([b[k] for k in sorted(b)]) for i, b in sorted(own.items())} for g, own in sorted(lines.items())}
    return joined if label else {g: np.stack([*own.values()]) for g, own in joined.items()}


def _ordered_sum(column: str) -> Column:
    """The sum of the values in ascending order; each task adds one value at most. NULL without values."""
    values = F.array_sort(F.collect_list(column))
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda total, x: total + x))


def _multiply(by_label: bool, shift: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up products for each group, by label or with the vectors themselves, and emits them line by line."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        vectors = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        vectors = vectors if shift is None else vectors - shift
        groups, labels = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
        for group in np.unique(groups):
            own = vectors[groups == group]
            if by_label:
                found, place = np.unique(labels[groups == group], return_inverse=True)
                order = np.argsort(place, kind="stable")
                lines = np.add.reduceat(own[order], np.searchsorted(place[order], np.arange(len(found))))
            else:
                lines, found = own.T @ own, range(own.shape[1])
            for i, line in zip(found, lines, strict=True):
                key = (int(group), int(i))
                sums[key] = sums[key] + line if key in sums else line
    for (group, i), line in sums.items():
        parts = [line[at : at + BLOCK] for at in range(0, len(line), BLOCK)]
        cells = [[p[k] if k < len(p) else None for p in parts] for k in range(BLOCK)]
        names = ["group", "line", "block", *[f"c{k}" for k in range(BLOCK)]]
        keys = [pa.array([v] * len(parts), pa.int32()) for v in (group, i)]
        yield pa.RecordBatch.from_arrays([*keys, pa.array(range(len(parts)), pa.int32()), *[pa.array(c, pa.float64()) for c in cells]], names)
