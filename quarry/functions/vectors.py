"""Dense vector arithmetic on ``array<double>`` columns.

For short vectors of a known length the products are unrolled into plain
arithmetic, which whole-stage code generation compiles; the generic forms use
higher-order functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, NumericType


def is_ml_vector(df: DataFrame, name: str) -> bool:
    """Whether a column holds ``pyspark.ml`` vectors, as ``VectorAssembler`` makes them."""
    return isinstance(df.schema[name].dataType, VectorUDT)


def as_array(df: DataFrame, name: str) -> Column:
    """A column of ``pyspark.ml`` vectors or of arrays of numbers, as ``array<double>``; NULL stays NULL."""
    kind, column = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(kind, VectorUDT):
        return F.when(column.isNotNull(), vector_to_array(column))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return column if isinstance(kind.elementType, DoubleType) else column.cast("array<double>")
    raise TypeError(f"column {name} must hold vectors or arrays of numbers, got {kind.simpleString()}")


def element(v: Column, i: int) -> Column:
    """Element ``i`` (zero-based), NULL when out of range.

    Safe access matters under ANSI mode: common subexpressions of a filter
    may be evaluated before the filter's own length check.
    """
    return F.get(v, F.lit(i))


def dot_literal(v: Column, weights: Sequence[float]) -> Column:
    """v . w for literal weights, unrolled; zero weights are skipped and unit weights add or subtract.

    For finite values this equals the plain left-to-right sum of all products.
    """
    out = None
    for i, w in enumerate(weights):
        w = float(w)
        if w == 0.0 and out is not None:
            continue
        x = element(v, i)
        term = x if w == 1.0 else (-x if w == -1.0 else x * F.lit(w))
        out = term if out is None else out + term
    return out if out is not None else F.lit(0.0)


def dot_unrolled(a: Column, b: Column, dim: int) -> Column:
    out = element(a, 0) * element(b, 0)
    for i in range(1, dim):
        out = out + element(a, i) * element(b, i)
    return out


def dot(a: Column, b: Column) -> Column:
    """Inner product of two arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def scale(a: Column, c: Column) -> Column:
    return F.transform(a, lambda x: x * c)


def cosine_distance_from_parts(dot_ab: Column, norm_a: Column, norm_b: Column) -> Column:
    """1 - a.b / (|a| |b|), or 1.0 when either norm is zero."""
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(1.0)).otherwise(F.lit(1.0) - dot_ab / (norm_a * norm_b))


def cosine_distance(a: Column, b: Column) -> Column:
    return cosine_distance_from_parts(dot(a, b), norm(a), norm(b))


def sign_int(x: Column) -> Column:
    """1, -1, or 0 when exactly zero."""
    return F.signum(x).cast("int")


def all_finite(a: Column) -> Column:
    """True when no element is NaN or infinite (and none is NULL)."""
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def agreement(sig_a: Column, sig_b: Column) -> Column:
    """Fraction of equal positions of two signatures: a similarity, not a distance."""
    eq = F.zip_with(sig_a, sig_b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(eq, F.lit(0), lambda acc, x: acc + x).cast("double") / F.size(sig_a)


def any_equal(sig_a: Column, sig_b: Column) -> Column:
    return F.exists(F.zip_with(sig_a, sig_b, lambda x, y: x == y), lambda e: e)
