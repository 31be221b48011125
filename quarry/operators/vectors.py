"""Validation and normalisation of dense vectors stored as ``array<double>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import all_finite, norm, scale


def invalid_reason(features: Column, dim: int) -> Column:
    """First failing check: 'null', 'dimension' (length not ``dim``) or 'non_finite'; NULL when valid."""
    return (
        F.when(features.isNull(), F.lit("null"))
        .when(F.size(features) != dim, F.lit("dimension"))
        .when(~all_finite(features), F.lit("non_finite"))
    )


def quarantine(df: DataFrame, id_col: str, features: str, dim: int) -> DataFrame:
    """``(id, reason, n_values)`` for every invalid row; ``n_values`` is NULL for a NULL array."""
    f = F.col(features)
    return (
        df.select(id_col, invalid_reason(f, dim).alias("reason"), F.when(f.isNotNull(), F.size(f)).alias("n_values"))
        .where(F.col("reason").isNotNull())
    )


def valid(df: DataFrame, features: str, dim: int) -> DataFrame:
    """Rows whose vector passes validation, unchanged."""
    return df.where(invalid_reason(F.col(features), dim).isNull())


def with_unit(df: DataFrame, features: str, unit_col: str = "unit", norm_col: str = "norm") -> DataFrame:
    """Add the Euclidean norm and the unit vector (NULL for a zero vector)."""
    n = norm(F.col(features))
    return df.withColumn(norm_col, n).withColumn(
        unit_col, F.when(F.col(norm_col) > 0, scale(F.col(features), F.lit(1.0) / F.col(norm_col)))
    )


def common_dimension(df: DataFrame, features: str) -> int:
    """The most frequent length of the non-NULL arrays (ties to the larger length)."""
    row = (
        df.where(F.col(features).isNotNull())
        .groupBy(F.size(features).alias("d"))
        .count()
        .orderBy(F.col("count").desc(), F.col("d").desc())
        .first()
    )
    if row is None:
        raise ValueError("no vectors to take a dimension from")
    return int(row["d"])
