"""Count, mean and variance as mergeable partial summaries.

A partial summary is ``(n, mean, variance)`` with the sample variance, or
NULL below two values. Exact merging carries the sum of squared deviations
``m2 = variance * (n - 1)`` and adds ``n_i (mean_i - M)^2`` for the shift to the
grand mean ``M``, so the result does not depend on how rows were split. The
classic streaming-reducer formula, which treats each part's sample variance as
if it were a population variance, is kept as ``split_dependent_variance`` for
reconciling with results produced that way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, n, mean, variance)`` over non-NULL values; Spark aggregates partially before the shuffle."""
    v = F.col(value_col)
    aggs = [F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("variance")]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def partials(df: DataFrame, value_col: str, part_col: str) -> DataFrame:
    """One partial summary per part, plus ``total_rows``, the part's rows whether the value is NULL or not."""
    v = F.col(value_col)
    return df.groupBy(part_col).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"),
    )


def merged_mean(parts: DataFrame) -> DataFrame:
    """One row ``(n, mean)``: the count-weighted mean of the parts' means; parts with n = 0 add nothing."""
    p = parts.where(F.col("n") > 0)
    total = F.sum("n")
    return p.agg(total.alias("n"), (F.sum(F.col("n") * F.col("mean")) / total).alias("mean")).select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean"
    )


def merged_moments(parts: DataFrame) -> DataFrame:
    """One row ``(n, mean, variance)`` merged exactly from partial summaries."""
    p = parts.where(F.col("n") > 0)
    grand = merged_mean(parts)
    big_m = grand.select("mean").scalar()
    m2 = F.coalesce(F.col("variance") * (F.col("n") - 1), F.lit(0.0)) + F.col("n") * F.pow(F.col("mean") - big_m, 2)
    agg = p.agg(F.sum("n").alias("n"), F.sum(m2).alias("m2"))
    return agg.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        big_m.alias("mean"),
        F.when(F.col("n") >= 2, F.col("m2") / (F.col("n") - 1)).alias("variance"),
    )


def split_dependent_variance(parts: DataFrame) -> DataFrame:
    """One row ``(variance)``: sum of n_i (s_i + (m_i - M)^2) / N over parts with values.

    It equals the population variance plus sum(s_i) / N, so it depends on the
    split; with one part of at least two values it is the sample variance.
    """
    p = parts.where(F.col("n") > 0)
    big_m = merged_mean(parts).select("mean").scalar()
    term = F.col("n") * (F.coalesce(F.col("variance"), F.lit(0.0)) + F.pow(F.col("mean") - big_m, 2))
    return p.agg((F.sum(term) / F.sum("n")).alias("variance"))
