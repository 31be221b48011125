"""How many close pairs a hashing of cosine similarity finds, for every number of planes at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.blocks import in_blocks, unit_distances
from quarry.operators.hyperplanes import signature
from quarry.operators.vectors import with_unit


def first_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every pair of signatures, the first plane with equal signs, or the number of planes if there is none."""
    planes = a.shape[1]
    first = np.full((len(a), len(b)), planes, np.int16)
    for p in reversed(range(planes)):
        first[a[:, p, None] == b[None, :, p]] = p
    return first


def recall_report(probes: DataFrame, items: DataFrame, probe_id: str, item_id: str, features: str,
                  planes: Sequence[Sequence[float]], thresholds: Sequence[float]) -> DataFrame:
    """For each number of planes and each distance limit, what hashing with the first planes keeps.

    ``planes, threshold, candidates, true_pairs, found_pairs, recall``: pairs of
    a probe and an item that agree in one of the planes, those closer than the
    limit, and those that are both. A pair is a candidate from its first
    agreeing plane on. So one table of pair counts by first agreement and
    limit, summed over blocks of both tables, holds all answers, and no pair
    is stored. ``recall`` is NULL without true pairs.
    """
    limits, n = np.array(thresholds, float), len(planes)

    def count(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        first = first_agreement(*(np.stack(s["signature"].to_numpy()) for s in (a, b)))
        distance = unit_distances(a["unit"], b["unit"])
        whole = np.bincount(first.ravel(), minlength=n + 1)
        near = [np.bincount(first[distance < limit], minlength=n + 1) for limit in limits]
        return pd.DataFrame({
            "threshold": np.repeat(limits, n + 1), "first": np.tile(np.arange(n + 1), len(limits)),
            "pairs": np.tile(whole, len(limits)), "near": np.concatenate(near),
        })

    sides = [with_unit(df, features).select(i, "unit", signature(F.col(features), planes).alias("signature")) for df, i in ((probes, probe_id), (items, item_id))]
    counts = in_blocks(*sides, probe_id, item_id, count, "threshold double, first int, pairs long, near long")
    rows = counts.groupBy("threshold", "first").agg(F.sum("pairs").alias("pairs"), F.sum("near").alias("near"))
    rows = rows.unionByName(_none(probes.sparkSession, limits))
    found = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("planes"))
    kept = F.col("first") < F.col("planes")
    totals = found.groupBy("planes", "threshold").agg(
        F.sum(F.when(kept, F.col("pairs")).otherwise(0)).alias("candidates"), F.sum("near").alias("true_pairs"),
        F.sum(F.when(kept, F.col("near")).otherwise(0)).alias("found_pairs"),
    )
    return totals.withColumn("recall", F.when(F.col("true_pairs") > 0, F.col("found_pairs") / F.col("true_pairs")))


def _none(spark: SparkSession, limits: np.ndarray) -> DataFrame:
    """No pairs for each limit, so that every limit is reported."""
    return spark.createDataFrame([(float(x), 0, 0, 0) for x in limits], "threshold double, first int, pairs long, near long")
