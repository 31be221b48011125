"""Approximate cosine similarity self-join by banded random-hyperplane hashing.

Each band is ``r`` Gaussian hyperplanes whose sign bits are packed into one
64-bit bucket key; two vectors become candidates when they share the key of
any of the ``b`` bands. A pair at angle ``t`` shares one band with
probability ``p^r`` where ``p = 1 - t / pi``, so it is found with probability
``1 - (1 - p^r)^b``. ``r`` grows with ``log2(n)`` to keep the buckets of
unrelated vectors small, and ``b`` is then the least number of bands that
reaches the target recall for pairs at the threshold itself (closer pairs are
found more often). Rounded vectors travel to the buckets and are compared there,
so candidates that are not near are never written anywhere, and every reported
distance is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.near import halves, matrix, near_pairs, placed_schema
from quarry.operators.similarity import collapse_copies, exact_distances, expand_pairs, unit_vectors
from quarry.session import materialize

#: Rows of a bucket if vectors lay evenly; fewer bands are needed than for buckets of one.
BUCKET_ROWS = 16
#: Rows that a task hashes at a time.
HASHED_ROWS = 2048


def band_shape(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """``(bands, rows_per_band)`` reaching ``recall`` at cosine distance ``threshold``."""
    rows = int(min(48, max(8, math.ceil(math.log2(max(n, 2) / BUCKET_ROWS)))))
    angle = math.acos(max(-1.0, min(1.0, 1.0 - threshold)))
    p = 1.0 - angle / math.pi
    hit = p**rows
    bands = 1 if hit >= 1.0 else int(math.ceil(math.log(1.0 - recall) / math.log(1.0 - hit)))
    return max(1, bands), rows


def band_cells(reps: DataFrame, dim: int, bands: int, rows: int, seed: int) -> DataFrame:
    """Each of ``reps`` (``rep, unit``) in one bucket for every band, as ``near_pairs`` takes them."""
    planes = np.random.default_rng(seed).standard_normal((bands * rows, dim))
    weights = 1 << np.arange(rows, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, HASHED_ROWS) for b in batches for k in range(0, len(b), HASHED_ROWS)):
            x = matrix(batch.column(1))
            keys = (x @ planes.T > 0).reshape(len(x), bands, rows) @ weights
            row = np.repeat(np.arange(len(x)), bands)
            cell = (keys * bands + np.arange(bands)).reshape(-1)
            columns = [pa.array(cell), batch.column(0).take(pa.array(row)), halves(x.astype(np.float16)[row]), pa.array(np.ones(len(row), bool))]
            yield pa.RecordBatch.from_arrays(columns, ["cell", "_rep", "half", "home"])

    return reps.select("rep", "unit").mapInArrow(run, placed_schema(reps, "rep"))


def banded_self_join(df: DataFrame, id_col: str, features: str, threshold: float, recall: float = 0.99,
                     seed: int = 7) -> DataFrame:
    """Pairs ``({id}_a < {id}_b, distance)`` of non-zero vectors below ``threshold`` found by banded hashing.

    Never a false pair (distances are exact and filtered); expected recall at
    the threshold is at least ``recall``. Groups of exact copies are hashed
    once through a representative, so a large group of copies does not fill
    every band's bucket; its pairs are produced by expansion.
    """
    units = materialize(unit_vectors(df, id_col, features).where(F.col("unit").isNotNull()).select(id_col, "unit"))
    a_id, b_id = f"{id_col}_a", f"{id_col}_b"
    reps, members = collapse_copies(units, id_col)
    n = reps.count()
    if n == 0:
        return units.select(F.col(id_col).alias(a_id), F.col(id_col).alias(b_id), F.lit(0.0).alias("distance")).limit(0)
    dim = len(reps.first()["unit"])
    bands, rows = band_shape(n, threshold, recall)
    near = near_pairs(band_cells(reps, dim, bands, rows, seed), dim, threshold).select("_ra", "_rb").distinct()
    rep_pairs = exact_distances(materialize(near, "near-pairs"), reps, dim, threshold)
    return expand_pairs(rep_pairs, reps, members, units, id_col, (), threshold).select(a_id, b_id, "distance")


def banded_groups(df: DataFrame, id_col: str, features: str, threshold: float, recall: float = 0.99, seed: int = 7) -> DataFrame:
    """``(id, group_id)`` of non-zero vectors joined by chains of pairs closer than ``threshold``; the smallest id names a group.

    Groups need no list of pairs: of what is near in a bucket, only as many links
    are kept as connect it, however many pairs there are. Links so close to the
    threshold that rounding may decide are checked with the exact distance, so
    unconnected vectors never share a group. A pair that shares no bucket is
    missed; a group may still come out split.
    """
    units = materialize(unit_vectors(df, id_col, features).where(F.col("unit").isNotNull()).select(id_col, "unit"))
    reps, members = collapse_copies(units, id_col)
    n = reps.count()
    if n == 0:
        return units.select(id_col, F.col(id_col).alias("group_id"))
    dim = len(reps.first()["unit"])
    near = near_pairs(band_cells(reps, dim, *band_shape(n, threshold, recall), seed), dim, threshold, chained=True)
    near = materialize(near.distinct(), "near-pairs")
    near = near.where("sure").select("_ra", "_rb").union(exact_distances(near.where("not sure"), reps, dim, threshold).select("_ra", "_rb"))
    groups = connected_components(near.select(F.col("_ra").alias("a"), F.col("_rb").alias("b"))).withColumnRenamed("node", "rep")
    return members.join(groups, "rep", "left").select(id_col, F.coalesce("component", "rep").alias("group_id"))
