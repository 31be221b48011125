"""Group totals that hold up when one group has most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one group are spread.
SPREAD = 64
MERGES = {"min": F.min, "max": F.max, "sum": F.sum}


def with_group(rows: DataFrame, key: str, spread_by: str, **totals: tuple[str, Column]) -> DataFrame:
    """Adds totals of each row's group: ``name=("min" | "max" | "sum", expression)``.

    The rows of a group are first summed up and later joined in up to
    ``SPREAD`` parts by a hash of ``spread_by``, so no task gets a large group
    whole. Rows with a null key are left out. ``rows`` is read twice and must
    give the same rows both times.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)))
    parts = rows.groupBy(key, "_part").agg(*[MERGES[kind](value).alias(name) for name, (kind, value) in totals.items()])
    groups = parts.groupBy(key).agg(*[MERGES[kind](name).alias(name) for name, (kind, _) in totals.items()])
    return rows.join(parts.select(key, "_part").join(groups, key), [key, "_part"]).drop("_part")
