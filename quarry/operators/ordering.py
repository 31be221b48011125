"""Positions in a global order and per-group top-k without single-task windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the zero-based position of each row in the total order ``order``.

    The order must be total (end it with a unique key). Rows are range
    partitioned on the order and sorted within each partition; a row's position
    is the number of rows in earlier partitions (a table of one offset per
    partition, broadcast) plus its index inside its partition. No step holds
    more than one partition of rows, unlike an unpartitioned window.

    The sorted rows are written once with their (partition, index) id, so the
    partition sizes and the positions come from the same range split even if
    Spark would otherwise plan two separate samplings of the range bounds.
    """
    n = _partitions(df, num_partitions)
    ranged = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id()),
        "positions",
    ).withColumn("_part", F.shiftright(F.col("_mid"), 33))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(position_col, (F.col("_offset") + local).cast("long"))
        .drop("_mid", "_part", "_offset")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans the ``row_number() <= k`` filter as a group limit that also
    runs before the shuffle, so a hot group sends at most ``k`` rows per map
    task instead of all of its rows to one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a global order, numbered from 1; the sort only ever holds ``k`` rows per task."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
