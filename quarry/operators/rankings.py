"""Rankings over a table with a multi-valued, delimiter-separated tag column.

Tags are the pieces of the tag string split on every delimiter, with leading
and trailing U+0020 spaces removed; empty pieces are not tags. Comparison is
exact and case-sensitive, and a tag repeated in one row counts each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import top_k, top_k_per_group, with_global_position


def explode_tags(df: DataFrame, tags_col: str, carry: Sequence[str], sep: str = ";") -> DataFrame:
    """One row per piece of each non-NULL tag string: ``*carry, position, raw_tag, tag``; empty pieces kept."""
    pieces = df.where(F.col(tags_col).isNotNull()).select(*carry, F.split(F.col(tags_col), sep, -1).alias("_pieces"))
    return pieces.select(*carry, F.posexplode("_pieces").alias("position", "raw_tag")).select(
        *carry, "position", "raw_tag", F.trim(F.col("raw_tag")).alias("tag")
    )


def tag_rows(df: DataFrame, tags_col: str, carry: Sequence[str], sep: str = ";") -> DataFrame:
    """Exploded pieces that are tags (non-empty after trimming)."""
    return explode_tags(df, tags_col, carry, sep).where(F.col("tag") != "").select(*carry, "tag")


def tag_counts(df: DataFrame, tags_col: str, sep: str = ";") -> DataFrame:
    """``(tag, tag_cnt, artist_rows)``: occurrences, and rows carrying the tag at least once.

    Both counts come from one aggregation: each piece is flagged when it is
    the first occurrence of its tag within its row, which is known inside the
    row, so no row identity or second shuffle is needed.
    """
    trimmed = F.filter(F.transform(F.split(F.col(tags_col), sep, -1), lambda x: F.trim(x)), lambda x: x != "")
    per_row = df.where(F.col(tags_col).isNotNull()).select(trimmed.alias("_tags"))
    pieces = per_row.select("_tags", F.posexplode("_tags").alias("_pos", "tag"))
    first = (F.array_position(F.col("_tags"), F.col("tag")) == F.col("_pos") + 1).cast("long")
    return pieces.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_cnt"), F.sum(first).alias("artist_rows"))


def tag_order() -> list[Column]:
    return [F.col("tag_cnt").desc(), F.col("tag").asc()]


def ranked_tag_counts(counts: DataFrame) -> DataFrame:
    """Tag counts with ``rank`` from 1 by count descending, ties by tag in byte order."""
    ranked = with_global_position(counts, tag_order(), "rank")
    return ranked.select("tag", "tag_cnt", "artist_rows", (F.col("rank") + 1).cast("int").alias("rank"))


def top_tags(counts: DataFrame, k: int) -> DataFrame:
    """``(tag_rank, tag, tag_cnt)`` of the ``k`` most frequent tags."""
    return top_k(counts, tag_order(), k, "tag_rank").select(F.col("tag_rank").cast("int"), "tag", "tag_cnt")


def rows_in_tags(rows: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag rows whose tag is among ``tags``; the tag list is bounded by its k, so it is broadcast."""
    return rows.join(F.broadcast(tags.select("tag")), "tag", "left_semi")


def best_per_name(rows: DataFrame, name_col: str, score_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Largest non-NULL score per (keys, name) for non-NULL names."""
    return rows.where(F.col(name_col).isNotNull()).groupBy(*keys, name_col).agg(F.max(score_col).alias(score_col))


def top_names_per_key(best: DataFrame, key: str, name_col: str, score_col: str, k: int) -> DataFrame:
    order = [F.col(score_col).desc_nulls_last(), F.col(name_col).asc()]
    return top_k_per_group(best, [key], order, k)
