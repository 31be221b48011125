"""Exact deduplication of texts with two passes over a Bloom filter.

The first pass builds a filter that remembers which bits were set by more than
one row. A text that occurs twice sets all its bits twice, so in the second
pass every row with a bit set only once is known to be unique and passes
straight through. Only the others shuffle, by their SHA-256, to find their
groups. Bits set twice by different texts send a few unique rows along; the
grouping settles them, so the result is exact at any filter size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bloom import keys_seen
from quarry.llm.groups import with_group
from quarry.session import materialize
from quarry.sources.tables import read_table


def text_digest(text: str) -> Column:
    """Lower-case hexadecimal SHA-256 of the UTF-8 text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id, group_size, kept, text_sha256`` added.

    Texts are equal when their bytes are; null counts as empty. Of equal texts
    the row with the largest id stays (a null id is the smallest); of rows that
    repeat this id too, one stays. Columns of ``docs`` with these names are
    replaced. An empty table gives an empty result.
    """
    clashing = [c for c in ("keep_id", "group_size", "kept", "text_sha256") if c not in (id_col, text_col)]
    return mark_digests(docs.drop(*clashing).withColumn("text_sha256", text_digest(text_col)), id_col)


def mark_digests(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``mark_copies`` for rows that carry ``text_sha256`` already."""
    key = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    marked = docs.withColumn("_maybe", keys_seen(docs.select(key.alias("key")), times=2)(key))
    unique = marked.filter(~F.col("_maybe")).drop("_maybe").withColumns(
        {"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )
    # Written once: the row numbers that tell repeated rows apart must not change between the uses below.
    rows = materialize(marked.filter("_maybe").drop("_maybe").withColumn("_row", F.monotonically_increasing_id()), "copies")
    last = F.struct(F.col(id_col).alias("id"), F.col("_row").alias("row"))
    repeated = with_group(rows, "text_sha256", "_row", keep=("max", last), group_size=("sum", F.lit(1))).withColumns(
        {"keep_id": F.col("keep.id"), "kept": F.col("_row") == F.col("keep.row")}
    )
    return unique.unionByName(repeated.select(*unique.columns))


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; same columns."""
    return mark_copies(docs, id_col, text_col).filter("kept").select(*docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one kept of all with the same text, and how many there are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = materialize(docs.select("doc_id", text_digest("text").alias("text_sha256")), "digests")
    return mark_digests(digests)
