"""Prepares a text corpus for training, from raw documents to token counts.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns of ``documents``; the last returns what was encoded.
``run`` writes the result of each stage as Parquet and reads it for the next,
so a stage's work is done once and survives lost executors. What a stage has
read is deleted once its own result is written; the tables stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, mixing, ngram_join, tokenizing, toxicity
from quarry.session import discard, materialize
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out the documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80 % of its five-word shingles."""
    return ngram_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for."""
    return mixing.take(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and digests of every document in the mix."""
    return tokenizing.token_digests(docs, tokenizing.tokenizer_config())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        kept = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
        discard(docs)
        docs = kept
    return docs
