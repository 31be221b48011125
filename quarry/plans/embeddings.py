"""Classifies dense embeddings (``embeddings``: vec_id, embedding, label) by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import vectors as V
from quarry.operators.class_targets import classify, fit_and_validate
from quarry.session import work_dir
from quarry.sources.tables import read_table

DIM, FOLDS = 64, 5


def embedding_classifier_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The likeliest label of every valid embedding: ``vec_id, predicted_label, score``.

    Learns from those with a label. The share of right labels in each of five
    contiguous folds is written as Parquet (``cv``), the result beside it (``labels``).
    """
    out = output_dir or work_dir(spark, "embedding_classifier_job")
    valid = V.valid(read_table(spark, data_dir, "embeddings"), "embedding", DIM)
    rows = valid.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    weights, report = fit_and_validate(rows.filter("label is not null"), "vector", "label", "vec_id", FOLDS)
    report.write.mode("overwrite").parquet(f"{out}/cv")
    classify(rows, {0: weights}, "vector", ["vec_id"]).write.mode("overwrite").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")
