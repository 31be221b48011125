"""The streaming jobs run over the tables: each streams its table's file through to the end and returns the sink.

Sinks and checkpoints go to a fresh folder under the shared checkpoint root.
Restarting a job with the same folders resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models.linear_gd import GradientDescentRegressionModel
from quarry.operators import least_squares as LS
from quarry.plans import admissions, samples, vectors
from quarry.session import work_dir
from quarry.sources.tables import read_table, table_glob
from quarry.streaming import jobs as S


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def _schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema


def admission_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score applicants as they arrive with weights fitted once on all admissions rows."""
    w = admissions.fitted_weights(spark, data_dir)
    sink, ckpt = _dirs(spark, "admission_score_stream")
    S.run(S.score_stream(spark, table_glob(data_dir, "applicants"), _schema(spark, data_dir, "applicants"),
                         "applicant_id", LS.score(admissions.FEATURES, w), sink, ckpt))
    return spark.read.parquet(sink)


def samples_gd_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving samples with the saved gradient-descent model."""
    base = work_dir(spark, "samples_gd_score_stream")
    samples.fitted_model(spark, data_dir).write().overwrite().save(f"{base}/model")
    model = GradientDescentRegressionModel.load(f"{base}/model")
    S.run(S.score_stream(spark, table_glob(data_dir, "samples"), _schema(spark, data_dir, "samples"), "sample_id",
                         model.prediction(F.col("features")), f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/sink")


def review_tokens_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _dirs(spark, "review_tokens_stream")
    S.run(S.token_stream(spark, table_glob(data_dir, "reviews"), _schema(spark, data_dir, "reviews"), sink, ckpt))
    return spark.read.parquet(sink)


def review_doc_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _dirs(spark, "review_doc_frequency_stream")
    S.run(S.document_frequency_stream(spark, table_glob(data_dir, "reviews"), _schema(spark, data_dir, "reviews"),
                                      sink, ckpt))
    return S.document_frequency_result(spark, sink)


def listing_price_moments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _dirs(spark, "listing_price_moments_stream")
    S.run(S.price_moments_stream(spark, table_glob(data_dir, "listings"), _schema(spark, data_dir, "listings"),
                                 sink, ckpt))
    return S.price_moments_result(spark, sink)


def listing_price_moments_by_neighbourhood_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price moments of each neighbourhood, kept up to date as listings arrive."""
    sink, ckpt = _dirs(spark, "listing_price_moments_by_neighbourhood_stream")
    S.run(S.grouped_price_moments_stream(spark, table_glob(data_dir, "listings"), _schema(spark, data_dir, "listings"),
                                         ["neighbourhood"], sink, ckpt))
    return S.latest_rows(spark, sink, ["neighbourhood"])


def vector_hash_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    planes = vectors.given_planes(spark, data_dir)
    sink, ckpt = _dirs(spark, "vector_hash_stream")
    S.run(S.vector_hash_stream(spark, table_glob(data_dir, "feature_vectors"),
                               _schema(spark, data_dir, "feature_vectors"), planes, vectors.DIM, sink, ckpt))
    return S.batch_output(spark, sink, "signatures")
