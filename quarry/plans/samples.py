"""Gradient-descent linear models over ``samples`` (sample_id, features array<double>(3), label)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import element
from quarry.models.linear_gd import GradientDescentRegression, GradientDescentRegressionModel
from quarry.operators import gradient as G
from quarry.operators.least_squares import solve_normal_equations
from quarry.session import work_dir
from quarry.sources.tables import read_table

DIM = 3
STEPS = 100
STEP_SIZE = 1.0


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "samples")


def estimator() -> GradientDescentRegression:
    return GradientDescentRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                                     maxIter=STEPS, stepSize=STEP_SIZE, numFeatures=DIM)


def fitted_model(spark: SparkSession, data_dir: str) -> GradientDescentRegressionModel:
    return estimator().fit(samples(spark, data_dir))


def _weights_frame(spark: SparkSession, w, bias, extra=()) -> DataFrame:
    cols = "w1 double, w2 double, w3 double, bias double" + "".join(f", {n} {t}" for n, t, _ in extra)
    return spark.createDataFrame([tuple(float(x) for x in w) + (float(bias),) + tuple(v for _, _, v in extra)], cols)


def samples_gd_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gradient of squared error at zero weights over usable rows."""
    xtx, xty, m = G.statistics(samples(spark, data_dir), "features", "label", DIM)
    g = G.mean_gradient(xtx, xty, m, np.zeros(DIM + 1))
    return spark.createDataFrame([tuple(float(x) for x in g) + (m,)],
                                 "g1 double, g2 double, g3 double, g_bias double, m long")


def samples_gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fitted_model(spark, data_dir)
    return _weights_frame(spark, model.weights, model.bias, [("steps", "int", STEPS)])


def samples_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-squares optimum with intercept, solved from the same sufficient statistics."""
    xtx, xty, _ = G.statistics(samples(spark, data_dir), "features", "label", DIM)
    w = solve_normal_equations(xtx, xty)
    return _weights_frame(spark, w[:DIM], w[DIM])


def samples_gd_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fitted_model(spark, data_dir)
    return model.transform(samples(spark, data_dir)).select("sample_id", "prediction")


def samples_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise mean of valid three-value feature vectors; Spark merges the per-task partial means."""
    f = F.col("features")
    rows = samples(spark, data_dir).where(G.valid_features(f, DIM))
    return rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(element(f, i)).alias(f"mean_{i + 1}") for i in range(DIM)])


def samples_gd_model_reload(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save estimator and model, load both, refit with the loaded estimator and compare predictions."""
    out = model_dir or work_dir(spark, "samples_gd_model_reload")
    df = samples(spark, data_dir)
    est = estimator()
    model = est.fit(df)
    est.write().overwrite().save(f"{out}/estimator")
    model.write().overwrite().save(f"{out}/model")
    est2 = GradientDescentRegression.load(f"{out}/estimator")
    model2 = GradientDescentRegressionModel.load(f"{out}/model")
    refit = est2.fit(df)
    if refit.weights != model.weights or refit.bias != model.bias:
        raise AssertionError("refitting the reloaded estimator changed the weights")
    f = F.col("features")
    return df.select("sample_id", model.prediction(f).alias("prediction_before"), model2.prediction(f).alias("prediction_after"))


def samples_sql_scoring(spark: SparkSession, data_dir: str, function_name: str = "gd_score") -> DataFrame:
    """Register the fitted model as a session SQL function and score every sample through SQL."""
    model = fitted_model(spark, data_dir)
    model.register_sql_function(spark, function_name)
    samples(spark, data_dir).createOrReplaceTempView("samples_for_scoring")
    return spark.sql(f"SELECT sample_id, {function_name}(features) AS prediction FROM samples_for_scoring")


def samples_gd_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit by 100 gradient steps, save the model, score every sample from the saved model."""
    out = output_dir or work_dir(spark, "samples_gd_job")
    model = fitted_model(spark, data_dir)
    model.write().overwrite().save(f"{out}/model")
    saved = GradientDescentRegressionModel.load(f"{out}/model")
    return saved.transform(samples(spark, data_dir)).select("sample_id", "prediction")


# Reference SQL (DuckDB).
_USABLE = """
ok AS (SELECT * FROM samples WHERE features IS NOT NULL AND len(features) = 3
       AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))),
u AS (SELECT * FROM ok WHERE label IS NOT NULL AND isfinite(label))
"""
SAMPLES_FEATURE_MEANS_SQL = "WITH" + _USABLE + """
SELECT count(*) AS n, avg(features[1]) AS mean_1, avg(features[2]) AS mean_2, avg(features[3]) AS mean_3 FROM ok"""
SAMPLES_GD_GRADIENT_SQL = "WITH" + _USABLE + """
SELECT -avg(features[1] * label) AS g1, -avg(features[2] * label) AS g2, -avg(features[3] * label) AS g3,
       -avg(label) AS g_bias, count(*) AS m FROM u"""
# The 100 steps as a recursive CTE over the 4 x 4 cross products, from zero.
SAMPLES_GD_FIT_SQL = "WITH RECURSIVE" + _USABLE + """,
s AS (SELECT count(*) AS m,
        sum(features[1]*features[1]) a11, sum(features[1]*features[2]) a12, sum(features[1]*features[3]) a13, sum(features[1]) a14,
        sum(features[2]*features[2]) a22, sum(features[2]*features[3]) a23, sum(features[2]) a24,
        sum(features[3]*features[3]) a33, sum(features[3]) a34, count(*) * 1.0 a44,
        sum(features[1]*label) b1, sum(features[2]*label) b2, sum(features[3]*label) b3, sum(label) b4 FROM u),
it(k, w1, w2, w3, w4) AS (
    SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
    UNION ALL
    SELECT k + 1,
        w1 - (a11*w1 + a12*w2 + a13*w3 + a14*w4 - b1) / m,
        w2 - (a12*w1 + a22*w2 + a23*w3 + a24*w4 - b2) / m,
        w3 - (a13*w1 + a23*w2 + a33*w3 + a34*w4 - b3) / m,
        w4 - (a14*w1 + a24*w2 + a34*w3 + a44*w4 - b4) / m
    FROM it, s WHERE k < 100)
SELECT w1, w2, w3, w4 AS bias, CAST(k AS INTEGER) AS steps FROM it WHERE k = 100"""
SAMPLES_GD_PREDICT_SQL = SAMPLES_GD_FIT_SQL.replace(
    "SELECT w1, w2, w3, w4 AS bias, CAST(k AS INTEGER) AS steps FROM it WHERE k = 100",
    """, wf AS (SELECT * FROM it WHERE k = 100)
SELECT sample_id, CASE WHEN features IS NOT NULL AND len(features) = 3
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
    THEN features[1] * w1 + features[2] * w2 + features[3] * w3 + w4 END AS prediction FROM samples, wf""")
