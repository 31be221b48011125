"""Gradient descent behind standard feature stages, and price estimates against plain NumPy."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector, Vectors, VectorUDT
from quarry.models.linear_gd import GradientDescentRegression
from quarry.operators.dense import class_sums, gram
from quarry.plans import listings


def test_runs_in_a_pipeline_and_survives_saving(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.random((3000, 3)) * [1, 10, 100] + [0, 5000, -70]
    y = x @ [1.5, 0.3, -0.07] + 1
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(len(x))] + [(-1, 1.0, None, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, label double")
    stages = [VectorAssembler(inputCols=["a", "b", "c"], outputCol="features", handleInvalid="keep"),
              GradientDescentRegression(maxIter=300, stepSize=0.9, standardization=True, predictionAsVector=True)]
    Pipeline(stages=stages).fit(df).write().save(str(tmp_path / "model"))
    scored = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert isinstance(scored.schema["prediction"].dataType, VectorUDT)
    got = {r.id: r.prediction for r in scored.select("id", "prediction").collect()}
    assert got.pop(-1) is None
    assert isinstance(got[0], DenseVector) and np.allclose([got[i][0] for i in range(len(x))], y, atol=1e-6)


def test_wide_vectors_need_no_width(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((500, 90))
    w = rng.standard_normal(90)
    rows = [(Vectors.dense(v), float(v @ w + 2)) for v in x] + [(None, 1.0), (Vectors.dense([1.0]), 1.0)]
    df = spark.createDataFrame(rows, ["features", "label"]).repartition(3)
    model = GradientDescentRegression(maxIter=2000, stepSize=0.4).fit(df)
    assert np.allclose(model.weights, w, atol=1e-6) and abs(model.bias - 2) < 1e-6
    assert sum(r.prediction is None for r in model.transform(df).collect()) == 2


def test_partial_products_equal_those_of_all_rows(spark):
    rng = np.random.default_rng(7)
    x, group, label = rng.random((400, 70)), rng.integers(0, 3, 400), rng.integers(-2, 3, 400)
    rows = [(v.tolist(), int(g), int(k)) for v, g, k in zip(x, group, label, strict=True)]
    df = spark.createDataFrame(rows, "v array<double>, g int, k int").repartition(5)
    for g, found in gram(df, "v", "g", shift=[0.5] * 70).items():
        own = x[group == g] - 0.5
        assert np.allclose(found, own.T @ own)
    for g, found in class_sums(df, "v", "k", "g").items():
        assert {*found} == {*label[group == g].tolist()}
        assert all(np.allclose(total, x[(group == g) & (label == k)].sum(0)) for k, total in found.items())


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_price_estimates_equal_plain_steps(spark, folder, request, tmp_path):
    folder = request.getfixturevalue(folder)
    got = {r.id: r for r in listings.listing_price_model_job(spark, folder, str(tmp_path)).collect()}
    rows = spark.read.parquet(f"{tmp_path}/snapshot").selectExpr("*", "try_cast(trim(price) as double) as value").toPandas().set_index("id")
    rooms = rows.room_type.str.lower()
    x = rows[listings.PRICE_FEATURES].astype(float).fillna({"reviews_per_month": 0}).to_numpy()
    x = np.column_stack([x, *[(rooms == r).astype(float) for r in sorted(set(rooms))]])
    y = np.array([np.nan if got[i].price is None else got[i].price for i in rows.index])
    assert (np.isfinite(rows.value) <= np.isfinite(y)).all()
    fit = np.isfinite(y) & np.isfinite(x).all(1)
    mean, sd = x[fit].mean(0), x[fit].std(0)
    z = np.column_stack([np.divide(x - mean, sd, out=np.zeros_like(x), where=sd > 1e-12), np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(100):
        w = w - 0.5 * z[fit].T @ (z[fit] @ w - y[fit]) / fit.sum()
    want = z @ w
    assert len(got) == len(rows)
    assert np.allclose([got[i].prediction for i in rows.index], want, rtol=1e-9, atol=1e-6)
