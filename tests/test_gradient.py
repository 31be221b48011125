import numpy as np
import pytest

from quarry.models.linear_gd import GradientDescentRegression, GradientDescentRegressionModel
from quarry.operators.gradient import DivergenceError
from quarry.plans import samples as S
from tests.oracle import assert_matches


def planted(spark, n=20000, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 3))
    y = x @ np.array([1.5, 0.3, -0.7]) + 1.0 + 0.0001 * rng.random(n)
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    # Made-up malformed rows: NULL, short, non-finite features and a NULL label.
    rows += [(n, None, 1.0), (n + 1, [0.1, 0.2], 1.0), (n + 2, [0.1, float("nan"), 0.3], 1.0), (n + 3, [0.1, 0.2, 0.3], None)]
    return spark.createDataFrame(rows, "sample_id long, features array<double>, label double")


def test_planted_model_is_recovered(spark):
    model = GradientDescentRegression(maxIter=100, stepSize=1.0).fit(planted(spark))
    assert np.allclose(model.weights, [1.5, 0.3, -0.7], atol=0.01)
    assert abs(model.bias - 1.0) < 0.01


def test_malformed_rows_score_null(spark):
    df = planted(spark, n=100)
    model = GradientDescentRegression(maxIter=10, stepSize=1.0).fit(df)
    preds = {r["sample_id"]: r["prediction"] for r in model.transform(df).collect()}
    assert preds[100] is None and preds[101] is None and preds[102] is None and preds[103] is not None


def test_divergence_fails(spark):
    with pytest.raises(DivergenceError):
        GradientDescentRegression(maxIter=1000, stepSize=50.0).fit(planted(spark, n=200))


def test_save_and_load_round_trip(spark, tmp_path):
    df = planted(spark, n=500)
    est = GradientDescentRegression(maxIter=30, stepSize=1.0)
    model = est.fit(df)
    est.write().overwrite().save(str(tmp_path / "est"))
    model.write().overwrite().save(str(tmp_path / "model"))
    est2 = GradientDescentRegression.load(str(tmp_path / "est"))
    model2 = GradientDescentRegressionModel.load(str(tmp_path / "model"))
    assert est2.getMaxIter() == 30 and est2.getStepSize() == 1.0
    assert model2.weights == model.weights and model2.bias == model.bias
    assert est2.fit(df).weights == model.weights


def test_fit_does_not_depend_on_the_order_of_partial_sums(spark):
    parts = [planted(spark, n=300, seed=seed) for seed in range(6)]
    fits = []
    for order in (parts, parts[::-1], parts[3:] + parts[:3]):
        rows = order[0]
        for part in order[1:]:
            rows = rows.union(part)
        fitted = GradientDescentRegression(maxIter=100, stepSize=1.0, numFeatures=3).fit(rows)
        fits.append((fitted.weights, fitted.bias))
    assert fits[0] == fits[1] == fits[2]


def test_rejects_non_array_features(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "features double, label double")
    with pytest.raises(TypeError):
        GradientDescentRegression().fit(df)


CASES = [
    ("samples_feature_means", S.SAMPLES_FEATURE_MEANS_SQL, None),
    ("samples_gd_gradient", S.SAMPLES_GD_GRADIENT_SQL, None),
    ("samples_gd_fit", S.SAMPLES_GD_FIT_SQL, None),
    ("samples_gd_predict", S.SAMPLES_GD_PREDICT_SQL, ["sample_id"]),
    ("samples_sql_scoring", S.SAMPLES_GD_PREDICT_SQL, ["sample_id"]),
    ("samples_gd_job", S.SAMPLES_GD_PREDICT_SQL, ["sample_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_sample_queries_match_sql(spark, odd, name, sql, key):
    assert_matches(getattr(S, name)(spark, odd), odd, sql, key, rel=1e-9, abs_=1e-9)


def test_linear_fit_matches_least_squares(spark, odd):
    row = S.samples_linear_fit(spark, odd).first()
    df = spark.read.parquet(f"{odd}/samples.parquet").toPandas()
    ok = df[df.features.notna() & df.label.notna()]
    ok = ok[ok.features.map(lambda f: len(f) == 3 and np.all(np.isfinite(f)))]
    ok = ok[np.isfinite(ok.label)]
    x = np.column_stack([np.stack(ok.features.to_numpy()), np.ones(len(ok))])
    w, *_ = np.linalg.lstsq(x, ok.label.to_numpy(), rcond=None)
    assert np.allclose([row["w1"], row["w2"], row["w3"], row["bias"]], w, rtol=1e-8, atol=1e-10)


def test_model_reload_query(spark, odd):
    rows = S.samples_gd_model_reload(spark, odd).collect()
    assert all(r["prediction_before"] == r["prediction_after"] for r in rows)


def test_prediction_as_vector_option(spark):
    df = planted(spark, n=50)
    model = GradientDescentRegression(maxIter=5, stepSize=1.0).fit(df).setPredictionAsVector(True)
    rows = {r["sample_id"]: r["prediction"] for r in model.transform(df).collect()}
    assert len(rows[0]) == 1 and rows[50] is None
