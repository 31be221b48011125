"""Least-squares labels of embeddings against NumPy over all rows at once."""

import numpy as np
import pytest

from quarry.operators.class_targets import classify, fit_and_validate
from quarry.operators.least_squares import SingularSystemError
from quarry.plans.embeddings import embedding_classifier_job


def by_hand(x, y):
    labels = np.unique(y)
    return labels, np.linalg.lstsq(x, (y[:, None] == labels).astype(float), rcond=None)[0]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_labels_and_folds_equal_numpy(spark, folder, request, tmp_path):
    folder = request.getfixturevalue(folder)
    got = {r.vec_id: r for r in embedding_classifier_job(spark, folder, str(tmp_path)).collect()}
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas().sort_values("vec_id")
    rows = rows[[e is not None and len(e) == 64 and np.isfinite(np.array(e, float)).all() for e in rows.embedding]]
    x, known = np.stack(rows.embedding).astype(float), rows.label.notna().to_numpy()
    labels, w = by_hand(x[known], rows.label[known].to_numpy(float))
    scores = x @ w
    assert len(got) == len(rows)
    for i, s in zip(rows.vec_id, scores, strict=True):
        assert abs(got[i].score - s.max()) < 1e-9 and s[labels == got[i].predicted_label][0] > s.max() - 1e-9
    xt, yt = x[known], rows.label[known].to_numpy(float)
    step = len(xt) // 5
    for r in spark.read.parquet(f"{tmp_path}/cv").collect():
        held = np.arange(len(xt)) // step == r.fold
        labels, w = by_hand(xt[~held], yt[~held])
        assert (r.n_train, r.n_valid) == ((~held).sum(), held.sum())
        assert abs(r.accuracy - (labels[(xt[held] @ w).argmax(1)] == yt[held]).mean()) < 1e-12


def test_equal_scores_give_the_smallest_label(spark):
    df = spark.createDataFrame([(i, [float(i % 2), float((i + 1) % 2)], [7, -3][i % 2]) for i in range(20)], "id long, v array<double>, label int")
    weights, report = fit_and_validate(df, "v", "label", "id")
    assert all(r.accuracy == 1 for r in report.collect())
    both = spark.createDataFrame([(0, [1.0, 1.0])], "id long, v array<double>")
    assert classify(both, {0: weights}, "v", ["id"]).first().predicted_label == -3


def test_dependent_features_stop_the_job(spark):
    df = spark.createDataFrame([(i, [float(i), 2.0 * i], i % 2) for i in range(1, 40)], "id long, v array<double>, label int")
    with pytest.raises(SingularSystemError):
        fit_and_validate(df, "v", "label", "id")
