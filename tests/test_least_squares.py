import numpy as np
import pytest

from quarry.operators import least_squares as LS
from quarry.plans import admissions as A
from tests.oracle import assert_matches, duck_rows


def _arrays(data_dir):
    _, rows = duck_rows(data_dir, "SELECT " + ", ".join(A.FEATURES + [A.LABEL]) + " FROM admissions ORDER BY applicant_id")
    m = np.array(rows, dtype=float)
    return m[:, :-1], m[:, -1]


def test_cross_products_match_sql(spark, sf001):
    assert_matches(A.admission_cross_products(spark, sf001), sf001, A.ADMISSION_CROSS_PRODUCTS_SQL, ["left", "right"])


def test_fit_predict_and_mae_against_numpy(spark, sf001):
    x, y = _arrays(sf001)
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = [r["weight"] for r in A.admission_ols_fit(spark, sf001).orderBy("position").collect()]
    assert np.allclose(got, w, rtol=1e-8, atol=1e-12)
    mae = A.admission_training_mae(spark, sf001).first()
    assert mae["n"] == len(y) and abs(mae["mae"] - np.mean(np.abs(y - x @ w))) < 1e-10
    _, app = duck_rows(sf001, "SELECT applicant_id, " + ", ".join(A.FEATURES) + " FROM applicants")
    want = {r[0]: float(np.array(r[1:]) @ w) for r in app}
    got = {r["applicant_id"]: r["prediction"] for r in A.admission_ols_predict(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


@pytest.mark.parametrize("k", [5, 7])
def test_contiguous_folds_against_numpy(spark, sf001, k):
    x, y = _arrays(sf001)
    n = len(y)
    step = n // k
    got = {r["fold"]: r for r in A.admission_cross_validate(spark, sf001, k).collect()}
    assert sorted(got) == list(range(k))
    for i in range(k):
        v = np.zeros(n, dtype=bool)
        v[i * step:(i + 1) * step] = True
        w, *_ = np.linalg.lstsq(x[~v], y[~v], rcond=None)
        assert got[i]["n_train"] == n - step and got[i]["n_valid"] == step
        assert abs(got[i]["mae"] - np.mean(np.abs(y[v] - x[v] @ w))) < 1e-10


def test_folds_reject_too_few_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 4.0)], "id long, a double, y double")
    with pytest.raises(ValueError):
        LS.cross_validate(df, ["a"], "y", "id", 3)


def test_singular_system_fails(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 2.0), (3.0, 6.0, 3.0)], "a double, b double, y double")
    with pytest.raises(LS.SingularSystemError):
        LS.fit(df, ["a", "b"], "y")


def test_input_validation(spark, sf001):
    got = {r["table_name"]: (r["rows"], r["columns"]) for r in A.admission_input_validation(spark, sf001).collect()}
    assert got["admissions"][1] == 8 and got["applicants"][1] == 7
    bad = spark.createDataFrame([(1.0, float("nan")), (2.0, 1.0)], "a double, b double")
    with pytest.raises(Exception, match="non-finite"):
        A.checked_numeric(bad, "admissions", ["a", "b"]).collect()


def test_train_predict_job_writes_ordered_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "job")
    scored = A.admission_train_predict_job(spark, sf001, out)
    want = [r["prediction"] for r in scored.orderBy("applicant_id").collect()]
    files = sorted(p for p in (tmp_path / "job" / "predictions").iterdir() if p.name.startswith("part-"))
    lines = [float(line) for p in files for line in p.read_text().splitlines()]
    assert len(lines) == len(want)
    assert max(abs(a - b) for a, b in zip(lines, want)) < 1e-12
    assert spark.read.parquet(f"{out}/cv").count() == 5
