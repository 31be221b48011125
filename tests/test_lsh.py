import numpy as np
import pytest

PLANES = [[1, -1, 1, 1], [-1, 1, -1, 1], [1, 1, -1, -1]]


def abc(spark):
    return spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0]), (2, [5.0, 4.0, 9.0, 7.0]), (3, [9.0, 6.0, 4.0, 5.0])],
                                 "vec_id long, features array<double>")


def random_vectors(spark, n=1500, dim=8, seed=1):
    rng = np.random.default_rng(seed)
    centers = rng.standard_normal((5, dim))
    x = centers[rng.integers(0, 5, n)] + 0.15 * rng.standard_normal((n, dim))
    rows = [(i, [float(v) for v in x[i]]) for i in range(n)]
    # Made-up odd rows: an exact copy, a rescaled copy and a zero vector.
    rows += [(n, rows[0][1]), (n + 1, [3.0 * v for v in rows[1][1]]), (n + 2, [0.0] * dim)]
    return rows, spark.createDataFrame(rows, "vec_id long, features array<double>")


def brute_pairs(rows, threshold):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    nrm = np.linalg.norm(x, axis=1)
    safe = np.where(nrm == 0, 1.0, nrm)
    d = 1 - (x / safe[:, None]) @ (x / safe[:, None]).T
    d[nrm == 0, :] = 1.0
    d[:, nrm == 0] = 1.0
    return {(ids[i], ids[j]): d[i, j] for i, j in zip(*np.nonzero(d < threshold)) if ids[i] < ids[j]}


def test_banded_join_recall_and_precision(spark):
    from quarry.operators.banded import banded_self_join

    rows, df = random_vectors(spark)
    want = brute_pairs(rows, 0.02)
    got = [(r["vec_id_a"], r["vec_id_b"]) for r in banded_self_join(df, "vec_id", "features", 0.02).collect()]
    assert len(got) == len(set(got)) and set(got) <= set(want)
    assert len(set(got)) >= 0.95 * len(want)
