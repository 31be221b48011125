import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import tfidf as T
from quarry.plans import reviews as R
from tests.oracle import assert_matches, duck_rows


def fixture(spark):
    return spark.createDataFrame([(0, "Nice hotel, nice!"), (1, "Café - hotel"), (2, None)], "doc_id long, text string")


def test_fixture_weights(spark):
    res = T.tfidf(fixture(spark), vocab_size=100)
    got = {(r["doc_id"], r["term"]): r["tf_idf"] for r in res.long.collect()}
    want = {
        (0, "nice"): 2 / 3 * math.log(3), (0, "hotel"): 1 / 3 * math.log(1.5),
        (1, "caf"): 1 / 3 * math.log(3), (1, ""): 1 / 3 * math.log(3), (1, "hotel"): 1 / 3 * math.log(1.5),
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)


def test_vocabulary_tie_break(spark):
    docs = spark.createDataFrame([(0, "b a"), (1, "a b"), (2, "c")], "doc_id long, text string")
    vocab = T.tfidf(docs, vocab_size=2).vocab.orderBy("rank").collect()
    assert [(r["rank"], r["term"]) for r in vocab] == [(1, "a"), (2, "b")]


def test_matrix_is_zero_filled_and_sorted(spark, odd):
    m = R.review_tfidf_matrix(spark, odd)
    assert m.columns[0] == "doc_id" and len(m.columns) == 101
    rows = m.collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids)
    n_docs = R.review_tfidf_long(spark, odd).select("doc_id").distinct().count()
    assert len(rows) == n_docs
    assert all(v is not None for r in rows for v in r)


def test_transposed_has_every_term(spark, odd):
    t = R.review_tfidf_transposed(spark, odd, num_docs=5)
    assert t.count() == 100 and len(t.columns) == 2 + 5


CASES = [
    ("review_tokens", R.REVIEW_TOKENS_SQL, ["doc_id", "position"]),
    ("review_term_frequency", R.REVIEW_TERM_FREQUENCY_SQL, ["doc_id", "term"]),
    ("review_document_frequency", R.REVIEW_DOCUMENT_FREQUENCY_SQL, ["term"]),
    ("review_vocabulary", R.REVIEW_VOCABULARY_SQL, ["rank"]),
    ("review_idf", R.REVIEW_IDF_SQL, ["term"]),
    ("review_tfidf_long", R.REVIEW_TFIDF_LONG_SQL, ["doc_id", "term"]),
    ("review_top_terms_by_hotel", R.REVIEW_TOP_TERMS_BY_HOTEL_SQL, ["hotel_id", "rank"]),
    ("review_duplicate_texts", R.REVIEW_DUPLICATE_TEXTS_SQL, ["review_id"]),
    ("review_tfidf_unicode", R.REVIEW_TFIDF_UNICODE_SQL, ["doc_id", "term"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_review_queries_match_sql(spark, odd, name, sql, key):
    assert_matches(getattr(R, name)(spark, odd), odd, sql, key)


def test_tfidf_job_writes_matrix(spark, odd, tmp_path):
    out = str(tmp_path / "job")
    long = R.review_tfidf_job(spark, odd, out, show=False)
    m = spark.read.parquet(f"{out}/matrix")
    assert m.count() == long.select("doc_id").distinct().count()
    assert spark.read.parquet(f"{out}/vocabulary").count() == 100


def _dense(data_dir):
    import numpy as np

    _, long = duck_rows(data_dir, R.REVIEW_TFIDF_LONG_SQL)
    _, vocab = duck_rows(data_dir, R.REVIEW_VOCABULARY_SQL)
    rank = {t: r - 1 for r, t, _ in vocab}
    docs = sorted({r[0] for r in long})
    idx = {d: i for i, d in enumerate(docs)}
    x = np.zeros((len(docs), len(vocab)))
    for d, t, w in long:
        x[idx[d], rank[t]] = w
    return docs, idx, x, {v: k for k, v in rank.items()}


def test_similar_pairs_against_brute_force(spark, sf001):
    import numpy as np

    docs, idx, x, _ = _dense(sf001)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    d = 1 - u @ u.T
    true = {(docs[i], docs[j]) for i, j in zip(*np.nonzero(d < 0.05)) if i < j}
    rows = R.review_similar_pairs(spark, sf001).collect()
    found = [(r["doc_id_a"], r["doc_id_b"]) for r in rows]
    assert len(found) == len(set(found))
    assert set(found) <= true
    assert len(set(found) & true) >= 0.9 * len(true)
    for r in rows:
        assert abs(r["distance"] - d[idx[r["doc_id_a"]], idx[r["doc_id_b"]]]) < 1e-9


def test_rating_least_squares_against_numpy(spark, sf001):
    import numpy as np

    docs, idx, x, term_of = _dense(sf001)
    _, ratings = duck_rows(sf001, "SELECT review_id, rating FROM reviews")
    rating = dict(ratings)
    y = np.array([rating[d] for d in docs], dtype=float)
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r["term"]: r["weight"] for r in R.review_rating_least_squares(spark, sf001).collect()}
    for i, v in enumerate(w):
        assert abs(got[term_of[i]] - v) < 1e-8 * max(1.0, abs(v))


def test_terms_are_counted_without_a_shuffle(spark):
    docs = spark.createDataFrame([(1, "b a  b B!"), (2, ""), (3, None), (4, "a")], "doc_id long, text string")
    tf = T.term_frequency(docs)
    assert "Exchange" not in tf._jdf.queryExecution().executedPlan().toString()
    got = {(r.doc_id, r.term): (r["count"], r.num_terms_in_doc, r.tf) for r in tf.collect()}
    assert got == {(1, "a"): (1, 5, 0.2), (1, "b"): (3, 5, 0.6), (1, ""): (1, 5, 0.2), (2, ""): (1, 1, 1.0), (4, "a"): (1, 1, 1.0)}


def test_matrix_of_more_weights_has_more_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "a b" if i % 2 else "b c") for i in range(40)], "doc_id long, text string")
    result = T.tfidf(docs, vocab_size=3)
    monkeypatch.setattr(T, "TASK_WEIGHTS", 4)
    matrix = T.document_term_matrix(result.long, result.vocab)
    assert "hashpartitioning(doc_id#" in (plan := matrix._jdf.queryExecution().executedPlan().toString()) and ", 28), REPARTITION_BY_NUM" in plan
    assert [r.doc_id for r in matrix.collect()] == [*range(40)]
