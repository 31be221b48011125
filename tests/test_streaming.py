import os
import shutil

from pyspark.sql import functions as F

from quarry.plans import listings as L
from quarry.plans import reviews as R
from quarry.sources.tables import read_table
from quarry.streaming import jobs as S
from tests.oracle import assert_matches


def split_files(spark, data_dir, name, tmp_path, parts=4):
    """The table written as ``parts`` Parquet files, returned in a stable order."""
    out = str(tmp_path / f"{name}_parts")
    read_table(spark, data_dir, name).repartition(parts).write.mode("overwrite").parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))


def arrive(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def test_token_stream_restarts_without_loss_or_repeats(spark, odd, tmp_path):
    files = split_files(spark, odd, "reviews", tmp_path)
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    schema = read_table(spark, odd, "reviews").schema
    arrive(files[:2], landing)
    S.run(S.token_stream(spark, landing, schema, sink, ckpt, max_files_per_trigger=1))
    arrive(files[2:], landing)
    S.run(S.token_stream(spark, landing, schema, sink, ckpt, max_files_per_trigger=1))
    S.run(S.token_stream(spark, landing, schema, sink, ckpt, max_files_per_trigger=1))
    got = spark.read.parquet(sink)
    want = R.review_tokens(spark, odd)
    assert got.count() == want.count()
    assert got.select("doc_id", "position").distinct().count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_document_frequency_stream_keeps_state_across_restarts(spark, odd, tmp_path):
    files = split_files(spark, odd, "reviews", tmp_path)
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    schema = read_table(spark, odd, "reviews").schema
    for chunk in (files[:1], files[1:3], files[3:]):
        arrive(chunk, landing)
        S.run(S.document_frequency_stream(spark, landing, schema, sink, ckpt, max_files_per_trigger=1))
    got = S.document_frequency_result(spark, sink)
    want = R.review_document_frequency(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_price_moments_stream_equals_batch(spark, odd, tmp_path):
    files = split_files(spark, odd, "listings", tmp_path, parts=3)
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    schema = read_table(spark, odd, "listings").schema
    arrive(files[:1], landing)
    S.run(S.price_moments_stream(spark, landing, schema, sink, ckpt, max_files_per_trigger=1))
    arrive(files[1:], landing)
    S.run(S.price_moments_stream(spark, landing, schema, sink, ckpt, max_files_per_trigger=1))
    got = S.price_moments_result(spark, sink).first()
    want = L.listing_price_variance_job(spark, odd, str(tmp_path / "batch")).first()
    assert got["n"] == want["n"]
    assert abs(got["mean"] - want["mean"]) < 1e-9 * abs(want["mean"])
    assert abs(got["variance"] - want["variance"]) < 1e-9 * abs(want["variance"])


def test_grouped_price_moments_survive_a_restart(spark, odd, tmp_path):
    files = split_files(spark, odd, "listings", tmp_path, parts=3)
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    schema = read_table(spark, odd, "listings").schema
    for some in (files[:1], files[1:]):
        arrive(some, landing)
        S.run(S.grouped_price_moments_stream(spark, landing, schema, ["neighbourhood"], sink, ckpt, max_files_per_trigger=1))
    assert_matches(S.latest_rows(spark, sink, ["neighbourhood"]), odd, L.LISTING_PRICE_MOMENTS_BY_NEIGHBOURHOOD_SQL, ["neighbourhood"], rel=1e-9, abs_=1e-6)


def test_score_stream(spark, odd, tmp_path):
    from quarry.plans import admissions as A

    files = split_files(spark, odd, "applicants", tmp_path, parts=2)
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    schema = read_table(spark, odd, "applicants").schema
    w = A.fitted_weights(spark, odd)
    from quarry.operators.least_squares import score

    for f in files:
        arrive([f], landing)
        S.run(S.score_stream(spark, landing, schema, "applicant_id", score(A.FEATURES, w), sink, ckpt))
    got = spark.read.parquet(sink)
    want = A.admission_ols_predict(spark, odd)
    assert got.count() == want.count()
    joined = got.alias("g").join(want.alias("w"), "applicant_id")
    assert joined.where(F.abs(F.col("g.prediction") - F.col("w.prediction")) > 1e-12).count() == 0
