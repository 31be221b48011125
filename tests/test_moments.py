import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.functions.parsing import lenient_double
from quarry.operators import moments as M
from quarry.plans import listings as L
from tests.oracle import assert_matches


def fixture_rows(spark):
    rows = [(0, "price"), (0, "1"), (0, "2"), (0, "3"), (1, "4"), (1, "6"), (1, "n/a"), (1, "8"), (1, "10")]
    return spark.createDataFrame(rows, "chunk int, price string").withColumn("value", lenient_double(F.col("price")))


def test_fixture_statistics(spark):
    df = fixture_rows(spark)
    parts = M.partials(df, "value", "chunk")
    exact = M.merged_moments(parts).first()
    assert exact["n"] == 7
    assert math.isclose(exact["mean"], 4.857142857142857, rel_tol=1e-12)
    assert math.isclose(exact["variance"], 10.80952380952381, rel_tol=1e-12)
    ref = M.split_dependent_variance(parts).first()["variance"]
    assert math.isclose(ref, 10.360544217687075, rel_tol=1e-12)
    one = M.summarize(df, "value").first()
    assert math.isclose(one["variance"], exact["variance"], rel_tol=1e-12)


def test_exact_merge_is_split_independent(spark):
    rnd = random.Random(5)
    vals = [rnd.uniform(0, 1e4) for _ in range(2000)]
    rows = [(rnd.randint(0, 30), v) for v in vals] + [(99, 5.0)]
    df = spark.createDataFrame(rows, "part int, value double")
    got = M.merged_moments(M.partials(df, "value", "part")).first()
    allv = [r[1] for r in rows]
    mean = sum(allv) / len(allv)
    var = sum((x - mean) ** 2 for x in allv) / (len(allv) - 1)
    assert math.isclose(got["mean"], mean, rel_tol=1e-12)
    assert math.isclose(got["variance"], var, rel_tol=1e-10)


def test_empty_and_single_value(spark):
    df = spark.createDataFrame([(0, None), (1, 3.0)], "part int, value double")
    got = M.merged_moments(M.partials(df, "value", "part")).first()
    assert (got["n"], got["mean"], got["variance"]) == (1, 3.0, None)
    none = spark.createDataFrame([(0, None)], "part int, value double")
    got = M.merged_moments(M.partials(none, "value", "part")).first()
    assert got["n"] == 0 and got["mean"] is None


CASES = [
    ("listing_price_summary", L.LISTING_PRICE_SUMMARY_SQL, None),
    ("listing_price_mean_job", L.LISTING_PRICE_MEAN_SQL, None),
    ("listing_price_variance_job", L.LISTING_PRICE_VARIANCE_SQL, None),
    ("listing_price_partials", L.LISTING_PRICE_PARTIALS_SQL, ["src_file"]),
    ("listing_price_reference_variance", L.LISTING_PRICE_REFERENCE_VARIANCE_SQL, None),
    ("listing_price_reconcile", L.LISTING_PRICE_RECONCILE_SQL, None),
    ("listing_price_quarantine", L.LISTING_PRICE_QUARANTINE_SQL, None),
    ("listing_price_moments_by_group", L.LISTING_PRICE_MOMENTS_BY_GROUP_SQL, ["neighbourhood_group", "room_type"]),
    ("listing_price_moments_by_host", L.LISTING_PRICE_MOMENTS_BY_HOST_SQL, ["host_id"]),
    ("listing_current_snapshot", L.LISTING_CURRENT_SNAPSHOT_SQL, ["id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_listing_queries_match_sql(spark, odd, name, sql, key):
    assert_matches(getattr(L, name)(spark, odd), odd, sql, key, rel=1e-9, abs_=1e-6)


def test_quarantine_law(spark, sf0001):
    q = L.listing_price_quarantine(spark, sf0001).count()
    n = L.listing_price_summary(spark, sf0001).first()["n"]
    total = spark.read.parquet(f"{sf0001}/listings.parquet").count()
    assert q + n == total


def test_mean_job_writes_one_line(spark, sf0001, tmp_path):
    out = str(tmp_path / "mean")
    row = L.listing_price_mean_job(spark, sf0001, out).first()
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert lines == [f"{row['n']}\t{row['mean']}"]


def test_price_changes_match_reference_sql(spark, sf001):
    assert_matches(L.listing_price_changes(spark, sf001), sf001, L.LISTING_PRICE_CHANGES_SQL, ["id", "scraped_at"])
    assert L.listing_price_changes(spark, sf001).count() > 0


def test_quarantine_replaces_earlier_output(spark, sf0001, tmp_path):
    for _ in range(2):
        found = L.listing_price_quarantine(spark, sf0001, str(tmp_path / "checked"))
        assert found.count() == spark.read.parquet(str(tmp_path / "checked/rejected=true")).count() > 0
    rows = spark.read.parquet(f"{sf0001}/listings.parquet")
    parsed = spark.read.parquet(str(tmp_path / "checked/rejected=false")).select(*rows.columns)
    assert parsed.exceptAll(rows).count() == 0 and parsed.count() + found.count() == rows.count()
