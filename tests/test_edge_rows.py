"""Small hand-made tables with the awkward rows each job must handle."""

from datetime import datetime

from pyspark.sql import functions as F

from quarry.functions.parsing import lenient_double
from quarry.operators import moments as M
from quarry.operators.rankings import explode_tags
from quarry.plans import artists as A
from quarry.plans.listings import latest_per_key
from quarry.plans.reviews import duplicate_texts

ARTIST_COLS = "mbid string, artist_lastfm string, country_lastfm string, listeners_lastfm int, scrobbles_lastfm int"


def test_top_artist_when_every_count_is_null(spark):
    df = spark.createDataFrame([("1", "b", None, 1, None), ("2", "a", None, 2, None), ("3", None, None, 3, None)],
                               ARTIST_COLS)
    assert [r[0] for r in A.top_scrobbled(df).collect()] == ["a"]


def test_top_artist_tie_puts_null_names_last(spark):
    df = spark.createDataFrame([("1", None, None, 1, 9), ("2", "z", None, 2, 9), ("3", "y", None, 3, 5)], ARTIST_COLS)
    assert [r[0] for r in A.top_scrobbled(df).collect()] == ["z"]


def test_country_mix_keeps_blanks_and_joined_countries(spark):
    rows = [("1", "a", "", 90, 1), ("2", "b", None, 80, 1), ("3", "c", " ", 70, 1),
            ("4", "d", "France; United States", 60, 1), ("5", "d", "France; United States", 60, 1), ("6", "e", "uk", None, 1)]
    df = spark.createDataFrame(rows, ARTIST_COLS)
    got = {r["country_lastfm"]: r["country_cnt"] for r in A.country_mix(df, rows=3).collect()}
    assert got == {" ": 1, "France; United States": 2}


def test_tag_pieces_keep_empties_and_tabs(spark):
    # Made-up tag strings with empty pieces, padding and a tab.
    df = spark.createDataFrame([("a;;b;",), ("",), (None,), (" x\t ;y",)], "tags string")
    got = [(r["position"], r["raw_tag"], r["tag"]) for r in explode_tags(df, "tags", []).collect()]
    assert got == [(0, "a", "a"), (1, "", ""), (2, "b", "b"), (3, "", ""), (0, "", ""), (0, " x\t ", "x\t"), (1, "y", "y")]


def test_duplicate_texts_ignore_null_and_empty(spark):
    # Made-up review texts: case differs, NULL and empty never match.
    rows = [(1, "Great"), (2, "great"), (3, "Great"), (4, None), (5, None), (6, ""), (7, ""), (8, "Great")]
    df = spark.createDataFrame(rows, "review_id long, review string")
    got = sorted(tuple(r) for r in duplicate_texts(df).collect())
    assert got == [(1, 1, 3), (3, 1, 3), (8, 1, 3)]


def test_latest_scrape_with_repeats(spark):
    t1, t2 = datetime(2020, 1, 1), datetime(2021, 1, 1)
    rows = [(1, "old", t1), (1, "new", t2), (1, "new", t2), (2, "only", t1)]
    df = spark.createDataFrame(rows, "id long, price string, scraped_at timestamp")
    got = sorted(tuple(r) for r in latest_per_key(df, "id", "scraped_at").collect())
    assert got == [(1, "new", t2, 3), (2, "only", t1, 1)]


def test_group_moments_keep_null_groups_and_case(spark):
    rows = [("Private room", "1"), ("private room", "3"), (None, "4"), (None, "6"), ("Private room", "x")]
    df = spark.createDataFrame(rows, "room_type string, price string").withColumn("value", lenient_double(F.col("price")))
    got = {r["room_type"]: (r["n"], r["mean"], r["variance"]) for r in
           M.summarize(df.where(F.col("value").isNotNull()), "value", ["room_type"]).collect()}
    assert got == {"Private room": (1, 1.0, None), "private room": (1, 3.0, None), None: (2, 5.0, 2.0)}
