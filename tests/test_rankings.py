import pytest

from quarry.plans import artists as A
from tests.oracle import assert_matches

# Made-up artist rows: padded and empty tags, a blank country, NULL counts.
ROWS = [
    ("m1", "a", "UK", "rock; pop", 40, 100),
    ("m2", "b", "", "rock;;jazz", 30, 900),
    ("m3", "c", "US", "pop; rock", 20, None),
    ("m4", "d", "UK", None, 10, 5),
]


def fixture(spark):
    df = spark.createDataFrame(ROWS, "mbid string, artist_lastfm string, country_lastfm string, tags_lastfm string, "
                                     "listeners_lastfm int, scrobbles_lastfm int")
    return df


def test_fixture_answers(spark):
    df = fixture(spark)
    assert [r[0] for r in A.top_scrobbled(df).collect()] == ["b"]
    assert [r[0] for r in A.top_tag(df).collect()] == ["rock"]
    assert sorted(r[0] for r in A.top_rows_in_top_tags(df, tags=2, rows=2).collect()) == ["a"]
    mix = {r[0]: r[1] for r in A.country_mix(df, rows=2).collect()}
    assert mix == {"UK": 1, "US": 1}


def test_tag_counts_count_repeats(spark):
    df = spark.createDataFrame([("x;x; x ;y",), ("x",), (None,), ("",), (";;",)], "tags_lastfm string")
    got = {r["tag"]: (r["tag_cnt"], r["artist_rows"]) for r in A.counts(df).collect()}
    assert got == {"x": (4, 2), "y": (1, 1)}


CASES = [
    ("top_scrobbled_artist", A.TOP_SCROBBLED_ARTIST_SQL, None),
    ("top_lastfm_tag", A.TOP_LASTFM_TAG_SQL, None),
    ("artist_tag_counts", A.ARTIST_TAG_COUNTS_SQL, ["tag"]),
    ("artist_tags_exploded", A.ARTIST_TAGS_EXPLODED_SQL, None),
    ("top_artists_in_top_tags", A.TOP_ARTISTS_IN_TOP_TAGS_SQL, None),
    ("top_artists_in_top_tags_distinct_first", A.TOP_ARTISTS_IN_TOP_TAGS_DISTINCT_FIRST_SQL, ["rank"]),
    ("top_artists_per_top_tag", A.TOP_ARTISTS_PER_TOP_TAG_SQL, ["tag", "rank"]),
    ("top_artist_country_mix", A.TOP_ARTIST_COUNTRY_MIX_SQL, ["country_lastfm"]),
    ("artists_ranking_job", A.ARTISTS_RANKING_JOB_SQL, ["question", "position"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_artist_queries_match_sql(spark, odd, name, sql, key):
    assert_matches(getattr(A, name)(spark, odd), odd, sql, key)
