"""Ranking questions over music artists (``artists`` table) with a ``;``-separated tag column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from quarry.operators import rankings as R
from quarry.operators.ordering import top_k
from quarry.operators.related import related_values
from quarry.session import work_dir
from quarry.sources.tables import read_table
from quarry.sources.text import read_delimited_table

# The declared ten-column schema of the artists table.
ARTISTS_SCHEMA = StructType(
    [
        StructField("mbid", StringType()),
        StructField("artist_mb", StringType()),
        StructField("artist_lastfm", StringType()),
        StructField("country_mb", StringType()),
        StructField("country_lastfm", StringType()),
        StructField("tags_mb", StringType()),
        StructField("tags_lastfm", StringType()),
        StructField("listeners_lastfm", IntegerType()),
        StructField("scrobbles_lastfm", IntegerType()),
        StructField("ambiguous_artist", BooleanType()),
    ]
)

TOP_TAGS = 10
TOP_ROWS = 10
COUNTRY_ROWS = 100


def artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artists")


def top_scrobbled(df: DataFrame) -> DataFrame:
    """The name on the row with the most plays; NULL counts never win, ties to the smallest name."""
    order = [F.col("scrobbles_lastfm").desc_nulls_last(), F.col("artist_lastfm").asc_nulls_last()]
    return df.orderBy(*order).limit(1).select("artist_lastfm")


def counts(df: DataFrame) -> DataFrame:
    return R.tag_counts(df, "tags_lastfm")


def top_tag(df: DataFrame) -> DataFrame:
    return R.top_tags(counts(df), 1).select("tag")


def tag_rows(df: DataFrame) -> DataFrame:
    return R.tag_rows(df, "tags_lastfm", ["mbid", "artist_lastfm", "listeners_lastfm"])


def top_rows_in_top_tags(df: DataFrame, tags: int = TOP_TAGS, rows: int = TOP_ROWS) -> DataFrame:
    """Distinct names among the ``rows`` most-listened tag rows within the ``tags`` most frequent tags.

    The limit comes before the de-duplication, so fewer names than ``rows``
    appear when a name fills several of the top rows.
    """
    kept = R.rows_in_tags(tag_rows(df), R.top_tags(counts(df), tags))
    order = [
        F.col("listeners_lastfm").desc_nulls_last(),
        F.col("artist_lastfm").asc_nulls_last(),
        F.col("tag").asc(),
    ]
    return kept.orderBy(*order).limit(rows).select("artist_lastfm").distinct()


def country_mix(df: DataFrame, rows: int = COUNTRY_ROWS) -> DataFrame:
    """Countries of the ``rows`` most-listened rows that have a country (not NULL, not ''), with counts."""
    kept = df.where(F.col("country_lastfm").isNotNull() & (F.col("country_lastfm") != ""))
    order = [
        F.col("listeners_lastfm").desc_nulls_last(),
        F.col("artist_lastfm").asc_nulls_last(),
        F.col("mbid").asc_nulls_last(),
        F.col("country_lastfm").asc_nulls_last(),
    ]
    head = kept.orderBy(*order).limit(rows)
    return head.groupBy("country_lastfm").agg(F.count(F.lit(1)).alias("country_cnt"))


def top_scrobbled_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_scrobbled(artists(spark, data_dir))


def top_lastfm_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tag(artists(spark, data_dir))


def artist_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ranked_tag_counts(counts(artists(spark, data_dir)))


def artist_related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag, the ten tags most often found on the same artists, relative to how common both are."""
    tags = F.transform(F.split("tags_lastfm", ";", -1), lambda t: F.trim(t))
    rows = artists(spark, data_dir).select(F.filter(tags, lambda t: t != "").alias("tags"))
    return related_values(rows, "tags").select(
        F.col("value").alias("tag"), "rank", F.col("related").alias("related_tag"), "both_rows", "similarity"
    )


def artist_tags_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.explode_tags(artists(spark, data_dir), "tags_lastfm", ["mbid", "artist_lastfm", "listeners_lastfm"]).select(
        "mbid", "artist_lastfm", "listeners_lastfm", F.col("position").cast("int"), "raw_tag", "tag"
    )


def top_artists_in_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rows_in_top_tags(artists(spark, data_dir))


def top_artists_in_top_tags_distinct_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-listened distinct names carrying a top tag, de-duplicated before the limit."""
    df = artists(spark, data_dir)
    kept = R.rows_in_tags(tag_rows(df), R.top_tags(counts(df), TOP_TAGS))
    best = R.best_per_name(kept, "artist_lastfm", "listeners_lastfm")
    order = [F.col("listeners_lastfm").desc_nulls_last(), F.col("artist_lastfm").asc()]
    return top_k(best, order, TOP_ROWS).select(
        F.col("rank").cast("int"), "artist_lastfm", F.col("listeners_lastfm").alias("listeners")
    )


def top_artists_per_top_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the ten most frequent tags, its ten most-listened distinct names.

    The per-tag top ten runs as a group limit before and after the shuffle,
    so the most frequent tag, however many names carry it, never lands whole
    in one task.
    """
    df = artists(spark, data_dir)
    tags = R.top_tags(counts(df), TOP_TAGS)
    kept = R.rows_in_tags(tag_rows(df), tags)
    best = R.best_per_name(kept, "artist_lastfm", "listeners_lastfm", ["tag"])
    ranked = R.top_names_per_key(best, "tag", "artist_lastfm", "listeners_lastfm", TOP_ROWS)
    return ranked.join(F.broadcast(tags.select("tag", "tag_rank")), "tag").select(
        "tag_rank", "tag", F.col("rank").cast("int"), "artist_lastfm", F.col("listeners_lastfm").alias("listeners")
    )


def top_artist_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_mix(artists(spark, data_dir))


def load_artists_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Apply the declared schema and replace the table at ``table_dir`` with the rows."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARTISTS_SCHEMA.fields])
    typed.write.mode("overwrite").parquet(table_dir)
    return df.sparkSession.read.schema(ARTISTS_SCHEMA).parquet(table_dir)


def ranking_answers(df: DataFrame) -> DataFrame:
    """The four answers as ``(question, position, value, cnt)``; every part is bounded by its limit."""
    top_artist = top_scrobbled(df).select(
        F.lit("top_artist").alias("question"), F.lit(1).alias("position"),
        F.col("artist_lastfm").alias("value"), F.lit(None).cast("long").alias("cnt"),
    )
    tag = top_tag(df).select(
        F.lit("top_tag").alias("question"), F.lit(1).alias("position"),
        F.col("tag").alias("value"), F.lit(None).cast("long").alias("cnt"),
    )
    names = top_rows_in_top_tags(df)
    names = top_k(names, [F.col("artist_lastfm").asc_nulls_last()], TOP_ROWS, "position").select(
        F.lit("top_tag_artists").alias("question"), F.col("position").cast("int"),
        F.col("artist_lastfm").alias("value"), F.lit(None).cast("long").alias("cnt"),
    )
    mix = country_mix(df)
    mix = top_k(mix, [F.col("country_cnt").desc(), F.col("country_lastfm").asc()], COUNTRY_ROWS, "position").select(
        F.lit("country_mix").alias("question"), F.col("position").cast("int"),
        F.col("country_lastfm").alias("value"), F.col("country_cnt").alias("cnt"),
    )
    return top_artist.unionByName(tag).unionByName(names).unionByName(mix)


def artists_ranking_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the table under its declared schema (replacing it), answer the four questions, write each answer."""
    out = output_dir or work_dir(spark, "artists_ranking_job")
    table = load_artists_table(artists(spark, data_dir), f"{out}/artists")
    answers = ranking_answers(table)
    answers.write.mode("overwrite").partitionBy("question").parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers").select("question", "position", "value", "cnt")


# Reference SQL (DuckDB).
ARTIST_RELATED_TAGS_SQL = """
WITH a AS (SELECT row_number() OVER () AS id, tags_lastfm FROM artists),
t AS (SELECT DISTINCT id, trim(unnest(string_split(tags_lastfm, ';')), ' ') AS tag FROM a),
r AS (SELECT * FROM t WHERE tag <> ''), n AS (SELECT tag, count(*) AS n FROM r GROUP BY tag),
b AS (SELECT x.tag, y.tag AS related_tag, count(*) AS both_rows FROM r x JOIN r y USING (id) WHERE x.tag <> y.tag GROUP BY ALL),
s AS (SELECT b.*, both_rows / (n1.n + n2.n - both_rows) AS similarity FROM b JOIN n n1 USING (tag) JOIN n n2 ON n2.tag = related_tag)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, both_rows DESC, related_tag) AS rank, related_tag, both_rows,
       similarity FROM s QUALIFY rank <= 10"""
_TAGS_SQL = """
pieces AS (
    SELECT mbid, artist_lastfm, listeners_lastfm, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position,
           unnest(p) AS raw_tag
    FROM (SELECT *, string_split(tags_lastfm, ';') AS p FROM artists WHERE tags_lastfm IS NOT NULL)
),
exploded AS (SELECT *, trim(raw_tag, ' ') AS tag FROM pieces),
tagrows AS (SELECT * FROM exploded WHERE tag <> ''),
rowtags AS (
    SELECT rid, tag FROM (SELECT row_number() OVER () AS rid, list_filter(list_transform(string_split(tags_lastfm, ';'),
        lambda x: trim(x, ' ')), lambda x: x <> '') AS t FROM artists WHERE tags_lastfm IS NOT NULL), unnest(t) AS u(tag)
),
counts AS (SELECT tag, count(*) AS tag_cnt, count(DISTINCT rid) AS artist_rows FROM rowtags GROUP BY tag),
toptags AS (SELECT CAST(row_number() OVER (ORDER BY tag_cnt DESC, tag) AS INTEGER) AS tag_rank, tag
            FROM counts ORDER BY tag_cnt DESC, tag LIMIT 10)
"""
ARTIST_TAGS_EXPLODED_SQL = "WITH" + _TAGS_SQL + "SELECT mbid, artist_lastfm, listeners_lastfm, position, raw_tag, tag FROM exploded"
ARTIST_TAG_COUNTS_SQL = "WITH" + _TAGS_SQL + """
SELECT tag, tag_cnt, artist_rows, CAST(row_number() OVER (ORDER BY tag_cnt DESC, tag) AS INTEGER) AS rank FROM counts"""
TOP_LASTFM_TAG_SQL = "WITH" + _TAGS_SQL + "SELECT tag FROM counts ORDER BY tag_cnt DESC, tag LIMIT 1"
TOP_SCROBBLED_ARTIST_SQL = """
SELECT artist_lastfm FROM artists ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS LAST LIMIT 1"""
TOP_ARTISTS_IN_TOP_TAGS_SQL = "WITH" + _TAGS_SQL + """
SELECT DISTINCT artist_lastfm FROM (
    SELECT artist_lastfm FROM tagrows WHERE tag IN (SELECT tag FROM toptags)
    ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS LAST, tag LIMIT 10)"""
TOP_ARTISTS_IN_TOP_TAGS_DISTINCT_FIRST_SQL = "WITH" + _TAGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY listeners DESC NULLS LAST, artist_lastfm) AS INTEGER) AS rank, artist_lastfm, listeners
FROM (SELECT artist_lastfm, max(listeners_lastfm) AS listeners FROM tagrows
      WHERE tag IN (SELECT tag FROM toptags) AND artist_lastfm IS NOT NULL GROUP BY artist_lastfm)
ORDER BY listeners DESC NULLS LAST, artist_lastfm LIMIT 10"""
TOP_ARTISTS_PER_TOP_TAG_SQL = "WITH" + _TAGS_SQL + """,
best AS (SELECT tag, artist_lastfm, max(listeners_lastfm) AS listeners FROM tagrows
         WHERE tag IN (SELECT tag FROM toptags) AND artist_lastfm IS NOT NULL GROUP BY tag, artist_lastfm),
ranked AS (SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY listeners DESC NULLS LAST, artist_lastfm) AS INTEGER)
                  AS rank, artist_lastfm, listeners FROM best)
SELECT t.tag_rank, r.tag, r.rank, r.artist_lastfm, r.listeners FROM ranked r JOIN toptags t USING (tag) WHERE r.rank <= 10"""
TOP_ARTIST_COUNTRY_MIX_SQL = """
SELECT country_lastfm, count(*) AS country_cnt FROM (
    SELECT country_lastfm FROM artists WHERE country_lastfm IS NOT NULL AND country_lastfm <> ''
    ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS LAST, mbid ASC NULLS LAST, country_lastfm ASC NULLS LAST
    LIMIT 100) GROUP BY country_lastfm"""
ARTISTS_RANKING_JOB_SQL = "WITH" + _TAGS_SQL + """,
q1 AS (SELECT 'top_artist' AS question, 1 AS position, artist_lastfm AS value, CAST(NULL AS BIGINT) AS cnt
       FROM artists ORDER BY scrobbles_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS LAST LIMIT 1),
q2 AS (SELECT 'top_tag' AS question, 1 AS position, tag AS value, CAST(NULL AS BIGINT) AS cnt
       FROM counts ORDER BY tag_cnt DESC, tag LIMIT 1),
names AS (SELECT DISTINCT artist_lastfm FROM (
    SELECT artist_lastfm FROM tagrows WHERE tag IN (SELECT tag FROM toptags)
    ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS LAST, tag LIMIT 10)),
q3 AS (SELECT 'top_tag_artists' AS question, row_number() OVER (ORDER BY artist_lastfm ASC NULLS LAST) AS position,
              artist_lastfm AS value, CAST(NULL AS BIGINT) AS cnt FROM names),
mix AS (SELECT country_lastfm, count(*) AS country_cnt FROM (
    SELECT country_lastfm FROM artists WHERE country_lastfm IS NOT NULL AND country_lastfm <> ''
    ORDER BY listeners_lastfm DESC NULLS LAST, artist_lastfm ASC NULLS LAST, mbid ASC NULLS LAST, country_lastfm ASC NULLS LAST
    LIMIT 100) GROUP BY country_lastfm),
q4 AS (SELECT 'country_mix' AS question, row_number() OVER (ORDER BY country_cnt DESC, country_lastfm) AS position,
              country_lastfm AS value, country_cnt AS cnt FROM mix)
SELECT question, CAST(position AS INTEGER) AS position, value, cnt FROM (
    SELECT * FROM q1 UNION ALL SELECT * FROM q2 UNION ALL SELECT * FROM q3 UNION ALL SELECT * FROM q4)"""


def load_artists_text(spark: SparkSession, text_path: str, table_dir: str) -> DataFrame:
    """Load comma-delimited artist lines under the declared schema and replace the table at ``table_dir``."""
    rows = read_delimited_table(spark, text_path, ARTISTS_SCHEMA)
    rows.write.mode("overwrite").parquet(table_dir)
    return spark.read.schema(ARTISTS_SCHEMA).parquet(table_dir)
