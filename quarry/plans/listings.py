"""Price statistics over scraped rental listings (``listings`` table).

The price is raw text at field position 9. A price parses when, without
surrounding white space, it is a finite decimal number; everything else is set
aside, never an error. Every row counts once per occurrence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import lenient_double, price_reject_reason
from quarry.models.linear_gd import GradientDescentRegression
from quarry.operators import moments as M
from quarry.session import work_dir
from quarry.sources.tables import read_table, write_checked
from quarry.sources.text import read_positional_csv, write_one_line_result


def priced(listings: DataFrame, price_col: str = "price") -> DataFrame:
    """The rows with ``value``, the parsed price or NULL."""
    return listings.withColumn("value", lenient_double(F.col(price_col)))


def listing_price_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, parsed count, mean and sample variance, the mergeable partials."""
    rows = priced(read_table(spark, data_dir, "listings").select("src_file", "price"))
    return M.partials(rows, "value", "src_file").select("src_file", "total_rows", "n", "mean", "variance")


def listing_price_mean_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean price merged from per-file partial counts and means, also written as one text line ``n<TAB>mean``."""
    result = M.merged_mean(listing_price_partials(spark, data_dir))
    out = output_dir or work_dir(spark, "listing_price_mean_job")
    write_one_line_result(result, out)
    return result


def listing_price_variance_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sample variance merged exactly from per-file partials, also written as one text line."""
    result = M.merged_moments(listing_price_partials(spark, data_dir))
    out = output_dir or work_dir(spark, "listing_price_variance_job")
    write_one_line_result(result, out)
    return result


def listing_price_reference_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged variance of the classic reducer formula over per-file partials; it depends on the file split."""
    return M.split_dependent_variance(listing_price_partials(spark, data_dir))


def listing_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact one-pass statistics: n, mean, sample variance, min and max of the parsed prices."""
    rows = priced(read_table(spark, data_dir, "listings").select("price"))
    v = F.col("value")
    return rows.agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("variance"),
        F.min(v).alias("min_price"), F.max(v).alias("max_price"),
    )


def listing_price_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact statistics beside the file-partial merges and their differences, one row."""
    exact = listing_price_summary(spark, data_dir)
    parts = listing_price_partials(spark, data_dir)
    mm = M.merged_mean(parts).select("mean").scalar()
    mv = M.split_dependent_variance(parts).select("variance").scalar()
    return exact.select(
        F.col("n").alias("exact_n"),
        F.col("mean").alias("exact_mean"),
        F.col("variance").alias("exact_variance"),
        mm.alias("merged_mean"),
        mv.alias("merged_variance"),
    ).select(
        "*",
        (F.col("merged_mean") - F.col("exact_mean")).alias("mean_diff"),
        (F.col("merged_variance") - F.col("exact_variance")).alias("variance_diff"),
    )


def listing_price_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every row whose price does not parse, with the reason: 'null', 'empty' or 'unparseable'.

    All rows are written in one pass, those with a price unchanged beside the rejected ones.
    """
    rows = read_table(spark, data_dir, "listings").withColumn("reason", price_reject_reason(F.col("price")))
    checked = write_checked(rows, output_dir or work_dir(spark, "price-quarantine"))
    return checked.where("rejected").select("id", "src_file", "price", "reason")


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a listing's price from one scrape to the next: ``id, scraped_at, previous_scraped_at, old_price, new_price``.

    Scrapes without a readable price are left out first, so a change is seen
    across them. The rows of one listing are few: one for each time it was scraped.
    """
    rows = priced(read_table(spark, data_dir, "listings").select("id", "scraped_at", "price")).where(F.col("value").isNotNull())
    scrapes = rows.select("id", "scraped_at", "value").dropDuplicates(["id", "scraped_at"])
    before = Window.partitionBy("id").orderBy("scraped_at")
    return scrapes.select(
        "id", "scraped_at", F.lag("scraped_at").over(before).alias("previous_scraped_at"),
        F.lag("value").over(before).alias("old_price"), F.col("value").alias("new_price"),
    ).where(F.col("old_price") != F.col("new_price"))


def listing_price_moments_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (neighbourhood_group, room_type), compared exactly: n, mean and sample variance of parsed prices."""
    rows = priced(read_table(spark, data_dir, "listings").select("neighbourhood_group", "room_type", "price"))
    return M.summarize(rows.where(F.col("value").isNotNull()), "value", ["neighbourhood_group", "room_type"])


def listing_price_moments_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: price moments plus the number of distinct listing ids.

    Moments are partial aggregates, so a host with a tenth of the rows sends
    one partial per map task. The distinct count is planned as a first
    aggregation on (host_id, id), which spreads a hot host over all reducers.
    """
    rows = priced(read_table(spark, data_dir, "listings").select("host_id", "id", "price"))
    v = F.col("value")
    return (
        rows.groupBy("host_id")
        .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("variance"),
             F.count_distinct("id").alias("listings"))
        .where(F.col("n") > 0)
    )


def latest_per_key(df: DataFrame, key: str, order_col: str, count_col: str = "scrape_count") -> DataFrame:
    """The row with the greatest ``order_col`` per ``key`` plus the key's row count.

    A ``max`` over ``struct(order_col, ...)`` is an ordinary partial aggregate,
    so a hot key never gathers its rows in one task, unlike a window.
    Rows equal in key and order column must be equal in all columns.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    latest = df.groupBy(key).agg(
        F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest"),
        F.count(F.lit(1)).alias(count_col),
    )
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c != key], count_col).select(
        *df.columns, count_col
    )


def listing_current_snapshot(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Latest scrape of each listing id, written over the snapshot table at ``table_dir`` as a whole."""
    snap = latest_per_key(read_table(spark, data_dir, "listings"), "id", "scraped_at")
    out = table_dir or work_dir(spark, "listing_current_snapshot")
    snap.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


#: What a nightly price is estimated from, besides the room type.
PRICE_FEATURES = ["latitude", "longitude", "minimum_nights", "number_of_reviews", "reviews_per_month",
                  "calculated_host_listings_count", "availability_365"]


def price_pipeline(steps: int = 100, step_size: float = 0.5) -> Pipeline:
    """Learns ``price`` from ``PRICE_FEATURES`` and one indicator for each ``room`` there is."""
    return Pipeline(stages=[
        StringIndexer(inputCol="room", outputCol="room_index", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="room_index", outputCol="room_indicators", dropLast=False),
        VectorAssembler(inputCols=[*PRICE_FEATURES, "room_indicators"], outputCol="features", handleInvalid="keep"),
        GradientDescentRegression(labelCol="price", maxIter=steps, stepSize=step_size, standardization=True),
    ])


def listing_price_model_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimates a nightly price for every current listing, those without a readable price included: ``id, price, prediction``.

    The model learns from the listings with a price, is saved, and scores all of them as loaded again.
    """
    out = output_dir or work_dir(spark, "listing_price_model_job")
    current = listing_current_snapshot(spark, data_dir, f"{out}/snapshot").select(
        "id", lenient_double(F.col("price")).alias("price"), F.lower("room_type").alias("room"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c == "reviews_per_month" else F.col(c).cast("double").alias(c) for c in PRICE_FEATURES],
    )
    price_pipeline().fit(current).write().overwrite().save(f"{out}/model")
    return PipelineModel.load(f"{out}/model").transform(current).select("id", "price", "prediction")


# Reference SQL (DuckDB). Parsing mirrors the lenient price rule.
_PARSED = r"""
parsed AS (
    SELECT *, CASE WHEN regexp_matches(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                                       '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v0
    FROM listings
),
p AS (SELECT *, CASE WHEN isfinite(v0) THEN v0 END AS value FROM parsed)
"""
LISTING_PRICE_SUMMARY_SQL = "WITH" + _PARSED + """
SELECT count(value) AS n, avg(value) AS mean, var_samp(value) AS variance, min(value) AS min_price, max(value) AS max_price FROM p"""
LISTING_PRICE_MEAN_SQL = "WITH" + _PARSED + "SELECT count(value) AS n, avg(value) AS mean FROM p"
LISTING_PRICE_VARIANCE_SQL = "WITH" + _PARSED + "SELECT count(value) AS n, avg(value) AS mean, var_samp(value) AS variance FROM p"
LISTING_PRICE_PARTIALS_SQL = "WITH" + _PARSED + """
SELECT src_file, count(*) AS total_rows, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance FROM p GROUP BY src_file"""
LISTING_PRICE_REFERENCE_VARIANCE_SQL = "WITH" + _PARSED + """,
f AS (SELECT count(value) AS n, avg(value) AS m, coalesce(var_samp(value), 0) AS s FROM p GROUP BY src_file HAVING count(value) > 0),
g AS (SELECT sum(n * m) / sum(n) AS gm, sum(n) AS tn FROM f)
SELECT sum(n * (s + (m - gm) * (m - gm))) / any_value(tn) AS variance FROM f, g"""
LISTING_PRICE_RECONCILE_SQL = "WITH" + _PARSED + """,
e AS (SELECT count(value) AS exact_n, avg(value) AS exact_mean, var_samp(value) AS exact_variance FROM p),
f AS (SELECT count(value) AS n, avg(value) AS m, coalesce(var_samp(value), 0) AS s FROM p GROUP BY src_file HAVING count(value) > 0),
g AS (SELECT sum(n * m) / sum(n) AS gm, sum(n) AS tn FROM f),
r AS (SELECT any_value(gm) AS merged_mean, sum(n * (s + (m - gm) * (m - gm))) / any_value(tn) AS merged_variance FROM f, g)
SELECT exact_n, exact_mean, exact_variance, merged_mean, merged_variance,
       merged_mean - exact_mean AS mean_diff, merged_variance - exact_variance AS variance_diff FROM e, r"""
LISTING_PRICE_QUARANTINE_SQL = "WITH" + _PARSED + r"""
SELECT id, src_file, price,
       CASE WHEN price IS NULL THEN 'null' WHEN regexp_replace(price, '^\s+|\s+$', '', 'g') = '' THEN 'empty'
            ELSE 'unparseable' END AS reason
FROM p WHERE value IS NULL"""
LISTING_PRICE_MOMENTS_BY_GROUP_SQL = "WITH" + _PARSED + """
SELECT neighbourhood_group, room_type, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance
FROM p WHERE value IS NOT NULL GROUP BY neighbourhood_group, room_type"""
LISTING_PRICE_MOMENTS_BY_NEIGHBOURHOOD_SQL = "WITH" + _PARSED + """
SELECT neighbourhood, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance
FROM p WHERE value IS NOT NULL GROUP BY neighbourhood"""
LISTING_PRICE_MOMENTS_BY_HOST_SQL = "WITH" + _PARSED + """
SELECT host_id, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance, count(DISTINCT id) AS listings
FROM p GROUP BY host_id HAVING count(value) > 0"""
LISTING_PRICE_CHANGES_SQL = "WITH" + _PARSED + """, s AS (SELECT DISTINCT id, scraped_at, value FROM p WHERE value IS NOT NULL),
c AS (SELECT id, scraped_at, lag(scraped_at) OVER w AS previous_scraped_at, lag(value) OVER w AS old_price, value AS new_price
      FROM s WINDOW w AS (PARTITION BY id ORDER BY scraped_at))
SELECT * FROM c WHERE old_price <> new_price"""
LISTING_CURRENT_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, count(*) OVER (PARTITION BY id) AS scrape_count,
           row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS rn
    FROM listings l) WHERE rn = 1"""


def csv_price_mean(spark: SparkSession, csv_path: str, field: int = 9) -> DataFrame:
    """Mean price from positional CSV files: field ``field`` of every quote-aware record, header lines included.

    Header lines do not parse, so they drop out like any other bad price.
    Partial counts and means are taken per input file, then merged.
    """
    raw = read_positional_csv(spark, csv_path)
    rows = raw.select(F.input_file_name().alias("_file"), lenient_double(F.col(f"_c{field}")).alias("value"))
    return M.merged_mean(M.partials(rows, "value", "_file"))
