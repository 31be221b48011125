"""Least squares on graduate admissions (``admissions`` training rows, ``applicants`` to score).

Seven features, no intercept, no regularisation; validation uses unshuffled
contiguous folds in ``applicant_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import is_finite
from quarry.operators import least_squares as LS
from quarry.session import work_dir
from quarry.sources.tables import read_table
from quarry.sources.text import read_numeric_csv

# Features in model order, and the label.
FEATURES = ["gre_score", "toefl_score", "university_rating", "sop", "lor", "cgpa", "research"]
LABEL = "chance_of_admit"


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admissions")


def fitted_weights(spark: SparkSession, data_dir: str):
    return LS.fit(training(spark, data_dir), FEATURES, LABEL)


def admission_cross_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return LS.cross_products_table(training(spark, data_dir), FEATURES, LABEL)


def admission_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    w = fitted_weights(spark, data_dir)
    rows = [(i, name, float(v)) for i, (name, v) in enumerate(zip(FEATURES, w))]
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def admission_ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    w = fitted_weights(spark, data_dir)
    return read_table(spark, data_dir, "applicants").select("applicant_id", LS.score(FEATURES, w).alias("prediction"))


def admission_training_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    df = training(spark, data_dir)
    w = LS.fit(df, FEATURES, LABEL)
    return LS.mean_absolute_error(df, LABEL, LS.score(FEATURES, w))


def admission_cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return LS.cross_validate(training(spark, data_dir), FEATURES, LABEL, "applicant_id", k)


def admission_cross_validate_k7(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission_cross_validate(spark, data_dir, 7)


def checked_numeric(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """One row ``(table_name, rows, columns)``; executing it fails if any value is NULL, NaN or infinite."""
    bad = sum((F.when(is_finite(F.col(c)), 0).otherwise(1) for c in cols), F.lit(0))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(bad).alias("bad"))
    message = F.concat(F.lit(f"{table_name}: "), F.col("bad").cast("string"),
                       F.lit(" missing or non-finite numeric values"))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.when(F.coalesce(F.col("bad"), F.lit(0)) > 0, F.raise_error(message)).otherwise(F.col("rows")).cast("long").alias("rows"),
        F.lit(len(cols)).alias("columns"),
    )


def admission_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load check of both tables: every used field must be a finite number, else the job fails."""
    a = checked_numeric(training(spark, data_dir), "admissions", FEATURES + [LABEL])
    b = checked_numeric(read_table(spark, data_dir, "applicants"), "applicants", FEATURES)
    checked = a.unionByName(b)
    # Run now: Spark would skip the check for a caller who only counts the rows or drops a column.
    return spark.createDataFrame(checked.collect(), checked.schema)


def load_training_text(spark: SparkSession, path: str) -> DataFrame:
    """Training rows from comma-separated text, in line order; any field that is no finite number stops the job."""
    return read_numeric_csv(spark, path, [*FEATURES, LABEL])


def admission_train_predict_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5) -> DataFrame:
    """Validate by ``k`` contiguous folds, refit on every row, score applicants and write the predictions.

    The refit reuses the per-fold cross products (their sum is the full system),
    so the training rows are read for the folds and the scoring pass only.

    Writes the fold report (Parquet, ``cv``) and a headerless one-column CSV
    (``predictions``) whose part files, read in name order, follow applicant_id.
    """
    out = output_dir or work_dir(spark, "admission_train_predict_job")
    df = training(spark, data_dir)
    report, w = LS.cross_validate_and_fit(df, FEATURES, LABEL, "applicant_id", k)
    report.write.mode("overwrite").parquet(f"{out}/cv")
    scored = read_table(spark, data_dir, "applicants").select("applicant_id", LS.score(FEATURES, w).alias("prediction"))
    scored.orderBy("applicant_id").select("prediction").write.mode("overwrite").option("header", "false").csv(
        f"{out}/predictions"
    )
    return scored


# Reference SQL (DuckDB) for the sufficient statistics.
ADMISSION_CROSS_PRODUCTS_SQL = """
WITH names AS (SELECT * FROM (VALUES ('gre_score', 0), ('toefl_score', 1), ('university_rating', 2), ('sop', 3),
                                     ('lor', 4), ('cgpa', 5), ('research', 6), ('chance_of_admit', 7)) t(name, idx)),
cells AS (
    SELECT applicant_id, unnest(['gre_score', 'toefl_score', 'university_rating', 'sop', 'lor', 'cgpa', 'research',
                                 'chance_of_admit']) AS name,
           unnest([gre_score, toefl_score, university_rating, sop, lor, cgpa, research, chance_of_admit]) AS v
    FROM admissions
)
SELECT a.name AS left, b.name AS right, sum(a.v * b.v) AS value
FROM cells a JOIN cells b USING (applicant_id) JOIN names na ON na.name = a.name
WHERE na.idx < 7 GROUP BY a.name, b.name
"""
