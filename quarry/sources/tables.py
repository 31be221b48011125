"""Parquet table access by name inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches exactly the table's file; streaming file sources need a pattern, not a file."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def write_checked(rows: DataFrame, path: str, reason: str = "reason") -> DataFrame:
    """Writes all rows in one pass, apart by whether they have a ``reason`` to be rejected, and reads them back.

    Rows without one are unchanged under ``rejected=false``, the others under ``rejected=true``.
    """
    marked = rows.withColumn("rejected", F.col(reason).isNotNull())
    marked.write.mode("overwrite").partitionBy("rejected").parquet(path)
    return rows.sparkSession.read.schema(StructType([*rows.schema.fields, StructField("rejected", BooleanType())])).parquet(path)


def table_schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema
