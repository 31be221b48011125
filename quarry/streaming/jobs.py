"""Streaming versions of the batch jobs.

Each job reads arriving Parquet files from a source path (a folder or a glob)
and writes to a sink folder with a checkpoint folder, both on shared storage.
Stateless jobs append to a Parquet file sink, which commits each micro-batch
exactly once through its checkpoint and sink log. Stateful jobs keep
mergeable aggregate state in the state store and write each micro-batch's
updated rows with ``foreachBatch`` into ``batch_id=<n>`` folders, overwriting
the folder when a batch is replayed after a restart; the current result is
the newest row per key. Every job returns the started ``StreamingQuery``;
``trigger_available_now`` runs it until the present input is consumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.functions.parsing import lenient_double
from quarry.functions.text import classic_tokens
from quarry.operators.hyperplanes import signature
from quarry.operators.vectors import invalid_reason


def source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def append_to_parquet(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Exactly-once append of a stateless stream to a Parquet folder."""
    writer = df.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    return _start(writer.outputMode("append"), available_now)


def batch_folders(writes: dict[str, Callable[[DataFrame], DataFrame]], sink_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named output of a batch to ``<sink>/<name>/batch_id=<n>``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        for name, make in writes.items():
            make(batch).write.mode("overwrite").parquet(f"{sink_dir}/{name}/batch_id={batch_id}")

    return run


def upsert_stream(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True,
                  output_mode: str = "update") -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_folders({"updates": lambda b: b}, sink_dir))
    )
    return _start(writer, available_now)


def latest_rows(spark: SparkSession, sink_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current result of an upsert stream: the row of the newest batch per key (all rows of the newest batch without keys)."""
    rows = spark.read.parquet(f"{sink_dir}/updates")
    if not keys:
        newest = rows.agg(F.max("batch_id")).scalar()
        return rows.where(F.col("batch_id") == newest).drop("batch_id")
    # One row per key and batch, so the newest is a max over a struct, a partial aggregate.
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def score_stream(spark: SparkSession, source_path: str, schema: StructType, id_col: str, prediction: F.Column,
                 sink_dir: str, checkpoint_dir: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append ``(id, prediction)`` for every arriving row."""
    stream = source(spark, source_path, schema, max_files_per_trigger)
    return append_to_parquet(stream.select(id_col, prediction.alias("prediction")), sink_dir, checkpoint_dir, available_now)


def token_stream(spark: SparkSession, source_path: str, schema: StructType, sink_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one row per token occurrence of each arriving review; late reviews are tokenised like any other."""
    stream = source(spark, source_path, schema, max_files_per_trigger)
    toks = stream.select(F.col("review_id").alias("doc_id"), classic_tokens(F.col("review")).alias("_t"))
    rows = toks.select("doc_id", F.posexplode("_t").alias("position", "term"), F.size("_t").alias("num_terms_in_doc"))
    return append_to_parquet(rows, sink_dir, checkpoint_dir, available_now)


def document_frequency_stream(spark: SparkSession, source_path: str, schema: StructType, sink_dir: str,
                              checkpoint_dir: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of reviews containing each term, plus the number of reviews seen.

    A review's distinct terms are known inside its row; one extra NULL-term
    element per row counts reviews, NULL texts included. The state is one
    count per term and never expires, so late reviews count.
    """
    stream = source(spark, source_path, schema, max_files_per_trigger)
    terms = F.concat(F.coalesce(F.array_distinct(classic_tokens(F.col("review"))), F.array().cast("array<string>")),
                     F.array(F.lit(None).cast("string")))
    counts = stream.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return upsert_stream(counts, sink_dir, checkpoint_dir, available_now)


def document_frequency_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    rows = latest_rows(spark, sink_dir, ["term"])
    num_docs = rows.where(F.col("term").isNull()).select(F.max("n")).scalar()
    return rows.where(F.col("term").isNotNull()).select(
        "term", F.col("n").alias("num_docs_with_term"), num_docs.alias("num_docs")
    )


def price_moments_stream(spark: SparkSession, source_path: str, schema: StructType, sink_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running n, mean and sample variance of parsed prices; the state is Spark's mergeable partial buffers."""
    stream = source(spark, source_path, schema, max_files_per_trigger)
    v = lenient_double(F.col("price"))
    summary = stream.select(v.alias("value")).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("variance")
    )
    return upsert_stream(summary, sink_dir, checkpoint_dir, available_now, output_mode="complete")


def grouped_price_moments_stream(spark: SparkSession, source_path: str, schema: StructType, keys: Sequence[str], sink_dir: str,
                                 checkpoint_dir: str, available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running n, mean and sample variance of parsed prices for each value of ``keys``.

    The state is one mergeable buffer per group and never expires, so late rows
    count. Each batch writes only the groups that it changed; ``latest_rows``
    reads the current result.
    """
    stream = source(spark, source_path, schema, max_files_per_trigger)
    priced = stream.select(*keys, lenient_double(F.col("price")).alias("value")).where(F.col("value").isNotNull())
    summary = priced.groupBy(*keys).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("variance")
    )
    return upsert_stream(summary, sink_dir, checkpoint_dir, available_now)


def price_moments_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_rows(spark, sink_dir, [])


def vector_hash_stream(spark: SparkSession, source_path: str, schema: StructType, planes, dim: int,
                       sink_dir: str, checkpoint_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hash arriving vectors; invalid rows go to ``quarantine``, signatures to ``signatures``."""
    stream = source(spark, source_path, schema, max_files_per_trigger)
    f = F.col("features")
    checked = stream.select("vec_id", "features", invalid_reason(f, dim).alias("reason"),
                            F.when(f.isNotNull(), F.size(f)).alias("n_values"))
    writes = {
        "signatures": lambda b: b.where(F.col("reason").isNull()).select("vec_id", signature(f, planes).alias("signature")),
        "quarantine": lambda b: b.where(F.col("reason").isNotNull()).select("vec_id", "reason", "n_values"),
    }
    writer = checked.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(batch_folders(writes, sink_dir))
    return _start(writer, available_now)


def batch_output(spark: SparkSession, sink_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sink_dir}/{name}").drop("batch_id")


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
