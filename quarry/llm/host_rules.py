"""Quality rules on documents and on the hosts that they come from.

A document fails by itself when it has few words or repeats itself. Its host
fails when too many of its documents do. Hosts with few documents say little,
so each failure rate is shrunk towards the others by a beta prior that is
fitted to the rates of all hosts. Everything is built-in column functions; only
one row of numbers per document is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
#: A host is rejected when more than this share of its documents is expected to fail.
MOST_FAILING = 0.5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words which the text holds twice or more."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.filter(s, lambda e, i: (
            F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False))
        )))
        starts = F.array_sort(F.transform(again, lambda e: e["i"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(starts, none, lambda so_far, at: F.struct(
            (so_far["n"] + F.least(F.lit(window), at - so_far["last"])).alias("n"), at.alias("last")
        ))["n"]

    some = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))
    return F.when(F.size(words) > window, some).otherwise(F.lit(0))


def measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text, all 0 for null: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    of_words = let(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "of_words": of_words,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, documents, failed, rate``: the failure rate of each host, shrunk by the beta prior of all hosts.

    ``judged`` has ``host`` and ``base_failed``. The prior has the mean and the
    variance of the hosts' own rates.
    """
    hosts = judged.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("base_failed").alias("failed")
    )
    own = F.col("failed") / F.col("documents")
    mean, variance = hosts.agg(F.coalesce(F.avg(own), F.lit(0.0)), F.coalesce(F.var_pop(own), F.lit(0.0))).first()
    # Equal rates would make the prior infinitely strong.
    strength = min(1e6, max(1.0, mean * (1 - mean) / variance - 1)) if variance else 1e6
    return hosts.withColumn("rate", (F.col("failed") + mean * strength) / (F.col("documents") + strength))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The measures of each document, whether it fails by itself, and whether it is kept.

    One row per input row, repeated ones too. A null or empty text has no words
    and fails. A document without a host is judged by itself alone. Other
    columns are not read. An empty table gives an empty result.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), *[c.alias(n) for n, c in measures(F.col(text_col)).items()])
    found = found.select("doc_id", "host", "of_words.*", "n_symbols", "n_dup_lines")
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    judged = materialize(found.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeats), "judged")
    rates = host_rates(judged).select("host", (F.col("rate") > MOST_FAILING).alias("host_failed"))
    return judged.join(rates, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge(read_table(spark, data_dir, "documents"))
