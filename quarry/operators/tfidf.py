"""TF-IDF over a document table: tokens, term and document frequencies, vocabulary, weights.

Documents are rows ``(doc_id, text, ...)``; ``doc_id`` must be unique. The
vocabulary is the ``vocab_size`` terms found in the most documents (ties by term
in byte order) and IDF is unsmoothed, ``ln(N / df)``, with ``N`` counting every
document row including those with NULL text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import classic_tokens
from quarry.operators.ordering import top_k
from quarry.session import materialize

TokenFn = Callable[[Column], Column]
#: Weights that one task gathers into rows of a matrix.
TASK_WEIGHTS = 2_000_000


def tokenize(
    docs: DataFrame,
    text_col: str = "text",
    tokens: TokenFn = classic_tokens,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per token occurrence: ``doc_id, *carry, position, term, num_terms_in_doc``."""
    arr = docs.select("doc_id", *carry, tokens(F.col(text_col)).alias("_tokens"))
    # The outer form keeps Spark from adding a non-empty filter that would run the tokeniser a second time.
    return arr.select(
        "doc_id",
        *carry,
        F.posexplode_outer("_tokens").alias("position", "term"),
        F.size("_tokens").alias("num_terms_in_doc"),
    ).where(F.col("term").isNotNull())


def term_frequency(
    docs: DataFrame,
    text_col: str = "text",
    tokens: TokenFn = classic_tokens,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (document, term): ``count``, ``num_terms_in_doc`` and ``tf = count / num_terms_in_doc``.

    All tokens of a document sit in one input row, so they are counted there, as
    runs of equal terms in the sorted list: nothing is shuffled, and a task holds
    one document at a time.
    """
    size, at = F.size("_terms"), F.sequence(F.lit(1), F.size("_terms"))
    sorted_terms = docs.select("doc_id", *carry, F.sort_array(tokens(F.col(text_col))).alias("_terms"))
    ends = F.filter(at, lambda i: (i == size) | (F.get("_terms", i - 1) != F.get("_terms", i)))
    runs = sorted_terms.select("doc_id", *carry, "_terms", F.when(size > 0, ends).alias("_ends"))
    counted = F.transform("_ends", lambda end, k: F.struct(
        F.get("_terms", end - 1).alias("term"), (end - F.coalesce(F.get("_ends", k - 1), F.lit(0))).cast("long").alias("count")))
    # The outer form keeps Spark from adding a non-empty filter that would run the tokeniser a second time.
    exploded = runs.select("doc_id", *carry, size.alias("num_terms_in_doc"), F.inline_outer(counted)).where(F.col("term").isNotNull())
    return exploded.select("doc_id", *carry, "term", "count", "num_terms_in_doc", (F.col("count") / F.col("num_terms_in_doc")).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``(term, num_docs_with_term)``: term-frequency rows are one per (document, term), so a plain count is exact."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("num_docs_with_term"))


def corpus_size(docs: DataFrame) -> Column:
    """Number of document rows as a scalar-subquery Column, NULL texts included."""
    return docs.select(F.count(F.lit(1))).scalar()


def vocabulary(doc_freq: DataFrame, size: int = 100) -> DataFrame:
    """``(rank, term, num_docs_with_term)`` of the ``size`` terms in the most documents, ties by term."""
    order = [F.col("num_docs_with_term").desc(), F.col("term").asc()]
    return top_k(doc_freq, order, size).select(F.col("rank").cast("int"), "term", "num_docs_with_term")


def inverse_document_frequency(vocab: DataFrame, n_docs: Column) -> DataFrame:
    """``(term, num_docs_with_term, idf)`` with ``idf = ln(N / df)``."""
    return vocab.select(
        "term",
        "num_docs_with_term",
        F.log(n_docs.cast("double") / F.col("num_docs_with_term")).alias("idf"),
    )


def weights(tf: DataFrame, idf: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Long-form ``(doc_id, term, tf_idf)``: the vocabulary side is bounded by its size, so it is broadcast."""
    return tf.join(F.broadcast(idf.select("term", "idf")), "term").select(
        "doc_id", *carry, "term", (F.col("tf") * F.col("idf")).alias("tf_idf")
    )


@dataclass
class Tfidf:
    """The stages of one TF-IDF computation, each a lazy DataFrame."""

    tf: DataFrame
    doc_freq: DataFrame
    n_docs: Column
    vocab: DataFrame
    idf: DataFrame
    long: DataFrame


def tfidf(
    docs: DataFrame,
    text_col: str = "text",
    tokens: TokenFn = classic_tokens,
    vocab_size: int = 100,
    carry: Sequence[str] = (),
    passes: int = 1,
) -> Tfidf:
    """All stages as lazy frames.

    With ``passes > 1`` (callers that run several actions) the term
    frequencies and the vocabulary are written once and read back, so the
    text is tokenised once; with one pass the plan stays lazy, and the text is
    read once for the vocabulary and once for the weights.
    """
    tf = term_frequency(docs, text_col, tokens, carry)
    if passes > 1:
        tf = materialize(tf)
    df = document_frequency(tf)
    n = corpus_size(docs)
    vocab = vocabulary(df, vocab_size)
    if passes > 1:
        vocab = materialize(vocab)
    idf = inverse_document_frequency(vocab, n)
    return Tfidf(tf=tf, doc_freq=df, n_docs=n, vocab=vocab, idf=idf, long=weights(tf, idf, carry))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The vocabulary terms in rank order; bounded by the vocabulary size."""
    return [r["term"] for r in vocab.orderBy("rank").select("term").collect()]


def document_term_matrix(long: DataFrame, vocab: DataFrame, column_prefix: str = "t") -> DataFrame:
    """Wide matrix: one row per document with a vocabulary term, one zero-filled column per term.

    Columns are named by vocabulary rank (``t001`` ... ) because terms may be
    empty or hold white space; ``vocab`` maps ranks to terms. Sorted by doc_id.
    """
    terms = vocab.select("rank", "num_docs_with_term").collect()
    ranks = sorted(r["rank"] for r in terms)
    width = max(3, len(str(len(ranks))))
    # The weights of a task stay few however many documents there are.
    parts = sum(r["num_docs_with_term"] for r in terms) // TASK_WEIGHTS + int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = long.join(F.broadcast(vocab.select("term", "rank")), "term").repartition(parts, "doc_id")
    wide = ranked.groupBy("doc_id").pivot("rank", ranks).agg(F.first("tf_idf"))
    names = {str(r): f"{column_prefix}{r:0{width}d}" for r in ranks}
    wide = wide.select("doc_id", *[F.coalesce(F.col(f"`{k}`"), F.lit(0.0)).alias(v) for k, v in names.items()])
    return wide.orderBy("doc_id")


def transposed_matrix(long: DataFrame, vocab: DataFrame, doc_ids: Sequence[int], column_prefix: str = "d") -> DataFrame:
    """One row per vocabulary term, one zero-filled column per document of a bounded, chosen id list."""
    ids = sorted(int(d) for d in doc_ids)
    chosen = long.where(F.col("doc_id").isin(ids))
    wide = chosen.groupBy("term").pivot("doc_id", ids).agg(F.first("tf_idf"))
    out = vocab.select("rank", "term").join(F.broadcast(wide), "term", "left")
    return out.select(
        "rank", "term", *[F.coalesce(F.col(f"`{d}`"), F.lit(0.0)).alias(f"{column_prefix}{d}") for d in ids]
    ).orderBy("rank")
