"""TF-IDF jobs over hotel reviews (``reviews`` table: review_id, hotel_id, review, rating, ...).

Each review row is one document with ``doc_id = review_id``. The classic
tokeniser keeps ASCII letters, digits and white space, lower-cases, trims
spaces and splits on single spaces; the Unicode one keeps letter, mark and
digit runs of any script.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import unicode_tokens
from quarry.operators import tfidf as T
from quarry.operators.banded import banded_groups, banded_self_join
from quarry.operators.dense import gram
from quarry.operators.least_squares import solve_normal_equations
from quarry.operators.ordering import top_k_per_group
from quarry.session import materialize, work_dir
from quarry.sources.tables import read_table
from quarry.sources.text import read_header_csv

VOCAB_SIZE = 100


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").select(
        F.col("review_id").alias("doc_id"), F.col("review").alias("text"), "hotel_id", "rating"
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its position and the document's token count."""
    return T.tokenize(documents(spark, data_dir)).select("doc_id", "position", "term", "num_terms_in_doc")


def review_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.term_frequency(documents(spark, data_dir))


def review_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents(spark, data_dir)
    n = T.corpus_size(docs)
    return T.document_frequency(T.term_frequency(docs)).select(
        "term", "num_docs_with_term", n.alias("num_docs")
    )


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE).vocab


def review_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE).idf


def review_tfidf_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE).long


def review_tfidf_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with Unicode letter/mark/digit tokens, for the multilingual reviews."""
    return T.tfidf(documents(spark, data_dir), tokens=unicode_tokens, vocab_size=VOCAB_SIZE).long


def review_tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled document-term matrix, columns ``t001``..``t100`` in vocabulary rank order."""
    result = T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE, passes=2)
    return T.document_term_matrix(result.long, result.vocab)


def review_tfidf_transposed(spark: SparkSession, data_dir: str, num_docs: int = 20) -> DataFrame:
    """Term-by-document view of the first ``num_docs`` documents (by doc_id) that hold a vocabulary term."""
    result = T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE, passes=2)
    ids = [r["doc_id"] for r in result.long.select("doc_id").distinct().orderBy("doc_id").limit(num_docs).collect()]
    return T.transposed_matrix(result.long, result.vocab, ids)


def review_tfidf_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, show: bool = True) -> DataFrame:
    """Whole job: weights, then the zero-filled matrix written sorted by doc_id and its head shown.

    Returns the long form. The matrix goes to ``output_dir/matrix`` (Parquet)
    with the rank-to-term map in ``output_dir/vocabulary``.
    """
    out = output_dir or work_dir(spark, "review_tfidf_job")
    result = T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE, passes=3)
    result.vocab.write.mode("overwrite").parquet(f"{out}/vocabulary")
    matrix = T.document_term_matrix(result.long, result.vocab)
    matrix.write.mode("overwrite").parquet(f"{out}/matrix")
    if show:
        spark.read.parquet(f"{out}/matrix").orderBy("doc_id").show(20, truncate=False)
    return result.long


def review_top_terms_by_hotel(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each hotel's ``k`` vocabulary terms with the largest summed TF-IDF over its reviews.

    The hotel id rides along from the document row, so no join is needed; after
    the sum a hotel has at most one row per vocabulary term, so even the largest
    hotel is a bounded group.
    """
    result = T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE, carry=["hotel_id"])
    scores = result.long.groupBy("hotel_id", "term").agg(F.sum("tf_idf").alias("score"))
    ranked = top_k_per_group(scores, ["hotel_id"], [F.col("score").desc(), F.col("term").asc()], k)
    return ranked.select("hotel_id", F.col("rank").cast("int"), "term", "score")


def duplicate_texts(df: DataFrame, id_col: str = "review_id", text_col: str = "review") -> DataFrame:
    """Rows whose text repeats byte for byte under another id: ``id, first_<id>, group_size``.

    NULL and empty texts never match. Texts are keyed by their SHA-256 digest
    so the shuffles move 64 characters per row, not the text. A hot text is
    pre-aggregated map side, and the join back is split by adaptive skew
    handling.
    """
    kept = df.where(F.col(text_col).isNotNull() & (F.col(text_col) != ""))
    keyed = kept.select(id_col, F.sha2(F.col(text_col), 256).alias("_key"))
    groups = (
        keyed.groupBy("_key")
        .agg(F.min(id_col).alias(f"first_{id_col}"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, "_key").select(id_col, f"first_{id_col}", "group_size")


def review_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose text exactly repeats another review's text under a different id."""
    return duplicate_texts(read_table(spark, data_dir, "reviews"))


_CLASSIC_TOKENS_SQL = r"""
docs AS (
    SELECT review_id AS doc_id, hotel_id, rating,
           string_split(trim(lower(regexp_replace(review, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')), ' '), ' ') AS toks
    FROM reviews WHERE review IS NOT NULL
),
tokens AS (
    SELECT doc_id, hotel_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS term,
           CAST(len(toks) AS INTEGER) AS num_terms_in_doc
    FROM docs
),
tf AS (
    SELECT doc_id, hotel_id, term, count(*) AS count, num_terms_in_doc, count(*) / num_terms_in_doc AS tf
    FROM tokens GROUP BY doc_id, hotel_id, term, num_terms_in_doc
),
dfreq AS (SELECT term, count(*) AS num_docs_with_term FROM tf GROUP BY term),
vocab AS (
    SELECT CAST(row_number() OVER (ORDER BY num_docs_with_term DESC, term) AS INTEGER) AS rank, term, num_docs_with_term
    FROM dfreq ORDER BY num_docs_with_term DESC, term LIMIT 100
),
idf AS (SELECT term, num_docs_with_term, ln((SELECT count(*) FROM reviews) / num_docs_with_term) AS idf FROM vocab),
long AS (SELECT tf.doc_id, tf.hotel_id, tf.term, tf.tf * idf.idf AS tf_idf FROM tf JOIN idf USING (term))
"""

# Reference SQL (DuckDB) of the classic-token stages, one statement per result.
REVIEW_TOKENS_SQL = "WITH" + _CLASSIC_TOKENS_SQL + "SELECT doc_id, position, term, num_terms_in_doc FROM tokens"
REVIEW_TERM_FREQUENCY_SQL = "WITH" + _CLASSIC_TOKENS_SQL + "SELECT doc_id, term, count, num_terms_in_doc, tf FROM tf"
REVIEW_DOCUMENT_FREQUENCY_SQL = (
    "WITH" + _CLASSIC_TOKENS_SQL + "SELECT term, num_docs_with_term, (SELECT count(*) FROM reviews) AS num_docs FROM dfreq"
)
REVIEW_VOCABULARY_SQL = "WITH" + _CLASSIC_TOKENS_SQL + "SELECT rank, term, num_docs_with_term FROM vocab"
REVIEW_IDF_SQL = "WITH" + _CLASSIC_TOKENS_SQL + "SELECT term, num_docs_with_term, idf FROM idf"
REVIEW_TFIDF_LONG_SQL = "WITH" + _CLASSIC_TOKENS_SQL + "SELECT doc_id, term, tf_idf FROM long"
REVIEW_TOP_TERMS_BY_HOTEL_SQL = (
    "WITH"
    + _CLASSIC_TOKENS_SQL
    + """,
scores AS (SELECT hotel_id, term, sum(tf_idf) AS score FROM long GROUP BY hotel_id, term),
ranked AS (SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY score DESC, term) AS INTEGER) AS rank,
                  term, score FROM scores)
SELECT hotel_id, rank, term, score FROM ranked WHERE rank <= 10"""
)
REVIEW_DUPLICATE_TEXTS_SQL = """
WITH r AS (SELECT review_id, review FROM reviews WHERE review IS NOT NULL AND review <> ''),
g AS (SELECT review, min(review_id) AS first_review_id, count(*) AS group_size FROM r GROUP BY review HAVING count(*) >= 2)
SELECT r.review_id, g.first_review_id, g.group_size FROM r JOIN g USING (review)
"""
REVIEW_TFIDF_UNICODE_SQL = """
WITH docs AS (
    SELECT review_id AS doc_id, regexp_extract_all(lower(review), '[\\p{L}\\p{M}\\p{Nd}]+') AS toks
    FROM reviews WHERE review IS NOT NULL
),
tokens AS (SELECT doc_id, unnest(toks) AS term, len(toks) AS n FROM docs),
tf AS (SELECT doc_id, term, count(*) / any_value(n) AS tf FROM tokens GROUP BY doc_id, term),
dfreq AS (SELECT term, count(*) AS num_docs_with_term FROM tf GROUP BY term),
vocab AS (SELECT term, num_docs_with_term FROM dfreq ORDER BY num_docs_with_term DESC, term LIMIT 100),
idf AS (SELECT term, ln((SELECT count(*) FROM reviews) / num_docs_with_term) AS idf FROM vocab)
SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS tf_idf FROM tf JOIN idf USING (term)
"""


def tfidf_vectors(result: T.Tfidf, carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, *carry, vector)``: each document with a vocabulary term as a dense ``array<double>`` in rank order.

    A document gathers at most one entry per vocabulary term, so each group is
    bounded by the vocabulary size.
    """
    ranked = result.long.join(F.broadcast(result.vocab.select("term", "rank")), "term")
    entries = ranked.groupBy("doc_id", *carry).agg(F.map_from_entries(F.collect_list(F.struct("rank", "tf_idf"))).alias("_m"))
    size = F.lit(VOCAB_SIZE)
    return entries.select(
        "doc_id", *carry,
        F.transform(F.sequence(F.lit(1), size), lambda r: F.coalesce(F.element_at(F.col("_m"), r), F.lit(0.0))).alias("vector"),
    )


def review_similar_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Near-duplicate reviews: pairs whose TF-IDF vectors are within ``threshold`` cosine distance, by banded hashing."""
    vecs = tfidf_vectors(T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE, passes=2))
    return banded_self_join(vecs, "doc_id", "vector", threshold).select("doc_id_a", "doc_id_b", "distance")


def review_near_duplicate_groups(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Groups of reviews joined by chains of near duplicates: ``review_id, group_id, group_size``; a review on its own is its own group."""
    docs = documents(spark, data_dir)
    vecs = tfidf_vectors(T.tfidf(docs, vocab_size=VOCAB_SIZE, passes=2))
    groups = materialize(banded_groups(vecs, "doc_id", "vector", threshold), "review-groups")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    found = groups.join(sizes, "group_id").select("doc_id", "group_id", "group_size")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        F.col("doc_id").alias("review_id"), F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )


def review_rating_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept least-squares weights of the star rating on the 100 TF-IDF weights.

    Each review is one vector, and their products are added up in Arrow batches.
    """
    result = T.tfidf(documents(spark, data_dir), vocab_size=VOCAB_SIZE, carry=["rating"], passes=3)
    vocab = result.vocab.select("rank", "term").collect()
    d = len(vocab)
    rows = tfidf_vectors(result, ["rating"]).select(F.concat("vector", F.array(F.col("rating").cast("double"))).alias("z"))
    sums = gram(rows, "z").get(0, np.zeros((VOCAB_SIZE + 1, VOCAB_SIZE + 1)))
    w = solve_normal_equations(sums[:d, :d], sums[:d, -1])
    terms = {r["rank"] - 1: r["term"] for r in vocab}
    return spark.createDataFrame([(terms[i], float(w[i])) for i in range(d)], "term string, weight double")


def review_csv_read(spark: SparkSession, csv_path: str) -> DataFrame:
    """Reviews read back from quoted CSV by header names, every column as text."""
    return read_header_csv(spark, csv_path).select("review_id", "review")
