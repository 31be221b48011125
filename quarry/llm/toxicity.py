"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only some toxic texts are confirmed, and the unlabelled texts hold toxic ones
too, so treating those as clean would teach the wrong thing. The risk estimator
used here corrects for this with the share of toxic texts (the class prior):
the risk on clean text is the risk on all text less the toxic part of it, and
is never let below zero, where it could only come from fitting single texts.

Features are word beginnings: which of them a text has, and whether two or four
different words share one. This finds a stem under any ending and behind any
punctuation. The model is fitted on bounded samples (``MAX_TOXIC`` confirmed
and ``MAX_UNLABELLED`` other texts, picked by a hash of their id) and scores
every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.word_arrays import Words, words
from quarry.session import materialize
from quarry.sources.tables import read_table

MAX_TOXIC, MAX_UNLABELLED = 10_000, 20_000
#: Bytes of the word beginnings.
BEGINNINGS = (3, 4, 5, 6, 7, 8, 10)
#: Different words of a text that must share a beginning for each further feature.
SHARED_BY = (1, 2, 4)
CANDIDATES, CHOSEN = 200_000, 4096
#: A chosen beginning is in confirmed toxic texts at least so many times as often as in unlabelled ones.
LEAST_RATIO = 3.0
THRESHOLD = 0.7


def in_training(doc_id: str = "doc_id") -> Column:
    """Two thirds of all ids, the only ones whose labels are learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % 3 != 1


@dataclass
class Model:
    """``keys``: hashes of the chosen word beginnings, ascending. ``weights``: one for each key and ``SHARED_BY``."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for document, feature in features(texts, self.keys):
            total += np.bincount(document, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _beginnings(batch: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for size in BEGINNINGS:
        yield batch.prefixes(size)


def features(texts: pa.Array, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of document and feature number for what the texts have of ``keys``."""
    if not len(keys):
        return
    likely = np.zeros(1 << 18, bool)
    likely[keys & np.uint64(len(likely) - 1)] = True
    for batch in words(texts):
        documents, found = batch.documents, []
        for hashes, word in _beginnings(batch):
            maybe = np.flatnonzero(likely[hashes & np.uint64(len(likely) - 1)])
            at = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
            hit = keys[at] == hashes[maybe]
            found.append(np.stack([documents[word[maybe[hit]]] * len(keys) + at[hit], batch.hashes[word[maybe[hit]]].view(np.int64)]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)[0]
        pair, different = np.unique(pairs, return_counts=True)
        for k, least in enumerate(SHARED_BY):
            own = pair[different >= least]
            yield own // len(keys) + batch.rows.start, own % len(keys) + k * len(keys)


def _texts_with(sample: DataFrame, keys: np.ndarray | None) -> DataFrame:
    """``key, n``: in how many texts of the sample each word beginning occurs; only ``keys`` if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in batches:
            for batch in words(texts.column(0)):
                own = []
                for hashes, word in _beginnings(batch):
                    order = np.lexsort((hashes, documents := batch.documents[word]))
                    hashes, documents = hashes[order], documents[order]
                    new = np.ones(len(hashes), bool)
                    new[1:] = (hashes[1:] != hashes[:-1]) | (documents[1:] != documents[:-1])
                    own.append(hashes[new])
                key, n = np.unique(np.concatenate(own), return_counts=True)
                if keys is not None:
                    known = np.isin(key, keys)
                    key, n = key[known], n[known]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])

    return sample.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _counted(rows: DataFrame) -> dict[int, int]:
    return {r["key"] & 0xFFFFFFFFFFFFFFFF: r["n"] for r in rows.collect()}


def choose_features(sample: DataFrame, n_toxic: int, n_unlabelled: int) -> np.ndarray:
    """Word beginnings that confirmed toxic texts have much more often than unlabelled ones."""
    common = F.col("n") >= max(3, n_toxic // 500)
    toxic = _counted(_texts_with(sample.filter("confirmed"), None).filter(common).orderBy(F.desc("n"), "key").limit(CANDIDATES))
    keys = np.array(sorted(toxic), np.uint64)
    other = _counted(_texts_with(sample.filter("unlabelled"), keys))
    p = np.array([toxic[k] for k in keys.tolist()]) / max(1, n_toxic)
    u = (np.array([other.get(k, 0) for k in keys.tolist()]) + 1.0) / (n_unlabelled + 1)
    gain = p * np.log(np.maximum(p, 1e-12) / u)
    best = np.argsort(np.where(p >= LEAST_RATIO * u, -gain, 0), kind="stable")[:CHOSEN]
    return np.sort(keys[best[p[best] >= LEAST_RATIO * u[best]]])


def fit_non_negative(
    document: np.ndarray, feature: np.ndarray, confirmed: np.ndarray, unlabelled: np.ndarray, width: int, prior: float,
    steps: int = 400, rate: float = 0.05, decay: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with the least non-negative positive-unlabelled logistic risk."""
    n = len(confirmed)
    share_p, share_u = confirmed / max(1, confirmed.sum()), unlabelled / max(1, unlabelled.sum())
    w = np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(document, w[feature], n) + w[-1]
        toxic = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        clean_loss = np.logaddexp(0, z)
        on_clean = share_u @ clean_loss - prior * (share_p @ clean_loss)
        slope_clean = (share_u - prior * share_p) * toxic
        # Below zero the clean risk is an artefact of overfitting: step back from it.
        slope = -slope_clean if on_clean < 0 else slope_clean - prior * share_p * (1 - toxic)
        gradient = np.append(np.bincount(feature, slope[document], width), slope.sum()) + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits a model on ``doc_id, text`` and the labels (``doc_id, toxic``) of the training ids.

    Without a confirmed toxic text, every text scores close to 0.
    """
    labels = labels.filter(in_training()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n_labels, n_toxic = labels.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    prior = min(0.5, n_toxic / n_labels)
    place = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    training = docs.select("doc_id", "text").filter(in_training())
    confirmed = labels.filter((F.col("toxic") == 1) & (place < MAX_TOXIC / n_toxic)).select("doc_id").distinct()
    picked = place < MAX_UNLABELLED / max(1, training.count())
    # At most about MAX_TOXIC ids, whatever the size of the tables.
    sample = training.join(F.broadcast(confirmed.withColumn("listed", F.lit(True))), "doc_id", "left").select(
        "text", F.col("listed").isNotNull().alias("confirmed"), picked.alias("unlabelled")
    )
    sample = materialize(sample.filter("confirmed or unlabelled"), "toxicity-sample")
    n_confirmed, n_unlabelled = sample.agg(F.count_if("confirmed"), F.count_if("unlabelled")).first()
    keys = choose_features(sample, n_confirmed, n_unlabelled)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [*features(batch.column(0), keys)] or [(np.zeros(0, int), np.zeros(0, int))]
            document, feature = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(document, kind="stable")
            parts = np.split(feature[order].astype("<i4"), np.cumsum(np.bincount(document, minlength=batch.num_rows))[:-1])
            lists = pa.array([p.tobytes() for p in parts[: batch.num_rows]], pa.binary())
            yield pa.RecordBatch.from_arrays([lists, batch.column(1), batch.column(2)], ["features", "confirmed", "unlabelled"])

    table = sample.mapInArrow(rows, "features binary, confirmed boolean, unlabelled boolean").toArrow()
    lists = [np.frombuffer(x, "<i4") for x in table["features"].to_pylist()]
    document = np.repeat(np.arange(len(lists)), [*map(len, lists)])
    feature = np.concatenate([*lists, np.zeros(0, "<i4")]).astype(np.int64)
    flags = [table[c].to_numpy().astype(float) for c in ("confirmed", "unlabelled")]
    weights, bias = fit_non_negative(document, feature, *flags, len(keys) * len(SHARED_BY), prior)
    return Model(keys, weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``score``, replaced if it exists: 0 to 1, higher for texts likelier to be toxic.

    Null and empty texts get the score of a text without any of the features. No shuffle.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(add, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; same columns."""
    return score(docs, fit(docs, labels)).filter(F.col("score") < threshold).select(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document, and whether its label was kept out of the training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, read_table(spark, data_dir, "labels")))
    verdict = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", (~in_training()).alias("held_out"), "score", verdict.alias("predicted"))
