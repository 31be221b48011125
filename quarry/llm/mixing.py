"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words. A document is taken
``floor(ratio)`` times for certain, where ``ratio`` is target words over
source words, and once more with a probability equal to the fraction left.
Those inclusion probabilities are moved through the null space of two
constraints, the number of documents and the number of words taken, until each
is 0 or 1. Because no move changes either total, only the landing can miss a
target: it settles the last dozen documents of a source, of all sizes, by the
outcome that comes nearest.

The moves run in blocks of bounded size. A block leaves at most two undecided
documents; these gather in new blocks, level by level, until one block per
source remains and its landing step settles the rest. A level shrinks the
problem by a factor of several hundred, so four levels cover any corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_global_position
from quarry.session import materialize
from quarry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_ROWS = 1000
#: Documents kept for the landing, besides the two that a flight leaves undecided.
LANDING = 10
EPS = 1e-9


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """One row per source: ``source, source_size, rows, target``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, take the weights in turn. A target above ``most_repeats`` times its
    source stops there and the excess goes to the others by weight; only a few
    totals reach the driver in each pass of that resharing.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    placed = with_global_position(sources, [F.col("source").isNull(), F.col("source")], "place")
    table = F.array(*[F.lit(float(w)) for w in weights])
    placed = materialize(
        placed.withColumn("weight", F.get(table, (F.col("place") % len(weights)).cast("int"))).drop("place"),
        "source-weights",
    )
    cap = F.col("source_size") * F.lit(float(most_repeats))
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    budget, rate, full = share * total, 0.0, -1
    while True:
        capped = cap <= F.col("weight") * F.lit(rate)
        n, taken, weight = placed.agg(
            F.count_if(capped), F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if n == full or not weight:
            break
        full, rate = n, max(0.0, budget - (taken or 0.0)) / weight
    return placed.select("source", "source_size", "rows", F.least(cap, F.col("weight") * F.lit(rate)).alias("target"))


def flight(p: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Moves probabilities until at most two are fractional; ``land`` settles all, with some documents kept for it.

    Three undecided units span one direction that keeps both the sum of ``p``
    and the sum of ``p * size``. A random step along it, up or down with the
    odds that keep every expectation, makes one of them 0 or 1.
    """
    p, active = np.where(p < EPS, 0.0, np.where(p > 1 - EPS, 1.0, p)), []
    units = np.flatnonzero((p > 0) & (p < 1))
    kept = np.unique(np.linspace(0, len(units) - 1, LANDING).astype(int)) if land and len(units) else []
    for unit in np.delete(units, kept).tolist():
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = active
        move = (float(size[c] - size[b]), float(size[a] - size[c]), float(size[b] - size[a]))
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min(((1 - p[i]) / m if m > 0 else -p[i] / m) for i, m in zip(active, move, strict=True) if m)
        down = min((p[i] / m if m > 0 else (p[i] - 1) / m) for i, m in zip(active, move, strict=True) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(active, move, strict=True):
            value = p[i] + step * m
            p[i] = 0.0 if value < EPS else 1.0 if value > 1 - EPS else value
        active = [i for i in active if 0 < p[i] < 1]
    if land and len(units):
        last = np.array([*active, *units[kept]])
        outcomes = np.arange(2 ** len(last))[:, None] >> np.arange(len(last)) & 1
        words_off = np.abs(outcomes @ size[last] - p[last] @ size[last])
        documents_off = np.abs(outcomes.sum(axis=1) - p[last].sum())
        p[last] = outcomes[np.lexsort((documents_off, words_off))[0]]
    return p


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    One row per input row. A null text has size 0; a null source is a source
    of its own. Rows repeated with the same id are separate units. Other
    columns of ``docs`` are not read, so their names cannot clash. An empty
    table gives an empty result. The same rows give the same mix however they
    are partitioned: blocks are formed from ids and ordered by size and id.
    """
    units = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")),
        "mix-units",
    )
    return mix_sizes(units, weights, share, most_repeats, seed)


def mix_sizes(units: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float, seed: int) -> DataFrame:
    """``mix`` for rows that already have ``doc_id, source, size``."""
    targets = source_targets(units, weights, share, most_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = materialize(targets.withColumn("ratio", ratio), "mix-sources")
    whole = F.floor(F.col("ratio") + EPS)
    pending = (
        units.alias("u")
        .join(sources.alias("s"), F.col("u.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "u.source", "size", "source_size", "target", whole.cast("long").alias("certain"),
                F.greatest(F.col("ratio") - whole, F.lit(0.0)).alias("p"), "rows")
    )
    most_rows, level, parts = sources.agg(F.max("rows")).first()[0] or 0, 0, []
    while True:
        blocks = F.ceil(F.col("rows") / F.lit(float(BLOCK_ROWS))).cast("long")
        keyed = pending.withColumn("blocks", blocks).withColumn(
            "block", F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed + level)), F.col("blocks"))
        )
        moved = materialize(keyed.groupBy("source", "block").applyInArrow(_mover(seed + level), keyed.schema), "mix-level")
        undecided = (F.col("p") > 0) & (F.col("p") < 1)
        parts.append(moved.filter(~undecided))
        if most_rows <= BLOCK_ROWS:
            break
        # A block leaves two undecided rows at most, and a source with one block none.
        left = F.when(F.col("blocks") > 1, 2 * F.col("blocks")).otherwise(F.lit(1))
        pending = moved.filter(undecided).withColumn("rows", left).drop("blocks", "block")
        most_rows, level = 2 * math.ceil(most_rows / BLOCK_ROWS), level + 1
    done = parts[0]
    for part in parts[1:]:
        done = done.unionByName(part)
    copies = F.col("certain") + F.col("p").cast("long")
    return done.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))


def _mover(seed: int):
    def move(block: pa.Table) -> pa.Table:
        # By size, so that the documents kept for the landing are of all sizes.
        block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
        first = block.slice(0, 1).to_pylist()[0]
        rng = np.random.default_rng([seed, first["block"], block.num_rows])
        p = flight(block["p"].to_numpy(), block["size"].to_numpy(), rng, first["blocks"] <= 1)
        return block.set_column(block.schema.get_field_index("p"), "p", pa.array(p))

    return move


def take(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` (``doc_id, text, source`` and others) as often as the mix takes it.

    The counts come back to the rows by id. Rows that repeat an id share the
    count of one of them.
    """
    counts = mix(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies_taken"))
    joined = docs.alias("d").join(counts.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
    times = F.sequence(F.lit(1), F.col("m.copies_taken").cast("int"))
    return joined.filter(F.col("m.copies_taken") > 0).select("d.*", F.explode(times).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to their weights."""
    return mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")

