"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets that are similar enough must share shingles among their first ones in
any fixed order, so only such prefixes are joined. The order puts rare shingles
first. A document whose prefix holds common shingles would meet many others
there; it takes a longer prefix and must share correspondingly more of it (its
``matches``), whichever promises the least work.

Large groups of near copies would still give all their pairs. But a group only
has to hang together: for every shared shingle, a document has a few hubs, chosen at
random, and first it is compared with the likeliest of all its hubs. Documents linked
that way need no comparison among each other, and only pairs across components
go through the full join; one of each pair is then outside the component that
holds the shingle's smallest id, usually the large one. Equal sets count as one
document throughout. So every link between components is found, and the
components are exact.

Full sets are large, so few documents should need theirs. A sketch of each set
has the parity of its shingles in ``SKETCH_BITS`` classes. Two sketches differ in
at most as many bits as the sets differ in shingles, so pairs whose sketches
differ in more than similar sets can are left out before verification. Shingles
carry a sketch folded to half its size, which leaves out most pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bloom import KeyFilter, keys_seen
from quarry.llm.groups import with_group
from quarry.llm.word_arrays import mixed, shingle_documents, words
from quarry.operators.components import connected_components
from quarry.session import discard, materialize
from quarry.sources.tables import read_table

#: Common shingles known to every task, the most frequent first. Others sort before them and count as rare.
COMMON = 1_000_000
#: Shingles counted together before only the repeated ones are passed on.
COUNTED_TOGETHER = 2_000_000
MOST_MATCHES = 3
SKETCH_BITS = 512
#: Hubs that each document is compared with at first.
HUBS = 6
#: Entries before its own, of the same shingle, among which a document finds hubs.
NEIGHBOURS = 16
#: Columns of a sketch of half the size.
FOLD = [f"fold_{i}" for i in range(SKETCH_BITS // 128)]


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some documents at a time: their distinct shingles, sorted, and where each document's begin."""
    for batch in words(texts):
        hashes, document, _ = shingle_documents(batch, width)
        order = np.lexsort((hashes, document))
        hashes, document = hashes[order], document[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
        yield batch.rows, hashes[new], np.searchsorted(document[new], np.arange(len(batch.counts) + 1))


def common_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``COMMON`` most frequent shingles, ascending, and in how many documents each was counted.

    Tasks count all documents but pass on only what repeats among some thousand
    of them. The counts order shingles and estimate costs; no result depends on them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], ["key", "n"])

        for batch in batches:
            for _, hashes, _ in _sets(batch.column(0), width):
                held.append(hashes)
                if sum(map(len, held)) >= COUNTED_TOGETHER:
                    yield repeated()
        yield repeated()

    counts = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    table = counts.orderBy(F.desc("n"), "key").limit(COMMON).toArrow()
    keys, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, same, matches, prefix, sketch`` for ``docs`` (``doc_id, text``).

    ``same`` is a 128-bit digest of the set. ``prefix`` has the rarest
    shingles, as many as ``MOST_MATCHES`` matches may need. ``sketch`` has the
    parities, 64 in a number.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs.select("text"), width))

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        likely = np.zeros(1 << 22, bool)
        likely[common & np.uint64(len(likely) - 1)] = True
        for batch in batches:
            for rows, hashes, first in _sets(batch.column(1), width):
                sizes = np.diff(first)
                document = np.repeat(np.arange(len(sizes)), sizes)
                known = np.zeros(len(hashes), np.int64)
                maybe = np.flatnonzero(likely[hashes & np.uint64(len(likely) - 1)])
                if len(common):
                    at = np.minimum(np.searchsorted(common, hashes[maybe]), len(common) - 1)
                    known[maybe] = np.where(common[at] == hashes[maybe], counts[at], 0)
                running = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(k)))]) for k in (1, 2)]
                same = np.stack([r[first[1:]] - r[first[:-1]] for r in running], axis=1)
                digests = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer(np.arange(0, 16 * len(sizes) + 1, 16, np.int32)), pa.py_buffer(np.ascontiguousarray(same)),
                ])
                classes = document * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64)
                odd = np.bincount(classes, minlength=len(sizes) * SKETCH_BITS) & 1
                sketches = np.packbits(odd.astype(bool)).view(np.int64)
                order = np.lexsort((hashes, known, document))
                hashes, known = hashes[order], known[order]
                base = sizes + (-percent * sizes // 100)  # the size less the least overlap, rounded up
                ends = [np.minimum(base + k, sizes) for k in range(1, MOST_MATCHES + 1)]
                cost = np.concatenate([[0], np.cumsum(known)])
                # At most met / k documents can share k of the prefix; comparing two takes their sizes.
                met = np.stack([cost[first[:-1] + end] - cost[first[:-1]] for end in ends])
                work = met + met / np.arange(1, MOST_MATCHES + 1)[:, None] * sizes
                matches = np.argmin(work, axis=0) + 1
                took = np.arange(len(hashes)) - np.repeat(first[:-1], sizes) < np.repeat(ends[-1], sizes)
                offsets = np.concatenate([[0], np.cumsum(ends[-1])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(rows.start, len(sizes)), pa.array(sizes), digests, pa.array(matches),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[took].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (SKETCH_BITS // 64)), pa.array(sketches)),
                ], ["doc_id", "n_shingles", "same", "matches", "prefix", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        of_texts, "doc_id long, n_shingles long, same binary, matches long, prefix array<long>, sketch array<long>"
    )


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    return F.ceil(percent * (a + b) / F.lit(100.0 + percent) - 1e-9)


def _sketch_difference(a: str, b: str) -> Column:
    """Bits in which two sketches differ."""
    parts = [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64)]
    return sum(parts[1:], parts[0])


def _folded(sketch: str) -> list[Column]:
    """A sketch of half the size, with the parities of twice as large classes."""
    return [F.get(sketch, F.lit(i)).bitwiseXOR(F.get(sketch, F.lit(i + len(FOLD)))).alias(name) for i, name in enumerate(FOLD)]


def _most_difference(a: Column, b: Column, percent: int) -> Column:
    """Shingles that only one of two similar sets of these sizes can have."""
    return a + b - 2 * _least_overlap(a, b, percent)


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose sets are similar enough. Only documents of these pairs get their full sets."""
    pairs = materialize(pairs, "candidates")
    wanted = keys_seen(pairs.select("a").union(pairs.select("b")).distinct(), times=1)
    sets = materialize(shingle_sets(docs, width, wanted), "shingle-sets")
    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    joined = joined.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    joined = joined.select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    links = materialize(joined.filter(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("a", "b"), "links")
    discard(pairs, sets)
    return links


def shingle_sets(docs: DataFrame, width: int, wanted: KeyFilter) -> DataFrame:
    """``doc_id, shingles`` for the ``docs`` (``doc_id, text``) with wanted ids."""

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.test(batch.column(0).to_numpy())))
            for rows, hashes, first in _sets(batch.column(1), width):
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(rows.start, len(lists)), lists], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(of_texts, "doc_id long, shingles array<long>")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    A document's set holds its distinct runs of ``width`` words, or its whole
    sequence when it has fewer. Two documents link when their intersection is at
    least ``percent`` % of their union. ``component_id`` is the smallest id that
    links lead to. Null texts and texts without words have an empty set, link
    with nothing and are their own component. Rows that repeat an id should hold
    the same text; they get the same result. Other columns are not read.
    """
    prefixed = materialize(prefixes(docs.select("doc_id", "text"), width, percent), "prefixes")
    found = materialize(prefixed.select("doc_id", "n_shingles", "same"), "sets")
    classes = materialize(
        prefixed.filter("n_shingles > 0 and doc_id is not null").groupBy("same").agg(
            F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"), F.min("matches").alias("matches"),
            F.min_by("prefix", "doc_id").alias("prefix"), F.min_by("sketch", "doc_id").alias("sketch"),
        ), "set-classes",
    )
    discard(prefixed)
    entries = classes.select("doc_id", "n", "matches", *_folded("sketch"), "prefix")
    entries = entries.select("doc_id", "n", "matches", *FOLD, F.posexplode("prefix").alias("at", "shingle"))
    entries = entries.filter(keys_seen(entries.select("shingle"), times=2)("shingle"))
    # What two documents can have in common from a shared shingle on.
    entries = materialize(entries.withColumn("rest", F.col("n") - F.col("at")), "prefix-entries")
    sketches = materialize(classes.select("doc_id", "sketch"), "sketches")
    discard(classes)
    one_each = docs.select("doc_id", "text").filter("doc_id is not null")

    links = _similar(_to_hubs(entries, sketches, percent), one_each, width, percent)
    members = materialize(connected_components(links), "hub-components")
    placed = entries.join(members.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "doc_id")), "placed")
    discard(entries, members)
    ends = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_ = materialize(placed.join(ends.drop("high"), "shingle"), "open-entries")
    discard(placed)
    more = _similar(_across(open_, sketches, percent), one_each, width, percent)
    components = connected_components(links.union(more)).withColumnRenamed("node", "doc_id")
    # Only the first document of each set has a component here; the others get it as the smallest id of their set.
    rows = materialize(found.join(components, "doc_id", "left"), "named-sets")
    discard(open_, sketches, links, more, found)
    smallest = with_group(rows.filter("n_shingles > 0"), "same", "doc_id", component_id=("min", F.coalesce("component", "doc_id")))
    return smallest.select("doc_id", "n_shingles", "component_id").union(
        rows.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
    )


def _fits(n: str, rest: str, other_n: str, other_rest: str, percent: int) -> Column:
    """Whether two sets can still have enough in common from a shared shingle on."""
    return F.least(rest, other_rest) >= _least_overlap(F.col(n), F.col(other_n), percent)


def _meet(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each entry with the first one of its shingle and with those just before it; gives the pairs that may be similar."""
    held = np.zeros((3 + 1 + len(FOLD), 0), np.int64)
    for batch in batches:
        new_from = held.shape[1]
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if rows.shape[1] == new_from:
            continue
        at = np.arange(rows.shape[1])
        begins = np.diff(rows[0], prepend=rows[0][0]) != 0
        start = np.maximum.accumulate(np.where(begins, at, 0))
        one = np.tile(at[new_from:], NEIGHBOURS + 1)
        other = np.concatenate([start[new_from:], *[np.maximum(at - k, start)[new_from:] for k in range(1, NEIGHBOURS + 1)]])
        (_, a, n, rest), (_, b, m, other_rest) = rows[:4, one], rows[:4, other]
        least = np.ceil(percent * (n + m) / (100.0 + percent) - 1e-9).astype(np.int64)
        apart = np.bitwise_count(rows[4:, one] ^ rows[4:, other]).sum(0, dtype=np.int64)
        near = (a != b) & (np.minimum(rest, other_rest) >= least) & (apart <= n + m - 2 * least)
        yield pa.RecordBatch.from_arrays([pa.array(c[near]) for c in (a, b, n, m)], ["a", "b", "n", "other"])
        held = rows[:, sorted({int(start[-1]), *range(max(int(start[-1]), len(at) - NEIGHBOURS), len(at))})]


def _to_hubs(entries: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a, b``) of each document and the ``HUBS`` likeliest hubs of its shingles.

    The entries of a shingle are dealt in a random order by ranges, so a frequent
    one is spread over tasks, and each stretch has a first entry of its own.
    """
    drawn = entries.select("shingle", F.xxhash64("doc_id", "shingle").alias("draw"), "doc_id", "n", "rest", *FOLD)
    ranged = drawn.repartitionByRange("shingle", "draw").sortWithinPartitions("shingle", "draw").drop("draw")
    pairs = ranged.mapInArrow(partial(_meet, percent), "a long, b long, n long, other long").distinct()
    pairs = _close(pairs, sketches, percent)
    likeliest = F.slice(F.array_sort(F.collect_set(F.struct("apart", "b"))), 1, HUBS)
    return pairs.groupBy("a").agg(likeliest.alias("hubs")).select("a", F.explode("hubs.b").alias("b"))


def _close(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b`` of sizes ``n, other``) that their whole sketches leave, with the bits ``apart``."""
    pairs = pairs.join(sketches.toDF("a", "of_a"), "a").join(sketches.toDF("b", "of_b"), "b").withColumn("apart", _sketch_difference("of_a", "of_b"))
    return pairs.filter(F.col("apart") <= _most_difference(F.col("n"), F.col("other"), percent)).drop("of_a", "of_b")


def _across(entries: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a, b``) of documents in different components that share enough of their prefixes."""
    x, y = entries.filter("component > low").alias("x"), entries.alias("y")
    first = F.struct("x.n", "x.doc_id") > F.struct("y.n", "y.doc_id")

    def of(name: str, larger: bool) -> Column:
        """A column of the larger or the smaller set of a pair."""
        return F.when(first, F.col(f"x.{name}" if larger else f"y.{name}")).otherwise(F.col(f"y.{name}" if larger else f"x.{name}"))

    n, small, matches = F.greatest("x.n", "y.n"), F.least("x.n", "y.n"), of("matches", True)
    apart = sum(F.bit_count(F.col(f"x.{f}").bitwiseXOR(F.col(f"y.{f}"))) for f in FOLD)
    # A pair with both outside the first component is taken from its larger set.
    joined = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                    & (first | (F.col("y.component") == F.col("y.low"))) & (100 * small >= percent * n)
                    & (apart <= _most_difference(n, small, percent))
                    & (of("at", True) < n + matches - F.ceil(percent * n / 100.0 - 1e-9))
                    & (of("at", False) < small + matches - _least_overlap(small, small, percent)))
    # Small sets may be similar with fewer common shingles than the prefix asks for.
    needed = F.least(matches, _least_overlap(n, small, percent))
    pairs = joined.groupBy(of("doc_id", True).alias("a"), of("doc_id", False).alias("b")).agg(
        F.max(n).alias("n"), F.max(small).alias("other"), F.count("*").alias("shared"), F.first(needed).alias("matches"), F.max(_fits("x.n", "x.rest", "y.n", "y.rest", percent)).alias("fits")
    ).filter("fits and shared >= matches")
    return _close(pairs.select("a", "b", "n", "other"), sketches, percent).select("a", "b")


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document that names its component; same columns. Documents without words stay."""
    others = near_duplicates(docs, width, percent).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document: 3-word shingles, 90 % similar."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)
