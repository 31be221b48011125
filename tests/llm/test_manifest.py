"""The dataset manifest against a plain recomputation of the whole tree; all rows are made up for the test."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest


def joined(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_levels(nodes):
    """All levels of a tree, from its leaves to the node left."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    """The other nodes of each run on the way up, and whether they stand before."""
    for level in levels[:-1]:
        start = at // 8 * 8
        yield level[start:at], level[at + 1 : start + 8]
        at //= 8


def expected(rows):
    """``{row number: (subroot, root, proof, folded)}`` for rows ``(id, lang, leaf, found)`` with different leaves."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0], r[2])) for lang in langs]
    trees = [tree_levels([r[2] for r in group]) for group in groups]
    top = tree_levels([t[-1][0] for t in trees])
    out = {}
    for k, (group, tree) in enumerate(zip(groups, trees, strict=True)):
        for at, (_, _, leaf, found) in enumerate(group):
            proof, folded = [], found
            for before, after in itertools.chain(siblings(tree, at), siblings(top, k)):
                proof += before + after
                folded = joined([*before, folded, *after])
            out[leaf] = (tree[-1][0], top[-1][0], joined(proof), folded)
    return out


@pytest.mark.parametrize("sizes", [{"en": 1300, "de": 513, None: 9, "": 1, "é": 64}, {"en": 1}, {str(k): 2 for k in range(600)}])
def test_equals_the_whole_tree(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        for i in range(n):
            leaf = joined([str(lang), str(i)])
            rows.append((7 * i % 5000 if i else None, lang, leaf, leaf if i % 3 else joined([leaf])))
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, found string").withColumns({"pos": F.lit(1), "root": F.lit("x")})
    got = manifest.prove(table.repartition(5)).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256, r.folded_root) == want[r.leaf]
        assert r.verified == (r.folded_root == r.root)
    assert sum(not r.verified for r in got) == sum(leaf != found for _, _, leaf, found in rows)


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "en", "a", "a")] * 20, "doc_id long, lang string, leaf string, found string")
    got = manifest.prove(table).collect()
    assert len(got) == 20 and all(r.verified for r in got)
    assert manifest.prove(table.limit(0)).count() == 0


def test_row_digest_tells_values_apart(spark):
    row = spark.sql("select 'é' as a, cast(null as string) as b, 12L as n").select(
        manifest.row_digest(F.col("a"), F.col("b"), F.col("n")).alias("d")
    ).first()
    assert row.d == hashlib.sha256("2:é-2:12".encode()).hexdigest()
