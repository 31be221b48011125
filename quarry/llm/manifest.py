"""A Merkle manifest of a dataset: one root digest, and a proof for every row that it belongs under it.

Each tree (a language, say) holds its rows' digests in id order; runs of
``FAN`` nodes become their common digest until one is left, and the digests
left of all trees are joined in the same way under one root.

No task sees a whole tree. It is cut into superblocks of ``BLOCK`` nodes, each
reduced by one task, and what is left of them is cut again, so every layer is
``BLOCK`` times smaller. On the way back down, each superblock is cogrouped with
the few outer nodes that its rows' proofs need. One pass over the group then
reduces it, joins both parts of every proof and folds each row up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from quarry.session import materialize

#: Nodes that become one, and how often that happens inside a superblock.
FAN, LEVELS = 8, 3
BLOCK = FAN**LEVELS

PROVED = "doc_id {id}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a row: each value as its size in UTF-8, a colon and its text; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: int) -> int:
    """How often the nodes of a tree of this size are joined inside one superblock."""
    count = 0
    while nodes > 1 and count < LEVELS:
        nodes, count = -(-nodes // FAN), count + 1
    return count


def reduce_block(digests: Sequence[str], times: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The digest left of a superblock and, for each level, what stands before and after each node in its run."""
    around = []
    for _ in range(times):
        runs = [digests[i : i + FAN] for i in range(0, len(digests), FAN)]
        around.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
        digests = [digest("".join(run)) for run in runs]
    return digests[0], around


def paths(digests: Sequence[str], times: int) -> Iterator[list[tuple[str, str]]]:
    """For each node of a superblock, its neighbours on the way up."""
    _, around = reduce_block(digests, times)
    for i in range(len(digests)):
        yield [level[i // FAN**k] for k, level in enumerate(around)]


def fold(leaf: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that a leaf leads to along a path."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Written rows with ``pos``, their place in their ``tree``, and ``n``, its size.

    Rows are dealt by ranges of the order; places come from one count per
    range and tree, so a tree with most of the rows is spread over all tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    rows = materialize(rows, "manifest-rows").withColumn("_range", F.shiftright("_at", 33))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    ranges = ranges.select("tree", "_range", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("n"))
    return rows.join(ranges, ["tree", "_range"]).withColumn("pos", F.expr("_at - _first + _before")).drop("_at", "_range", "_first", "_before")


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / BLOCK))


def _top(block: pd.DataFrame) -> pd.DataFrame:
    """What is left of one superblock, a node of the next layer."""
    first, block = block.iloc[0], block.sort_values("pos")
    left, _ = reduce_block([*block["leaf"]], levels(first["n"]))
    return pd.DataFrame({"tree": [first["tree"]], "pos": [first["block"]], "n": [-(-first["n"] // BLOCK)], "leaf": [left]})


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes and those left of them, layer by layer, until every tree has one."""
    layers = [nodes]
    while len(layers) == 1 or (layers[-1].agg(F.max("n")).first()[0] or 1) > 1:
        blocks = _blocks(layers[-1]).select("tree", "block", "pos", "n", "leaf").groupBy("tree", "block")
        layers.append(materialize(blocks.applyInPandas(_top, "tree string, pos long, n long, leaf string"), "manifest-layer"))
    return layers


def _spread(key: tuple, nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Hands the nodes of a superblock the outer nodes of their proofs, with their own neighbours in front."""
    above, nodes = outer.iloc[0], nodes.sort_values("pos")
    own = [*paths([*nodes["leaf"]], levels(nodes["n"].iloc[0]))]
    return nodes.assign(
        before=[[b for b, _ in path] + [*above["before"]] for path in own],
        after=[[a for _, a in path] + [*above["after"]] for path in own],
        subroot=above["subroot"], root=above["root"],
    )


def _prove(key: tuple, rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Reduces a superblock of rows, joins their proofs with the outer nodes and folds every row up to the root."""
    above, rows = outer.iloc[0], rows.sort_values("pos")
    rest = [*zip(above["before"], above["after"], strict=True)]
    own = [path + rest for path in paths([*rows["leaf"]], levels(rows["n"].iloc[0]))]
    folded = [fold(found, path) for found, path in zip(rows["found"], own, strict=True)]
    return pd.DataFrame({
        "doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": above["subroot"], "root": above["root"],
        "proof_sha256": [digest("".join(b + a for b, a in path)) for path in own],
        "folded_root": folded, "verified": [f == above["root"] for f in folded],
    })


def _descend(layers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The nodes of the lowest layer with their whole paths. ``outer`` holds those of the last layer, one per tree."""
    for nodes in layers[-2::-1]:
        schema = StructType([*_blocks(nodes).schema.fields]).add("before", ArrayType(StringType())).add("after", ArrayType(StringType()))
        schema = schema.add("subroot", StringType()).add("root", StringType())
        outer = _blocks(nodes).groupBy("tree", "block").cogroup(outer.groupBy("tree", "pos")).applyInPandas(_spread, schema)
    return outer


def prove(rows: DataFrame, id_col: str = "doc_id", tree_col: str = "lang", leaf_col: str = "leaf", found_col: str = "found") -> DataFrame:
    """Builds the manifest and checks every row against it.

    ``rows`` has a row's id, the tree it belongs to, its digest as listed and
    its digest as found now (see ``row_digest``). Gives one row per input row:
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    ``subroot`` is what is left of its tree, ``proof_sha256`` the digest of all
    neighbours on the way to the root, and ``folded_root`` what the found digest
    leads to with them; it equals ``root`` unless the row was changed.

    Null ids come first and form rows of their own, null trees are the first
    tree, and rows with equal ids are ordered by their digests. An empty table
    gives an empty result. Other columns are not read.
    """
    # A null tree and an empty name must differ, and null comes first.
    tree = F.coalesce(F.concat(F.lit("."), F.col(tree_col).cast("string")), F.lit(""))
    rows = materialize(rows.select(F.col(id_col).alias("doc_id"), tree.alias("tree"), F.col(leaf_col).alias("leaf"), F.col(found_col).alias("found")), "manifest-leaves")
    trees = _layers(_placed(rows, ["doc_id", "leaf", "found"]))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "leaf")
    top = _layers(_placed(subroots, ["of"]))
    none = F.array().cast("array<string>")
    root = top[-1].select("tree", "pos", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"), F.col("leaf").alias("root"))
    outer = _descend(top, root).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("pos"), "before", "after", F.col("leaf").alias("subroot"), "root")
    outer = _descend(trees[1:], outer)
    blocks = _blocks(trees[0]).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "pos")).applyInPandas(_prove, PROVED.format(id=rows.schema["doc_id"].dataType.simpleString()))
