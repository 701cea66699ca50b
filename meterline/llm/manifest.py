"""A Merkle manifest of a table: one root digest, and a proof for every row.

Rows are leaves. Each language has a tree over its leaves by doc_id, and a last
tree joins the languages. A node is the digest of up to eight nodes below it.

Trees of any size are worked in superblocks of 4096 neighbouring nodes. A first
pass finds the top of each superblock, and the tops make a table 4096 times
smaller that is worked the same way. On the way back, each superblock's leaves
meet the outer nodes they need, and one task reduces them, joins their proofs
and folds the proofs up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.plans.storage import scratch_path, write_and_read

FANOUT = 8
#: Levels within a superblock, and the nodes it holds at its lowest one.
LEVELS = 4
SUPERBLOCK = FANOUT**LEVELS

#: Sibling digests on the way from a node up to the root, each level's joined: those before the node and those behind it.
_PATH = "path array<struct<before string, after string>>"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


# Leaves -------------------------------------------------------------------
def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its byte count, a colon and its text, or `-` if it is null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


# Positions ----------------------------------------------------------------
def _placed(nodes: DataFrame, tree: str | None, order: list[str]) -> DataFrame:
    """Number the nodes of each tree in order: adds start (which tells the trees apart, in their order), pos and size.

    Rows are dealt by ranges of (tree, order) and sorted within; a row's place
    is its place within its range after the rows of all ranges before, so no
    task sees more than one range.
    """
    spark, keys = nodes.sparkSession, [*([tree] if tree else []), *order]
    ranged = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    ranged = write_and_read(ranged, scratch_path(spark, "manifest-order"))
    ranged = ranged.withColumns({"part": F.shiftright("at", 33), "within": F.col("at").bitwiseAND(F.lit((1 << 33) - 1))}).drop("at")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    parts = ranged.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    by = F.col(tree).alias("of") if tree else F.lit(0).alias("of")
    pieces = (ranged.groupBy("part", by).agg(F.min("within").alias("first"), F.count("*").alias("rows"))
              .join(F.broadcast(parts), "part").withColumn("first", F.col("before") + F.col("first")))
    trees = pieces.groupBy(F.col("of").alias("same")).agg(F.min("first").alias("start"), F.sum("rows").alias("size"))
    pieces = pieces.join(trees, F.col("of").eqNullSafe(F.col("same"))).select(F.col("part").alias("of_part"), "of", "before", "start", "size")
    own = F.col("of").eqNullSafe(F.col(tree)) if tree else F.lit(True)
    return (ranged.join(pieces, (F.col("part") == F.col("of_part")) & own)
            .withColumn("pos", F.col("before") + F.col("within") - F.col("start")).drop("part", "of_part", "of", "within", "before"))


# Trees --------------------------------------------------------------------
def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock level by level; `size` is that of its whole tree."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[dict]:
    """Siblings of the lowest level's node `at` on its way to the top."""
    path = []
    for level in levels[:-1]:
        first = at - at % FANOUT
        path.append({"before": "".join(level[first:at]), "after": "".join(level[at + 1 : first + FANOUT])})
        at //= FANOUT
    return path


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each superblock, as nodes of a smaller tree of the same start."""
    def top(group: pd.DataFrame) -> pd.DataFrame:
        group, size = group.sort_values("pos"), int(group["size"].iloc[0])
        return pd.DataFrame({"start": [group["start"].iloc[0]], "pos": [group["pos"].iloc[0] // SUPERBLOCK], "size": [-(-size // SUPERBLOCK)],
                             "digest": [_levels(group["digest"].tolist(), size)[-1][0]]})

    blocks = nodes.select("start", F.floor(F.col("pos") / SUPERBLOCK).alias("block"), "pos", "size", "digest")
    return blocks.groupBy("start", "block").applyInPandas(top, "start long, pos long, size long, digest string")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes from the given ones up to the one top of each tree."""
    spark, tables = nodes.sparkSession, [nodes]
    while tables[-1].agg(F.max("size")).first()[0] not in (None, 1):
        tables.append(write_and_read(_tops(tables[-1]), scratch_path(spark, "manifest-nodes")))
    return tables


def _exchange(nodes: DataFrame, outer: DataFrame, work, schema: str) -> DataFrame:
    """Bring the nodes of each superblock together with the outer nodes of its top, for `work(nodes, levels, top)`."""
    def meet(own: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("pos")
        return work(own, _levels(own["digest"].tolist(), int(own["size"].iloc[0])), tops.iloc[0])

    block = F.floor(F.col("pos") / SUPERBLOCK)
    return (nodes.withColumn("block", block).groupBy("start", "block")
            .cogroup(outer.withColumnRenamed("pos", "block").groupBy("start", "block")).applyInPandas(meet, schema))


def _paths(own: pd.DataFrame, levels: list[list[str]], top: pd.Series) -> pd.DataFrame:
    """Path to the root of each node of a superblock."""
    outer = [dict(before=step["before"], after=step["after"]) for step in top["path"]]
    return pd.DataFrame({"start": own["start"], "pos": own["pos"], "path": [_siblings(levels, at) + outer for at in range(len(own))],
                         "subroot": top["subroot"], "root": top["root"]})


def _prove(own: pd.DataFrame, levels: list[list[str]], top: pd.Series) -> pd.DataFrame:
    """Proof of each leaf of a superblock, and the root that the leaf as received folds up to."""
    outer, proofs, folded = list(top["path"]), [], []
    for at, node in enumerate(own["received"]):
        path = _siblings(levels, at) + outer
        proofs.append(_digest("".join(step["before"] + step["after"] for step in path)))
        for step in path:
            node = _digest(step["before"] + node + step["after"])
        folded.append(node)
    return pd.DataFrame({"doc_id": own["doc_id"], "leaf": own["digest"], "subroot": top["subroot"], "root": top["root"], "proof_sha256": proofs, "folded_root": folded})


def _descend(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Paths of the nodes of the first table, from those of the trees' tops."""
    for nodes in reversed(tables[:-1]):
        paths = _exchange(nodes, tops, _paths, f"start long, pos long, {_PATH}, subroot string, root string")
        tops = write_and_read(paths, scratch_path(nodes.sparkSession, "manifest-paths"))
    return tops


def prove_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Digest all documents into one root, and check the texts that a receiver got against it.

    Reads doc_id, source, lang, n_chars, text and the column that `received`
    names; other columns are ignored. Returns one row per input row: doc_id,
    leaf (digest of the row), subroot (of its language), root, proof_sha256
    (digest of the sibling digests between leaf and root), folded_root (what the
    row with the received text gives with those siblings) and verified (whether
    that is the root). Null values have a digest of their own; rows without a
    language form a tree, before all others. Rows without an id come first in
    theirs, and rows that share an id go by their digest.
    """
    spark, rest = docs.sparkSession, [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), leaf_digest(*rest, F.col("text")).alias("digest"), leaf_digest(*rest, F.col(received)).alias("received"))
    leaves = _placed(write_and_read(leaves, scratch_path(spark, "manifest-leaves")), "lang", ["doc_id", "digest"])
    trees = _climb(write_and_read(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), scratch_path(spark, "manifest-nodes")))
    subroots = write_and_read(_placed(trees[-1].select(F.col("start").alias("tree"), "digest"), None, ["tree"]), scratch_path(spark, "manifest-nodes"))
    top = _climb(subroots)
    root = top[-1].select("start", "pos", F.array().cast(_PATH.split(" ", 1)[1]).alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = _descend(top, root).drop("start", "subroot").join(subroots, "pos").select(F.col("tree").alias("start"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root")
    schema = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proven = _exchange(trees[0], _descend(trees[1:], tops), _prove, schema)
    return proven.withColumns({"doc_id": F.col("doc_id").cast(docs.schema["doc_id"].dataType), "verified": F.col("folded_root") == F.col("root")})
