"""Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

Rows are leaves of a binary hash tree, one tree a group, and the roots of the
groups are leaves of a last tree. Of a tree's levels only every ``EVERY``-th is
stored. A proof needs the others too: they are computed again from the stored
nodes below them, one aligned subtree at a time, and not kept.

A node's digest is the SHA-256 of its children's digests, concatenated as
lowercase hex text. The last node of a level may have one child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.llm.storage import Workspace, whole_rows

#: Levels from one stored level to the next. A subtree between them has up to 2**EVERY stored nodes.
EVERY = 4


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to, given the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _parents(nodes: Column) -> Column:
    count = F.size(nodes)
    pairs = F.sequence(F.lit(0), F.shiftright(count - 1, 1))
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _subtree(nodes: Column, height: Column) -> Column:
    """All levels of the subtree over ``nodes``, up to ``height`` levels above them."""
    steps = F.slice(F.sequence(F.lit(1), F.lit(EVERY)), F.lit(1), height)
    return F.aggregate(steps, F.array(nodes), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _steps(levels: Column, at: Column, height: Column) -> Column:
    """The siblings of node ``at`` of the lowest level on its way up a subtree."""

    def step(level: Column) -> Column:
        nodes, place = F.get(levels, level), F.call_function("shiftright", at, level)
        odd = place % 2 == 1
        left = F.when(odd, F.get(nodes, place - 1)).otherwise("")
        right = F.when(odd, F.lit("")).otherwise(F.coalesce(F.get(nodes, place + 1), F.lit("")))
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(F.sequence(F.lit(0), F.lit(EVERY - 1)), F.lit(1), height), step)


def _numbered(leaves: DataFrame, keys: list[str], work: Workspace) -> DataFrame:
    """``tree, place, height, node, row``: leaves numbered from 0 in the order of ``keys`` within their tree.

    ``height`` is the number of levels above. The leaves are range-partitioned,
    so a tree with most of the rows is spread over many tasks, and the counts of
    earlier partitions give each leaf its place.
    """
    in_order = leaves.repartitionByRange("tree", *keys).sortWithinPartitions("tree", *keys)
    # This id is the number of the partition, followed by 33 bits for the place in it.
    ranged = work.store(in_order.select("tree", "node", "row", F.monotonically_increasing_id().alias("id")))
    ranged = ranged.withColumn("part", F.shiftright("id", 33))
    counts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("tree").alias("of"),
        F.col("part").alias("from"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("n").over(whole).alias("members"),
    )
    height = F.when(F.col("members") > 1, F.length(F.bin(F.col("members") - 1))).otherwise(0)
    placed = ranged.join(offsets, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("from")))
    return work.store(placed.select("tree", (F.col("id") + F.col("offset")).alias("place"), height.alias("height"), "node", "row"))


def _subtrees(level: DataFrame) -> DataFrame:
    """The nodes of a stored level, in order, by the aligned subtree that they lie in."""
    members = F.array_sort(F.collect_list(F.struct(*[c for c in level.columns if c not in ("tree", "height")])))
    block = F.shiftright("place", EVERY).alias("block")
    found = level.groupBy("tree", "height", block).agg(members.alias("members"))
    return found.withColumn("up", F.least("height", F.lit(EVERY)))


def _build(leaves: DataFrame, work: Workspace) -> list[DataFrame]:
    """The stored levels of all trees, from the leaves up to the roots."""
    levels = [leaves]
    for _ in range(0, leaves.agg(F.max("height")).first()[0] or 1, EVERY):
        below = _subtrees(levels[-1])
        top = F.get(F.element_at(_subtree(F.col("members.node"), F.col("up")), -1), F.lit(0))
        levels.append(work.store(below.select("tree", F.col("block").alias("place"), (F.col("height") - F.col("up")).alias("height"), top.alias("node"))))
    return levels


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``row, leaf, subroot, root, proof`` of every leaf, given these (but for ``row``) of the ``roots`` of all trees.

    Proofs are handed down from each stored level to the next, so that only
    nodes of one subtree meet and no tree's size matters.
    """
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        upper = above.select(F.col("tree").alias("of"), F.col("place").alias("from"), "subroot", "root", "proof")
        joined = _subtrees(level).join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("from")))
        whole = joined.withColumn("levels", _subtree(F.col("members.node"), F.col("up")))
        nodes = whole.select("tree", "up", "levels", "subroot", "root", "proof", F.posexplode("members").alias("at", "member"))
        proof = F.concat(_steps(F.col("levels"), F.col("at"), F.col("up")), "proof").alias("proof")
        above = nodes.select("tree", "member.*", "subroot", "root", proof)
    return above


def prove(rows: DataFrame, leaf: Column, group: Column, order: list[Column]) -> DataFrame:
    """Build the manifest of ``rows`` and return each row with its proof.

    ``leaf`` is the digest of a row, ``group`` names its tree, and leaves lie in
    the order of ``order`` within their tree; nulls come first, and texts are
    compared byte by byte. The trees' roots are ordered by ``group``. Rows equal
    in ``order`` are ordered by digest, so repeated rows each get a leaf, and
    the root depends on neither their number of files nor their places.

    Returns ``row`` (all columns of ``rows``, so that no name can clash),
    ``leaf``, ``subroot`` (of its tree), ``root`` (of the dataset) and
    ``proof``: the siblings on the way from the leaf to the root, each level as
    ``left`` and ``right``, empty where there is none. An empty table has no
    proofs. Pass keys and digests rather than texts, since rows are shuffled.
    """
    work = Workspace(rows.sparkSession)
    keys = [f"k{i}" for i in range(len(order))]
    leaves = rows.select(
        group.alias("tree"),
        *[c.alias(k) for k, c in zip(keys, order, strict=True)],
        leaf.alias("node"),
        whole_rows(rows).alias("row"),
        F.monotonically_increasing_id().alias("tie"),
    )
    trees = _build(_numbered(work.store(leaves), [*keys, "node", "tie"], work), work)
    tops = trees[-1].select(F.lit(0).alias("tree"), "node", F.struct("tree", "node").alias("row"))
    last = _build(_numbered(tops, ["row"], work), work)
    nothing = F.array().cast("array<struct<left string, right string>>")
    top = last[-1].select("tree", F.lit("").alias("subroot"), F.col("node").alias("root"), nothing.alias("proof"))
    roots = _prove(last, top).select("row.tree", F.col("row.node").alias("subroot"), "root", "proof")
    return _prove(trees, roots).select("row", F.col("node").alias("leaf"), "subroot", "root", "proof")
