"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, rounds: int | None = None) -> DataFrame:
    """``node, component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round links a node's larger neighbours to its smallest, then its
    smaller ones, until every component is a star around its smallest node.
    The rounds grow with the logarithm of the longest path. After a given number
    of ``rounds``, nodes with one component are connected, but large components
    may still be in parts.
    """
    edges = work.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, done = None, 0
    while done != rounds:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        stars = small.select("a", F.col("m").alias("b")).unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        redrawn = work.store(stars.distinct())
        work.drop(edges)
        edges = redrawn
        done += 1
        if rounds:
            continue
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), "b"))
    return ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
