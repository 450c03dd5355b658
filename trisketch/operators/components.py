"""Connected components of one graph, or of many graphs at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.common import discard, materialize


def connected_components(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, vertex, component)``: every vertex with the smallest id that it is connected to.

    ``simple`` holds ``(*by, u, v)`` with ``u < v``, one graph for each ``by``.

    Links are redrawn until each component is a star around its smallest
    vertex. A round first hands a vertex's larger neighbours over to the
    smallest one around it, then does the same with its smaller neighbours. No
    link is lost on the way, and the rounds grow with the logarithm of the
    longest path, not with the path. Each round is stored before the next.
    """
    keys = list(by)
    near, far = [*keys, "u"], [*keys, "v"]
    links, seen = materialize(simple.select(*keys, "u", "v").distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        flipped = links.select(*keys, F.col("v").alias("u"), F.col("u").alias("v"))
        lowest = links.unionByName(flipped).groupBy(near).agg(F.min(F.least("u", "v")).alias("low"))
        # The smallest vertex around u takes over the neighbours of u that are larger than u.
        handed = links.join(lowest, near).select(*keys, F.col("low").alias("u"), "v").distinct()
        lowest = handed.groupBy(far).agg(F.min("u").alias("low"))
        around = handed.join(lowest, far)
        moved = around.where("u > low").select(*keys, F.col("low").alias("u"), F.col("u").alias("v"))
        redrawn = materialize(moved.unionByName(around.select(*keys, F.col("low").alias("u"), "v")).distinct())
        discard(links)
        links = redrawn
    centres = links.select(*keys, F.col("u").alias("vertex"), F.col("u").alias("component")).distinct()
    return centres.unionByName(links.select(*keys, F.col("v").alias("vertex"), F.col("u").alias("component")))
