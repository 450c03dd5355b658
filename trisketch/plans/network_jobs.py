"""Statistics of networks given as raw edges: their size, parts, clustering and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.common import materialize
from trisketch.operators.components import connected_components
from trisketch.operators.graph import stored_graph
from trisketch.operators.triangles import list_triangles, vertex_clustering, vertex_degrees


def dataset_network_statistics(edges: DataFrame) -> DataFrame:
    """One row per dataset of ``edges`` (``dataset, src, dst``), each of which is a graph of its own.

    ``(dataset, n_vertices, n_edges, largest_component, triangles, closed_share,
    avg_clustering)``, where ``closed_share`` is the share of all pairs of
    neighbours that are linked and ``avg_clustering`` the mean of that share over
    the vertices, 0 for those with one neighbour. All datasets are worked out
    together. A dataset of self-loops has no vertices; its shares are NULL.
    """
    simple = stored_graph(edges, by=["dataset"])
    pairs = F.col("degree").cast("decimal(20,0)") * (F.col("degree") - 1) / 2
    statistics = vertex_clustering(simple, ["dataset"]).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        (F.sum("degree") / 2).cast("bigint").alias("n_edges"),
        (F.sum("triangles") / 3).cast("bigint").alias("triangles"),
        F.try_divide(F.sum("triangles").cast("double"), F.sum(pairs).cast("double")).alias("closed_share"),
        F.avg(F.coalesce("clustering", F.lit(0.0))).alias("avg_clustering"),
    )
    parts = connected_components(simple, ["dataset"]).groupBy("dataset", "component").agg(F.count(F.lit(1)).alias("_n"))
    largest = parts.groupBy("dataset").agg(F.max("_n").alias("largest_component"))
    every = edges.select("dataset").distinct()
    joined = every.join(statistics, "dataset", "left").join(largest, "dataset", "left")
    whole = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_vertices", "n_edges", "largest_component", "triangles")}
    return joined.withColumns(whole).select(
        "dataset", "n_vertices", "n_edges", "largest_component", "triangles", "closed_share", "avg_clustering"
    )


def triangle_count_by_degree_bucket(simple: DataFrame) -> DataFrame:
    """``(min_degree, n_vertices, neighbor_pairs, triangles)`` for each degree range that holds a vertex.

    Ranges double: 1, 2 to 3, 4 to 7 and so on, named by their lower end. A
    triangle counts in the range of its highest degree. ``neighbor_pairs`` are
    the pairs of neighbours of the range's vertices.
    """
    degrees = materialize(vertex_degrees(simple))
    # The lower end of a degree's range as a power of two.
    ranges = degrees.select("vertex", (F.length(F.bin("degree")) - 1).cast("byte").alias("range"))
    found = list_triangles(simple, degrees=degrees, corner=ranges.toDF("x", "range_x"))
    # Triangles over one edge are counted together, so no more rows than edges in each range look up their ends.
    counted = found.groupBy("y", "z", "range_x").agg(F.count(F.lit(1)).alias("_t"))
    for end in ("y", "z"):
        counted = counted.join(ranges.toDF(end, f"range_{end}"), end)
    largest = F.greatest("range_x", "range_y", "range_z").alias("range")
    nothing = F.lit(0).cast("bigint")
    pairs = (F.col("degree") * (F.col("degree") - 1) / 2).cast("bigint").alias("_p")
    vertices = degrees.select((F.length(F.bin("degree")) - 1).cast("byte").alias("range"), F.lit(1).alias("_v"), pairs, nothing.alias("_t"))
    rows = vertices.unionByName(counted.select(largest, F.lit(0).alias("_v"), nothing.alias("_p"), "_t"))
    min_degree = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("range").cast("int")).alias("min_degree")
    return rows.groupBy(min_degree).agg(
        F.sum("_v").alias("n_vertices"), F.sum("_p").alias("neighbor_pairs"), F.sum("_t").alias("triangles")
    )


def triangle_closure_by_year(links: DataFrame) -> DataFrame:
    """``(year, new_links, closed_triangles)`` for each year in which a link of ``links`` (``src, dst, year``) starts.

    A link starts in the first year given for it, in either direction. A
    triangle closes in the year when the last of its three links starts.
    """
    pairs = links.where("src <> dst").groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
    simple = materialize(pairs.agg(F.min("year").alias("year")))
    closed = F.greatest("year_xy", "year_xz", "year_yz").alias("year")
    closures = list_triangles(simple, carry=["year"]).select(closed, F.lit(0).alias("_link"), F.lit(1).alias("_closed"))
    events = simple.select("year", F.lit(1).alias("_link"), F.lit(0).alias("_closed")).unionByName(closures)
    return events.groupBy("year").agg(F.sum("_link").alias("new_links"), F.sum("_closed").alias("closed_triangles"))
