"""Graph preparation: raw edge records to the simple undirected graph and its partitions.

Raw edge tables are bags of ``(src, dst)`` records that may repeat, reverse,
loop or hold NULL ends. Triangle counting sees the *simple* graph: each
unordered pair of distinct, non-NULL ids once, written ``u < v``.

Colourings, seeded edge buckets and colour-triple replication are pure
column expressions on that edge table, so they pipeline into the same
whole-stage-codegen stage as the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME, color_of, edge_bucket
from trisketch.operators.common import dealt_by, materialize_by, merge_single_rows, require


def check_colors(colors: int, p: int = DEFAULT_PRIME) -> None:
    require(isinstance(colors, int) and colors >= 1, f"number of colours must be >= 1, got {colors}")
    require(colors <= p, f"number of colours must be <= {p}, got {colors}")


def check_buckets(buckets: int) -> None:
    require(isinstance(buckets, int) and buckets >= 1, f"number of buckets must be >= 1, got {buckets}")


def edge_count(edges: DataFrame) -> DataFrame:
    """``(n_edges)``: every input record, including repeats, loops and NULL ends."""
    return edges.agg(F.count(F.lit(1)).cast("bigint").alias("n_edges"))


def canonical_edges(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    by: Sequence[str] = (),
) -> DataFrame:
    """The simple undirected graph ``(*by, u, v)`` with ``u < v``, each pair once.

    NULL ends and self-loops are dropped before the shuffle; the distinct is
    hash-partitioned on the whole pair, so a hub vertex spreads over tasks. Few
    edges repeat, so they are dealt out before repeats are looked for.
    """
    keys = list(by)
    linked = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    pairs = linked.select(*keys, F.least(src, dst).cast("bigint").alias("u"), F.greatest(src, dst).cast("bigint").alias("v"))
    return dealt_by(pairs, *keys, "u", "v").distinct()


def stored_graph(edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()) -> DataFrame:
    """:func:`canonical_edges`, computed once and stored by edge, so that triangles are closed without shuffling it."""
    return materialize_by(canonical_edges(edges, src, dst, by), *by, "u", "v", dealt=True)


def vertex_colors(simple: DataFrame, colors: int, a: int, b: int, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(vertex, color)`` for every vertex ending a simple edge."""
    check_colors(colors, p)
    vertices = simple.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    return vertices.select("vertex", color_of("vertex", a, b, colors, p).alias("color"))


def monochrome_edges(simple: DataFrame, colors: int, a: int, b: int, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(color, u, v)`` for simple edges whose ends share a colour (about m/C of them)."""
    check_colors(colors, p)
    cu = color_of("u", a, b, colors, p)
    cv = color_of("v", a, b, colors, p)
    return simple.where(cu == cv).select(cu.alias("color"), "u", "v")


def edge_buckets(simple: DataFrame, buckets: int, seed: int = 42) -> DataFrame:
    """``(bucket, u, v)``: a seeded hash splits the simple edges into disjoint buckets."""
    check_buckets(buckets)
    return simple.select(edge_bucket("u", "v", buckets, seed).alias("bucket"), "u", "v")


def sorted_triple(x, y, z):
    """``(smallest, middle, largest)`` of three integer columns, as INT columns."""
    lo = F.least(x, y, z)
    hi = F.greatest(x, y, z)
    return lo.cast("int"), (x + y + z - lo - hi).cast("int"), hi.cast("int")


def color_triple_edges(simple: DataFrame, colors: int, a: int, b: int, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(c1, c2, c3, u, v)``: each edge copied to the C sorted colour triples holding its end colours.

    Exactly C rows per edge; a triple reached by two values of ``i`` repeats.
    """
    check_colors(colors, p)
    cu = color_of("u", a, b, colors, p)
    cv = color_of("v", a, b, colors, p)
    rep = simple.select(
        "u", "v", cu.alias("_cu"), cv.alias("_cv"), F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("_i")
    )
    c1, c2, c3 = sorted_triple(F.col("_cu"), F.col("_cv"), F.col("_i"))
    return rep.select(c1.alias("c1"), c2.alias("c2"), c3.alias("c3"), "u", "v")


def color_triple_loads(simple: DataFrame, colors: int, a: int, b: int, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(c1, c2, c3, n_copies)``: edge copies each colour-triple key receives.

    Edges are first counted per colour pair (at most C² groups, partial
    aggregation before the shuffle), and only those counts are replicated.
    """
    check_colors(colors, p)
    cu = color_of("u", a, b, colors, p)
    cv = color_of("v", a, b, colors, p)
    pairs = simple.groupBy(cu.alias("_cu"), cv.alias("_cv")).agg(F.count(F.lit(1)).alias("_n"))
    rep = pairs.select("_cu", "_cv", "_n", F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("_i"))
    c1, c2, c3 = sorted_triple(F.col("_cu"), F.col("_cv"), F.col("_i"))
    return rep.groupBy(c1.alias("c1"), c2.alias("c2"), c3.alias("c3")).agg(
        F.sum("_n").cast("bigint").alias("n_copies")
    )


def graph_profile(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row: records, NULL-ended rows, self-loops, simple edges, duplicates and vertices."""
    s, d = F.col(src), F.col(dst)
    raw = edges.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(s.isNull() | d.isNull()).cast("bigint").alias("n_null"),
        F.count_if(s.isNotNull() & d.isNotNull() & (s == d)).cast("bigint").alias("n_self_loops"),
        F.count_if(s.isNotNull() & d.isNotNull() & (s != d)).cast("bigint").alias("_n_pairs"),
    )
    simple = canonical_edges(edges, src, dst)
    n_simple = simple.agg(F.count(F.lit(1)).cast("bigint").alias("n_simple"))
    n_vertices = (
        simple.select(F.explode(F.array("u", "v")).alias("x"))
        .distinct()
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_vertices"))
    )
    merged = merge_single_rows(raw, n_simple, n_vertices)
    return merged.select(
        "n_rows",
        "n_null",
        "n_self_loops",
        "n_simple",
        (F.col("_n_pairs") - F.col("n_simple")).cast("bigint").alias("n_duplicate"),
        "n_vertices",
    )


def color_class_sizes(simple: DataFrame, colors: int, a: int, b: int, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(color, n_vertices, n_edges)``: how evenly a colouring splits the graph."""
    check_colors(colors, p)
    verts = vertex_colors(simple, colors, a, b, p).groupBy("color").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_vertices")
    )
    mono = monochrome_edges(simple, colors, a, b, p).groupBy("color").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_edges")
    )
    return verts.join(mono, "color", "left").select(
        "color", "n_vertices", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")
    )


def bucket_sizes(simple: DataFrame, buckets: int, seed: int = 42) -> DataFrame:
    """``(bucket, n_edges)`` over buckets holding at least one simple edge."""
    return (
        edge_buckets(simple, buckets, seed)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_edges"))
    )
