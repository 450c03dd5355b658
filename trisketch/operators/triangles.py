"""Triangle counting on the simple undirected graph, exact and estimated.

Every edge points from its lower to its higher ``(degree, id)`` end. Two edges
that leave one vertex form a wedge, and a wedge whose far ends are linked is a
triangle. Every triangle is found exactly once, at its lowest-ranked vertex.
A hub vertex holding a large share of all edges ranks last under this order and
starts few wedges. Edges and wedges
are rows of a few numbers: no shuffle carries a list of neighbours, and none is
gathered anywhere.

All counts may be *grouped*: with ``by`` columns the graph is a disjoint
union of one subgraph per key (a colour, a bucket, a trial, a dataset), and
one plan counts every subgraph at once. Each group with at least one edge
gets a row, with 0 when it holds no triangle.

Estimators from the triangle-counting literature are built on top:

* node colouring (``color_estimate``): keep edges whose ends share a colour,
  count, scale by ``C²``;
* seeded edge partitioning (``bucket_estimate``): count triangles whose three
  edges share a bucket, scale by ``C²``;
* colour triples (``triangles_by_color_triple``): split the exact count by the
  sorted colours of each triangle's vertices.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME, HashRow, color_of, edge_bucket
from trisketch.operators.common import materialize, require
from trisketch.operators.graph import (
    sorted_triple,
    check_buckets,
    check_colors,
    color_triple_edges,
    monochrome_edges,
)


# Groups of vertices whose edges are counted and broadcast to direct the edges.
VERTEX_GROUPS = 1 << 20
# Graphs with more edges than this direct them by the counts of every SIZED_BY-th edge.
SIZED_WHOLE = 1 << 20
SIZED_BY = 16
# Graphs with more edges than this drop open wedges by a bitmap of their edges, of at most BITMAP_BITS (256 MB).
BITMAP_FROM_EDGES = 1 << 19
BITMAP_BITS = 1 << 31
# Bits of one block, as Spark's bitmap functions build it.
BLOCK_BITS = 1 << 15
# Conditions that one whole number holds as bits.
FLAGS = 62


def vertex_degrees(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, vertex, degree)`` for every vertex that ends an edge."""
    ends = simple.select(*by, F.explode(F.array("u", "v")).alias("vertex"))
    return ends.groupBy(*by, "vertex").agg(F.count(F.lit(1)).alias("degree"))


def orient_by_degree(
    simple: DataFrame,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    degrees: DataFrame | None = None,
    edges: int | None = None,
) -> DataFrame:
    """``(*by, src, dst, *carry)``: each simple edge directed from lower to higher ``(degree, id)``, nearly.

    Vertices are hashed into ``VERTEX_GROUPS`` groups, and a vertex ranks by the
    edge ends in its group. Those counts have a fixed size, so they are
    broadcast, and no edge is shuffled for its direction. Groups of no more than
    average size count as 0, that is, their vertices are ordered by id and come
    first. Any order finds the same triangles, and a good one only saves wedges, so in a
    large graph every ``SIZED_BY``-th edge is counted. ``degrees`` are the graph's
    :func:`vertex_degrees` and ``edges`` is the number of its edges, if known already.
    """
    keys = list(by)

    def group(vertex: str) -> Column:
        return F.pmod(F.xxhash64(*keys, vertex), F.lit(VERTEX_GROUPS)).cast("int")

    counted = simple.count() if edges is None else edges
    if degrees is None:
        some = simple
        if counted > SIZED_WHOLE:
            some, counted = simple.where(F.pmod(F.hash(*keys, "v", "u"), F.lit(SIZED_BY)) == 0), counted // SIZED_BY
        ends = some.select(F.explode(F.array(group("u"), group("v"))).alias("_g"), F.lit(1).alias("degree"))
    else:
        ends = degrees.select(group("vertex").alias("_g"), "degree")
    sizes = ends.groupBy("_g").agg(F.sum("degree").alias("_d")).where(F.col("_d") > 2 * counted // VERTEX_GROUPS)
    e = simple.select("*", group("u").alias("_gu"), group("v").alias("_gv"))
    for end in ("u", "v"):
        e = e.join(F.broadcast(sizes.toDF(f"_g{end}", f"_d{end}")), f"_g{end}", "left")
    du, dv = (F.coalesce(d, F.lit(0)) for d in ("_du", "_dv"))
    u_first = (du < dv) | ((du == dv) & (F.col("u") < F.col("v")))
    return e.select(
        *keys,
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
        *carry,
    )


def _likely_closed(wedges: DataFrame, simple: DataFrame, keys: list[str], edges: int) -> DataFrame:
    """``wedges`` without most of those whose far ends ``y`` and ``z`` are not linked.

    Every edge marks two bits of a bitmap, at places hashed from its ends. A
    wedge with a bit that is not marked has no closing edge. The bitmap has about
    12 bits an edge and at most about ``BITMAP_BITS``; a fuller one lets more open
    wedges through, which the closing join then drops.
    """
    # Edges that are stored together mark the same blocks, so a task sends few blocks instead of all its edges.
    parts = int(simple.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-min(12 * edges, BITMAP_BITS) // (2 * BLOCK_BITS * parts))

    def places(first: str, second: str) -> list[Column]:
        part = F.pmod(F.hash(*keys, first, second), F.lit(parts)).cast("bigint")
        hashed = F.xxhash64(*keys, first, second)
        at = F.pmod(hashed, F.lit(blocks * BLOCK_BITS))
        ats = [at.bitwiseAND(BLOCK_BITS - 1), F.shiftright(hashed, 45).bitwiseAND(BLOCK_BITS - 1)]
        return [(part * blocks + F.shiftright(at, 15)).alias("_block"), *[a.alias(f"_at{i}") for i, a in enumerate(ats)]]

    halves = [F.bitmap_construct_agg(f"_at{i}").alias(f"_bits{i}") for i in range(2)]
    marks = simple.select(*places("u", "v")).groupBy("_block").agg(*halves)
    eight_bytes = "transform(sequence(1, 4096, 8), i -> cast(conv(hex(substring(_bits{0}, i, 8)), 16, -10) AS bigint)) AS _words{0}"
    bitmap = marks.selectExpr("_block", *[eight_bytes.format(i) for i in range(2)])

    def marked(i: int) -> Column:
        at = F.col(f"_at{i}")
        word = F.get(f"_words{i}", F.shiftright(at, 6).cast("int"))
        # The first byte of a word is its highest.
        return F.call_function("shiftright", word, at.bitwiseAND(63).bitwiseXOR(56).cast("int")).bitwiseAND(1) == 1

    placed = wedges.select("*", *places("y", "z")).join(F.broadcast(bitmap), "_block")
    return placed.where(marked(0) & marked(1)).select(*wedges.columns)


def list_triangles(
    simple: DataFrame,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    sample: Column | None = None,
    degrees: DataFrame | None = None,
    corner: DataFrame | None = None,
    tell: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Every triangle once, as ``(*by, x, y, z)`` with ``x`` its lowest-ranked vertex and ``y < z``.

    ``simple`` holds distinct ``(*by, u, v)`` with ``u < v`` (see
    ``canonical_edges``). A column ``c`` of ``carry`` comes back once for each
    edge of the triangle, as ``c_xy``, ``c_xz`` and ``c_yz``.

    ``sample`` keeps only some wedges, by their columns ``x, y, z, c_xy`` and
    ``c_xz``. Wedges that it drops are neither shuffled nor closed, so a sampled
    count costs less than the exact one. In graphs of more than
    ``BITMAP_FROM_EDGES`` edges the same holds for most wedges that stay open.

    ``degrees`` are the graph's :func:`vertex_degrees`, if they are known
    already. ``corner`` has a row ``(*by, x, ...)`` for every vertex; what it says
    about ``x`` comes back with each triangle.

    ``tell`` names columns worked out from the same columns as ``sample``. They
    come back instead of these, so that only they are shuffled with a wedge's ends.
    """
    keys = list(by)
    edges = simple.count()
    out = orient_by_degree(simple, keys, carry, degrees, edges)
    one = out.select(*keys, F.col("src").alias("x"), F.col("dst").alias("y"), *[F.col(c).alias(f"{c}_xy") for c in carry])
    two = out.select(*keys, F.col("src").alias("x"), F.col("dst").alias("z"), *[F.col(c).alias(f"{c}_xz") for c in carry])
    known = []
    if corner is not None:
        one = one.join(corner, [*keys, "x"])
        known = [c for c in corner.columns if c not in (*keys, "x")]
    wedges = one.join(two, [*keys, "x"]).where(F.col("y") < F.col("z"))
    if sample is not None:
        wedges = wedges.where(sample)
    first = ["x", "y", "z", *known, *[f"{c}_{e}" for c in carry for e in ("xy", "xz")]]
    if tell is not None:
        first = ["y", "z", *tell]
        wedges = wedges.select(*keys, "y", "z", *[column.alias(name) for name, column in tell.items()])
    if edges > BITMAP_FROM_EDGES:
        wedges = _likely_closed(wedges, simple, keys, edges)
    closing = simple.select(*keys, F.col("u").alias("y"), F.col("v").alias("z"), *[F.col(c).alias(f"{c}_yz") for c in carry])
    found = wedges.join(closing, [*keys, "y", "z"])
    return found.select(*keys, *first, *[f"{c}_yz" for c in carry])


def triangle_count(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact triangles of a simple graph, optionally per group: ``(*by, triangles)``.

    Without ``by`` the result is one row (0 on a graph without triangles);
    with ``by`` it is one row per group with an edge.
    """
    keys = list(by)
    triangles = list_triangles(simple, keys)
    if not keys:
        return triangles.agg(F.count(F.lit(1)).alias("triangles"))
    # Every edge adds 0 to its group, so groups without triangles keep a row.
    counted = triangles.select(*keys, F.lit(1).alias("_t")).unionByName(simple.select(*keys, F.lit(0).alias("_t")))
    return counted.groupBy(*keys).agg(F.sum("_t").alias("triangles"))


def vertex_clustering(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, vertex, degree, triangles, clustering)`` for every vertex that ends an edge.

    ``clustering`` is the share of the vertex's neighbour pairs that are linked,
    NULL for a single neighbour. Each triangle is credited to its three corners
    as it is found, and credits are summed before they are shuffled, so
    triangles are never stored and a hub is one row like any other.
    """
    keys = list(by)

    degrees = materialize(vertex_degrees(simple, keys))
    each = F.explode(F.array("x", "y", "z")).alias("vertex")
    corners = list_triangles(simple, keys, degrees=degrees).select(*keys, each, F.lit(0).alias("degree"), F.lit(1).alias("_t"))
    credits = degrees.withColumn("_t", F.lit(0)).unionByName(corners)
    counted = credits.groupBy(*keys, "vertex").agg(F.sum("degree").alias("degree"), F.sum("_t").alias("triangles"))
    pairs = F.col("degree").cast("double") * (F.col("degree") - 1) / 2
    return counted.withColumn("clustering", F.try_divide(F.col("triangles").cast("double"), pairs))


def triangles_by_color(simple: DataFrame, colors: int, row: HashRow, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(color, triangles)`` inside each single-colour subgraph (colours with an edge)."""
    mono = monochrome_edges(simple, colors, row.a, row.b, p)
    return triangle_count(mono, by=["color"])


def color_estimate(simple: DataFrame, colors: int, row: HashRow, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(estimate)``: C² times the single-colour triangles, in 64 bits; 0 when none."""
    per_color = triangles_by_color(simple, colors, row, p)
    scale = F.lit(colors).cast("bigint") * F.lit(colors).cast("bigint")
    return per_color.agg((F.coalesce(F.sum("triangles"), F.lit(0)).cast("bigint") * scale).alias("estimate"))


def _same_bucket_triangles(simple: DataFrame, buckets: int, seed: int) -> DataFrame:
    """``(bucket, _t)`` of triangles with two edges in one bucket; ``_t`` is 1 if the third is there too, else 0.

    Other wedges are dropped before they are closed. The third edge's bucket is
    worked out for closed wedges only.
    """
    check_buckets(buckets)
    # Never null, so that Spark need not hash each edge once more to look for nulls.
    part = simple.select("u", "v", F.coalesce(edge_bucket("u", "v", buckets, seed), F.lit(0)).alias("bucket"))
    # As a difference, not as an equality that joins by it too: sorting edges by two columns costs more than it saves.
    alike = F.col("bucket_xy").bitwiseXOR(F.col("bucket_xz")) == 0
    found = list_triangles(part, carry=["bucket"], sample=alike, tell={"bucket": F.col("bucket_xy")})
    return found.select("bucket", F.when(edge_bucket("y", "z", buckets, seed) == F.col("bucket"), 1).otherwise(0).alias("_t"))


def triangles_by_bucket(simple: DataFrame, buckets: int, seed: int = 42) -> DataFrame:
    """``(bucket, triangles)``: triangles whose three edges share a seeded bucket."""
    # Every edge adds 0 to its bucket, so buckets without triangles keep a row.
    edges = simple.select(edge_bucket("u", "v", buckets, seed).alias("bucket"), F.lit(0).alias("_t"))
    found = _same_bucket_triangles(simple, buckets, seed)
    return found.unionByName(edges).groupBy("bucket").agg(F.sum("_t").alias("triangles"))


def bucket_estimate(simple: DataFrame, buckets: int, seed: int = 42) -> DataFrame:
    """``(estimate)``: C² times the same-bucket triangles, computed once on the simple graph."""
    scale = F.lit(buckets).cast("bigint") * F.lit(buckets).cast("bigint")
    return _same_bucket_triangles(simple, buckets, seed).agg((F.count_if(F.col("_t") == 1) * scale).alias("estimate"))


def _triple_keys(simple: DataFrame, colors: int, row: HashRow, p: int) -> DataFrame:
    """Sorted colour triples that receive at least one edge copy (at most C(C+1)(C+2)/6)."""
    cu = color_of("u", row.a, row.b, colors, p)
    cv = color_of("v", row.a, row.b, colors, p)
    pairs = simple.select(cu.alias("_cu"), cv.alias("_cv")).distinct()
    rep = pairs.select("_cu", "_cv", F.explode(F.sequence(F.lit(0), F.lit(colors - 1))).alias("_i"))
    c1, c2, c3 = sorted_triple(F.col("_cu"), F.col("_cv"), F.col("_i"))
    return rep.select(c1.alias("c1"), c2.alias("c2"), c3.alias("c3")).distinct()


def triangles_by_color_triple(
    simple: DataFrame,
    colors: int,
    row: HashRow,
    p: int = DEFAULT_PRIME,
    method: str = "listing",
) -> DataFrame:
    """``(c1, c2, c3, triangles)``: triangles assigned to the sorted triple of their colours.

    Every key that receives an edge copy gets a row (0 when no triangle has
    exactly its colours), and the counts sum to the exact triangle count.

    ``method="listing"`` lists each triangle once and groups by its colours;
    ``method="replicated"`` copies every edge to C triple keys, counts the
    triangles of each key's subgraph and keeps those whose colours equal the
    key, the colour-triple partitioning scheme. Both give the same rows; the
    listing form does 1/C of the work.
    """
    check_colors(colors, p)
    keys = _triple_keys(simple, colors, row, p)
    cx, cy, cz = (color_of(w, row.a, row.b, colors, p) for w in ("x", "y", "z"))
    if method == "listing":
        tri = list_triangles(simple, tell={"color": cx})
        cx = F.col("color")
    elif method == "replicated":
        copies = color_triple_edges(simple, colors, row.a, row.b, p).distinct()
        tri = list_triangles(copies, by=["c1", "c2", "c3"])
    else:
        raise ValueError(f"unknown method {method!r}; use 'listing' or 'replicated'")
    t1, t2, t3 = sorted_triple(cx, cy, cz)
    if method == "replicated":
        tri = tri.where((F.col("c1") == t1) & (F.col("c2") == t2) & (F.col("c3") == t3))
        counts = tri.groupBy("c1", "c2", "c3").agg(F.count(F.lit(1)).alias("_n"))
    else:
        counts = tri.groupBy(t1.alias("c1"), t2.alias("c2"), t3.alias("c3")).agg(F.count(F.lit(1)).alias("_n"))
    return keys.join(counts, ["c1", "c2", "c3"], "left").select(
        "c1", "c2", "c3", F.coalesce("_n", F.lit(0)).cast("bigint").alias("triangles")
    )


def exact_triangles_by_color(simple: DataFrame, colors: int, row: HashRow, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(triangles)``: the unscaled sum of the colour-triple counts (the exact count)."""
    per_key = triangles_by_color_triple(simple, colors, row, p)
    return per_key.agg(F.coalesce(F.sum("triangles"), F.lit(0)).cast("bigint").alias("triangles"))


def as_flags(conditions: Sequence[Column], name: str) -> dict[str, Column]:
    """``conditions`` as bits of the whole numbers ``name0``, ``name1`` and so on, ``FLAGS`` in each."""
    bits = [F.when(c, F.lit(1 << i % FLAGS).cast("bigint")).otherwise(F.lit(0).cast("bigint")) for i, c in enumerate(conditions)]
    return {f"{name}{i // FLAGS}": reduce(Column.bitwiseOR, bits[i : i + FLAGS]) for i in range(0, len(bits), FLAGS)}


def shared_flags(names: Iterable[str]) -> dict[str, Column]:
    """The :func:`as_flags` that both edges of a wedge have."""
    return {f: F.col(f"{f}_xy").bitwiseAND(F.col(f"{f}_xz")) for f in names}


def flagged(name: str, i: int) -> Column:
    """Whether condition ``i`` of :func:`as_flags` held."""
    return F.col(f"{name}{i // FLAGS}").bitwiseAND(F.lit(1 << i % FLAGS).cast("bigint")) != 0


def triangle_trials(
    simple: DataFrame,
    colors: int,
    rows: Sequence[HashRow],
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """``(trial, estimate)``: the node-colour estimate once per hash row, all in one plan.

    A trial counts the triangles whose three vertices share its colour. Wedges
    and edges that have one colour in no trial are dropped first. A trial
    without such a triangle still gets a 0 row.
    """
    check_colors(colors, p)
    require(len(rows) >= 1, "need at least one trial")
    alike = as_flags([color_of("u", r.a, r.b, colors, p) == color_of("v", r.a, r.b, colors, p) for r in rows], "alike")
    # An edge with two colours in every trial is part of no triangle that counts.
    part = simple.withColumns(alike).where(reduce(or_, [F.col(f) != 0 for f in alike]))
    both = shared_flags(alike)
    found = list_triangles(part, carry=list(alike), sample=reduce(or_, [f != 0 for f in both.values()]), tell=both)
    counts = found.agg(*[F.count_if(flagged("alike", i)).alias(f"_t{i}") for i in range(len(rows))])
    scale = F.lit(colors).cast("bigint") * F.lit(colors).cast("bigint")
    trials = [F.struct(F.lit(r.row_id).cast("int").alias("trial"), (F.col(f"_t{i}") * scale).alias("estimate")) for i, r in enumerate(rows)]
    return counts.select(F.inline(F.array(*trials)))


def array_median(values: Column) -> Column:
    """Median of an array of whole numbers, halves rounded down, without loss above 2**53; NULL for no values."""
    ordered = F.sort_array(values)
    n = F.size(ordered)
    low = F.get(ordered, F.shiftright(n - 1, 1))
    high = F.get(ordered, F.shiftright(n, 1))
    return low + F.shiftright(high - low, 1)


def exact_median(values: Column) -> Column:
    """:func:`array_median` of a group's values."""
    return array_median(F.collect_list(values))


def median_estimate(trials: DataFrame, column: str = "estimate") -> DataFrame:
    """``(triangles)``: exact median of the trial estimates, truncated toward zero.

    For an even number of trials the middle two are averaged before truncation.
    """
    return trials.agg(exact_median(F.col(column)).cast("bigint").alias("triangles"))
