"""Triangle counting: small known graphs, brute force on random graphs, and estimator laws."""

from __future__ import annotations

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from trisketch.functions.hashing import HashRow
from trisketch.operators import triangles
from trisketch.operators.graph import canonical_edges, color_triple_edges, stored_graph, vertex_colors
from trisketch.operators.triangles import (
    bucket_estimate,
    color_estimate,
    exact_triangles_by_color,
    list_triangles,
    median_estimate,
    triangle_count,
    triangle_trials,
    triangles_by_bucket,
    triangles_by_color,
    triangles_by_color_triple,
)

ROWS = [
    HashRow(0, 1237, 4001, 2741, 811),
    HashRow(1, 5651, 97, 6553, 3067),
    HashRow(2, 3319, 7703, 977, 5209),
    HashRow(3, 7013, 2459, 4483, 1601),
    HashRow(4, 419, 6007, 7717, 7349),
]

K6 = [(a, b) for a, b in itertools.combinations(range(1, 7), 2)]
SMALL_GRAPHS = {
    "path": ([(1, 2), (2, 3), (3, 4)], 0),
    "triangle": ([(1, 2), (2, 3), (3, 1)], 1),
    "dirty": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3)], 1),
    "bowtie": ([(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (3, 5)], 2),
    "k6": (K6, 20),
    "k33": ([(a, b) for a in (1, 2, 3) for b in (4, 5, 6)], 0),
    "wheel": ([(0, i) for i in range(1, 1001)] + [(i, i % 1000 + 1) for i in range(1, 1001)], 1000),
    "aliased": ([(1, 8192), (8192, 16383), (1, 16383)], 1),
    "large_ids": ([(2000000000, 2000000001), (2000000001, 2000000002), (2000000000, 2000000002)], 1),
    "negative": ([(-6, 1), (1, 2), (-6, 2)], 1),
}


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _brute(pairs):
    adj = {}
    for a, b in pairs:
        if a is None or b is None or a == b:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    count = 0
    for x in adj:
        for y in adj[x]:
            if y > x:
                count += sum(1 for z in adj[x] & adj[y] if z > y)
    return count


@pytest.mark.parametrize("name", sorted(SMALL_GRAPHS))
def test_small_graphs(spark, name):
    pairs, expected = SMALL_GRAPHS[name]
    simple = canonical_edges(_edges(spark, pairs))
    assert triangle_count(simple).collect()[0].triangles == expected
    assert exact_triangles_by_color(simple, 3, ROWS[0]).collect()[0].triangles == expected
    assert color_estimate(simple, 1, ROWS[0]).collect()[0].estimate == expected
    assert bucket_estimate(simple, 1).collect()[0].estimate == expected
    assert list_triangles(simple).count() == expected


def test_empty_graph_gives_zero(spark):
    simple = canonical_edges(spark.createDataFrame([], "src bigint, dst bigint"))
    assert triangle_count(simple).collect()[0].triangles == 0
    assert color_estimate(simple, 4, ROWS[0]).collect()[0].estimate == 0
    assert bucket_estimate(simple, 4).collect()[0].estimate == 0
    trials = triangle_trials(simple, 4, ROWS)
    assert sorted((r.trial, r.estimate) for r in trials.collect()) == [(t, 0) for t in range(5)]
    assert median_estimate(trials).collect()[0].triangles == 0


def test_k6_colour_triples_by_hand(spark):
    # Colour x -> x mod 2 style check: with row (a=1, b=0) and C=2 colours are x mod 2 for small ids.
    row = HashRow(0, 1, 0)
    simple = canonical_edges(_edges(spark, K6))
    colours = {r.vertex: r.color for r in vertex_colors(simple, 2, row.a, row.b).collect()}
    assert colours == {v: v % 2 for v in range(1, 7)}
    triples = {(r.c1, r.c2, r.c3): r.triangles for r in triangles_by_color_triple(simple, 2, row).collect()}
    # Three odd and three even vertices: 1 odd-only, 9 with two odd, 9 with two even, 1 even-only.
    assert triples == {(0, 0, 0): 1, (0, 0, 1): 9, (0, 1, 1): 9, (1, 1, 1): 1}
    replicated = {
        (r.c1, r.c2, r.c3): r.triangles
        for r in triangles_by_color_triple(simple, 2, row, method="replicated").collect()
    }
    assert replicated == triples
    per_colour = {r.color: r.triangles for r in triangles_by_color(simple, 2, row).collect()}
    assert per_colour == {0: 1, 1: 1}
    assert color_estimate(simple, 2, row).collect()[0].estimate == 8


def test_aliased_ids_share_a_colour(spark):
    simple = canonical_edges(_edges(spark, SMALL_GRAPHS["aliased"][0]))
    for c in (2, 3, 4, 7):
        assert color_estimate(simple, c, ROWS[0]).collect()[0].estimate == c * c


def test_colour_triple_edges_give_c_copies(spark):
    simple = canonical_edges(_edges(spark, K6))
    rows = color_triple_edges(simple, 3, ROWS[0].a, ROWS[0].b).collect()
    assert len(rows) == 3 * len(K6)
    for r in rows:
        assert r.c1 <= r.c2 <= r.c3


def test_median_of_even_trials_truncates(spark):
    trials = spark.createDataFrame([(0, 9), (1, 18)], "trial int, estimate bigint")
    assert median_estimate(trials).collect()[0].triangles == 13


def test_grouped_counts_keep_groups_without_triangles(spark):
    simple = canonical_edges(_edges(spark, SMALL_GRAPHS["wheel"][0]))
    per_bucket = {r.bucket: r.triangles for r in triangles_by_bucket(simple, 4).collect()}
    assert set(per_bucket) == {0, 1, 2, 3}
    assert all(v >= 0 for v in per_bucket.values())


edge_lists = st.lists(
    st.tuples(st.integers(min_value=-3, max_value=25), st.integers(min_value=-3, max_value=25)),
    min_size=0,
    max_size=120,
)


@settings(max_examples=12, deadline=None)
@given(pairs=edge_lists, seed=st.integers(min_value=0, max_value=10_000))
def test_exact_count_equals_brute_force_and_ignores_order_and_direction(spark, pairs, seed):
    expected = _brute(pairs)
    rnd = random.Random(seed)
    shuffled = [(b, a) if rnd.random() < 0.5 else (a, b) for a, b in pairs]
    shuffled = shuffled + shuffled[: len(shuffled) // 3]
    rnd.shuffle(shuffled)
    df = _edges(spark, shuffled).repartition(3)
    simple = canonical_edges(df)
    assert triangle_count(simple).collect()[0].triangles == expected
    assert exact_triangles_by_color(simple, 4, ROWS[1]).collect()[0].triangles == expected
    assert color_estimate(simple, 1, ROWS[2]).collect()[0].estimate == expected


def test_brute_force_on_a_dense_random_graph(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(900)] + [(None, 3), (4, None)]
    simple = canonical_edges(spark.createDataFrame(pairs, "src bigint, dst bigint"))
    assert triangle_count(simple).collect()[0].triangles == _brute(pairs)
    # Grouped counting by colour equals brute force on each colour class.
    row = ROWS[3]
    colour = {v: ((row.a * (v % 8191) + row.b) % 8191) % 3 for p in pairs for v in p if v is not None}
    for r in triangles_by_color(simple, 3, row).collect():
        sub = [(a, b) for a, b in pairs if a is not None and b is not None and colour[a] == colour[b] == r.color]
        assert r.triangles == _brute(sub)


def test_open_wedges_are_dropped_before_they_are_shuffled(spark, monkeypatch):
    rnd = random.Random(11)
    pairs = [(rnd.randint(-9, 300), rnd.randint(-9, 300)) for _ in range(6000)] + [(0, v) for v in range(300)]
    simple = canonical_edges(_edges(spark, pairs)).cache()
    monkeypatch.setattr(triangles, "BITMAP_FROM_EDGES", 0)
    wedges = simple.select(F.col("u").alias("y"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(300).cast("bigint"))).alias("z")).where("y < z").distinct()
    kept = triangles._likely_closed(wedges, simple, [], simple.count())
    linked = wedges.join(simple.toDF("y", "z"), ["y", "z"])
    assert linked.exceptAll(kept).isEmpty()
    assert kept.count() - linked.count() < (wedges.count() - linked.count()) / 5
    for ranked in (triangles.VERTEX_GROUPS, 64):  # with 64, many vertices share a group or are ordered by id
        monkeypatch.setattr(triangles, "VERTEX_GROUPS", ranked)
        for bits in (triangles.BITMAP_BITS, 1 << 16):
            monkeypatch.setattr(triangles, "BITMAP_BITS", bits)
            assert triangle_count(simple).first().triangles == _brute(pairs)
        found = {r.part: r.triangles for r in triangle_count(simple.withColumn("part", F.lit("a")), by=["part"]).collect()}
        assert found == {"a": _brute(pairs)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_graph_is_not_shuffled_to_close_triangles(spark, monkeypatch):
    rnd = random.Random(12)
    pairs = [(rnd.randint(0, 90), rnd.randint(0, 90)) for _ in range(1500)]
    monkeypatch.setattr(triangles, "BITMAP_FROM_EDGES", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffles = []
        for simple in (canonical_edges(_edges(spark, pairs)).cache(), stored_graph(_edges(spark, pairs))):
            found = list_triangles(simple)
            assert found.count() == _brute(pairs)
            shuffles.append(_plan(found).count("Exchange hashpartitioning(y"))
        assert shuffles[1] == 1  # the wedges; the edges that close them stay where they are
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_bitmap_of_edges_is_built_where_the_edges_are_stored(spark):
    simple = stored_graph(spark.range(40000).selectExpr("id AS src", "id * 7 + 1 AS dst"))
    kept = triangles._likely_closed(simple.toDF("y", "z"), simple, [], 40000)
    assert kept.count() == simple.count()
    assert "bitmap_construct_agg" in _plan(kept)  # a task sends whole blocks instead of a row for each edge


def test_bitmap_of_edges_drops_nearly_all_open_wedges(spark):
    simple = stored_graph(spark.range(40000).selectExpr("id AS src", "id * 7 + 1 AS dst"))
    unlinked = spark.range(40000).selectExpr("id AS y", "id * 7 + 2 AS z")
    assert triangles._likely_closed(unlinked, simple, [], 40000).count() < 40000 * 0.04


def test_directing_edges_sends_no_row_for_each_vertex(spark):
    simple = canonical_edges(_edges(spark, K6))
    assert "hashpartitioning(vertex" not in _plan(triangles.orient_by_degree(simple))


def test_trials_shuffle_the_edges_once_and_buckets_hash_no_open_wedge(spark):
    simple = stored_graph(_edges(spark, K6))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        trials = _plan(triangle_trials(simple, 4, ROWS)).splitlines()
        buckets = _plan(bucket_estimate(simple, 4)).splitlines()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum("Exchange hashpartitioning(x" in line or "Exchange hashpartitioning(src" in line for line in trials if "Reused" not in line) == 1
    assert not [line for line in buckets if "md5" in line and ("Filter" in line or "Join" in line)]


def test_more_trials_than_one_number_has_bits(spark):
    simple = canonical_edges(_edges(spark, K6))
    rows = [HashRow(i, 1, i) for i in range(70)]  # with 2 colours, odd and even vertices part in every trial
    assert [r.estimate for r in triangle_trials(simple, 2, rows).orderBy("trial").collect()] == [8] * 70


def test_median_keeps_whole_numbers_beyond_double_precision(spark):
    from trisketch.operators.triangles import median_estimate

    def median(*values):
        rows = spark.createDataFrame([(v,) for v in values], "estimate long")
        return median_estimate(rows, "estimate").first().triangles

    assert median(2**53 + 1) == 2**53 + 1
    assert median(2**53 + 5, 0, 2**53 + 1) == 2**53 + 1
    assert median(1, 4) == 2
    assert median() is None


def test_edges_are_dealt_out_before_repeats_are_looked_for(spark):
    plan = _plan(canonical_edges(_edges(spark, K6)))
    assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning(u") :]  # no task holds the edges of its whole file


def test_stored_graph_is_written_small(spark):
    stored = stored_graph(spark.range(40000).selectExpr("id AS src", "id * 7 + 1 AS dst"))
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())


def test_wedges_of_one_bucket_are_joined_by_their_corner_only(spark):
    joins = [line for line in _plan(bucket_estimate(stored_graph(_edges(spark, K6)), 4)).splitlines() if "Join [" in line]
    assert joins and not [line for line in joins if "bucket_x" in line.split("], [")[0]]


def test_large_graphs_are_directed_by_some_of_their_edges(spark, monkeypatch):
    monkeypatch.setattr(triangles, "SIZED_WHOLE", 100, raising=False)
    star = stored_graph(_edges(spark, [(0, leaf) for leaf in range(1, 3000)]))
    directed = triangles.orient_by_degree(star)
    assert [r.dst for r in directed.select("dst").distinct().collect()] == [0]  # a hub still ranks last
    assert "pmod(hash(" in _plan(directed)


def test_edges_are_counted_once_for_a_listing(spark, monkeypatch):
    simple, calls = canonical_edges(_edges(spark, K6)), []
    count = type(simple).count
    monkeypatch.setattr(type(simple), "count", lambda df: calls.append(df) or count(df))
    list_triangles(simple)
    assert len(calls) == 1
