"""Clustering, components, trusses and network jobs: hand-worked graphs and brute force on random ones."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from trisketch.operators.common import discard, materialize_by
from trisketch.operators.components import connected_components
from trisketch.operators.graph import canonical_edges
from trisketch.operators.triangles import list_triangles, triangle_count, vertex_clustering
from trisketch.plans import graph_queries as gq
from trisketch.plans import network_jobs as nj


def _simple(spark, pairs):
    return canonical_edges(spark.createDataFrame(pairs, "src bigint, dst bigint"))


def _neighbours(pairs):
    near = {}
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    return near


def _random_pairs(seed: int, vertices: int, edges: int):
    rng = random.Random(seed)
    pairs = [(rng.randrange(-5, vertices), rng.randrange(-5, vertices)) for _ in range(edges)]
    return pairs + [(b, a) for a, b in pairs[::7]] + pairs[::5] + [(0, v) for v in range(vertices)] + [(None, 1), (3, None), (4, 4)]


def _truss(pairs):
    """Truss numbers by peeling: an edge that too few triangles hold leaves with the number reached so far."""
    near, k, found = _neighbours(pairs), 2, {}
    left = {(a, b) for a in near for b in near[a] if a < b}
    while left:
        weak = [(a, b) for a, b in left if len(near[a] & near[b]) < k - 1]
        for a, b in weak:
            found[a, b] = k
            left.remove((a, b))
            near[a].remove(b)
            near[b].remove(a)
        k += not weak
    return found


def _clique(*vertices):
    return list(itertools.combinations(vertices, 2))


def test_clustering_equals_brute_force(spark):
    pairs = _random_pairs(4, 80, 500) + [(900, 901)]
    near, simple = _neighbours(pairs), _simple(spark, pairs)
    expected = {}
    for x, others in near.items():
        closed = sum(b in near[a] for a, b in itertools.combinations(others, 2))
        expected[x] = (len(others), closed, closed / (len(others) * (len(others) - 1) / 2) if len(others) > 1 else None)
    rows = vertex_clustering(simple).collect()
    assert {r.vertex: (r.degree, r.triangles, pytest.approx(r.clustering)) for r in rows} == expected and len(rows) == len(expected)
    assert sum(r.triangles for r in rows) == 3 * triangle_count(simple).first().triangles
    assert vertex_clustering(_simple(spark, [])).count() == 0


def test_carried_columns_belong_to_their_edges(spark):
    simple = _simple(spark, _random_pairs(5, 40, 300)).selectExpr("u", "v", "concat(u, '-', v) AS name")
    rows = list_triangles(simple, carry=["name"]).collect()
    assert rows
    for r in rows:
        assert r.name_xy == "-".join(map(str, sorted((r.x, r.y)))) and r.name_xz == "-".join(map(str, sorted((r.x, r.z))))
        assert r.name_yz == f"{r.y}-{r.z}" and r.y < r.z


def test_components_of_a_long_path_and_of_several_graphs(spark):
    rng = random.Random(6)
    order = rng.sample(range(400), 400)
    path = list(zip(order, order[1:]))
    cut = [p for k, p in enumerate(path) if k not in (100, 101, 250)]
    rows = [("path", *p) for p in path] + [("cut", *p) for p in cut] + [("hub", -9, v) for v in range(50)] + [(None, 1, 2)]
    simple = canonical_edges(spark.createDataFrame(rows, "dataset string, src bigint, dst bigint"), by=["dataset"])
    found = {(r.dataset, r.vertex): r.component for r in connected_components(simple.where("dataset IS NOT NULL"), ["dataset"]).collect()}
    expected = {("path", v): 0 for v in order} | {("hub", v): -9 for v in (-9, *range(50))}
    for part in (order[:101], order[102:251], order[251:]):
        expected |= {("cut", v): min(part) for v in part}
    assert found == expected
    assert connected_components(_simple(spark, [(1, 1)])).count() == 0


def test_dataset_statistics_by_hand(spark):
    # Two parts: a triangle with a tail, and one link. The vertices have 2, 2, 3, 1, 1 and 1 neighbours.
    rows = [("two", *p) for p in [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (8, 9), (9, 9)]] + [("loops", 5, 5), ("line", 1, 2), ("line", 2, 3)]
    found = {r[0]: tuple(r[1:]) for r in nj.dataset_network_statistics(spark.createDataFrame(rows, "dataset string, src bigint, dst bigint")).collect()}
    assert found == {
        "two": (6, 5, 4, 1, pytest.approx(3 / 5), pytest.approx((1 + 1 + 1 / 3) / 6)),
        "loops": (0, 0, 0, 0, None, None),
        "line": (3, 2, 3, 0, 0.0, 0.0),
    }


def test_triangles_close_with_their_last_link(spark):
    # The links of 1, 2 and 3 start in 2001, 2003 and 2002; 4 joins them in 2005 by two links.
    rows = [(1, 2, 2004), (2, 1, 2001), (2, 3, 2003), (3, 1, 2002), (1, 3, 2009), (4, 1, 2005), (2, 4, 2005), (7, 7, 1990), (8, 9, 2006)]
    found = nj.triangle_closure_by_year(spark.createDataFrame(rows, "src bigint, dst bigint, year bigint")).collect()
    assert sorted(map(tuple, found)) == [(2001, 1, 0), (2002, 1, 0), (2003, 1, 1), (2005, 2, 1), (2006, 1, 0)]


def test_largest_components_of_the_stored_datasets(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = gq.dataset_network_statistics(spark, base, out_dir=scratch_dir).collect()
    edges = gq.edge_file_ingest(spark, base).collect()
    for r in rows:
        near = _neighbours([(e.src, e.dst) for e in edges if e.dataset == r.dataset])
        left, largest = set(near), 0
        while left:
            part, edge = set(), {next(iter(left))}
            while edge:
                part |= edge
                edge = set().union(*(near[v] for v in edge)) - part
            left -= part
            largest = max(largest, len(part))
        assert (r.n_vertices, r.largest_component) == (len(near), largest)
    assert spark.read.parquet(scratch_dir).count() == len(rows) == 4


def test_tables_stored_by_a_key_are_not_shuffled_for_joins_on_it(spark):
    links = spark.range(500).selectExpr("id % 50 AS edge", "id AS one")
    stored = materialize_by(links, "edge")
    joined = stored.join(spark.range(40).selectExpr("id AS edge").hint("merge"), "edge")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # the other side only
    assert joined.count() == 400
    discard(stored)
    assert not os.path.exists(stored._stored_at) and not spark.catalog.tableExists(stored._stored_as)
