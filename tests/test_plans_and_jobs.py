"""Physical plans stay JVM-side without cartesian products; jobs validate and store idempotently."""

from __future__ import annotations

import os

import pytest

from trisketch.functions.hashing import HashRow
from trisketch.plans import graph_queries as gq
from trisketch.plans import stream_queries as sq

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

PLANNED = [
    gq.triangle_count,
    gq.triangle_report,
    gq.triangle_estimate_sweep,
    gq.exact_triangles_by_color,
    gq.triangles_by_color_triple,
    gq.graph_profile,
    gq.dataset_triangle_report,
    sq.stream_report,
    sq.stream_report_by_config,
    sq.sketch_accuracy_sweep,
    sq.running_f2_by_batch,
    sq.top_k_item_frequencies,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANNED, ids=lambda q: q.__name__)
def test_plans_have_no_python_or_cartesian_nodes(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    for node in BAD_NODES:
        assert node not in plan, f"{node} in plan of {query.__name__}"


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = sq.range_filter(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<batch_id:bigint,line_no:int,line:string>" in plan
    profile = gq.graph_profile(spark, os.path.join(data_dir, "sf0.001"))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in _plan(profile)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no bigint, value string")


def test_estimate_job_matches_its_parts(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    job = gq.triangle_estimate_job(spark, base, out_dir=scratch_dir).collect()[0]
    assert job.color_median == gq.median_estimate(spark, base).collect()[0].triangles
    assert job.bucket_estimate == gq.bucket_estimate(spark, base).collect()[0].estimate
    assert job.n_edges == gq.edge_count(spark, base).collect()[0].n_edges
    assert (job.colors, job.repeats) == (4, 5)


def test_colour_triple_methods_agree_on_the_graph(spark, data_dir):
    from trisketch.operators.graph import canonical_edges
    from trisketch.operators.triangles import triangles_by_color_triple

    simple = canonical_edges(spark.read.parquet(os.path.join(data_dir, "sf0.001", "graph_edges.parquet")))
    row = HashRow(0, 3319, 7703)
    listing = sorted(triangles_by_color_triple(simple, 3, row).collect())
    replicated = sorted(triangles_by_color_triple(simple, 3, row, method="replicated").collect())
    assert listing == replicated


def test_stored_edges_keep_dataset_names_as_text_and_one_copy_a_run(spark, scratch_dir):
    # Made-up file paths whose datasets look like numbers.
    rows = [("graphs/007/part-00000.txt", 1, "1,2"), ("graphs/12/part-00000.txt", 1, "3,4")]
    _lines(spark, rows).write.parquet(os.path.join(scratch_dir, "edge_lines.parquet"))
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        stored = gq.edge_file_ingest(spark, scratch_dir, out_dir=out)
        assert sorted((r.dataset, r.src, r.dst) for r in stored.collect()) == [("007", 1, 2), ("12", 3, 4)]
    for run in os.listdir(os.path.join(out, "edges")):
        if run.startswith("run="):
            assert spark.read.parquet(os.path.join(out, "edges", run)).count() == 2
