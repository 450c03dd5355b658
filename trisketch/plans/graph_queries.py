"""Ready-to-run graph jobs over a folder of tables.

Each function takes a session and the folder holding the tables
(``graph_edges``, ``edge_lines``, ``hash_rows``) and returns a
DataFrame. Parameters default to the job's documented settings and can be
overridden. Jobs that store results write below the session's shared
checkpoint folder and return the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import load_hash_rows
from trisketch.operators import graph as g
from trisketch.operators import triangles as t
from trisketch.operators.truss import truss_numbers
from trisketch.plans import network_jobs as nj
from trisketch.plans import triangle_jobs as tj
from trisketch.sources import edge_files as ef
from trisketch.sources.tables import read_table
from trisketch.streaming.storage import job_folder, read_run, write_run


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "graph_edges")


def _simple(spark: SparkSession, base_dir: str) -> DataFrame:
    # The simple graph is read by several branches of every triangle plan; compute it once.
    return g.stored_graph(_edges(spark, base_dir))


def _rows(spark: SparkSession, base_dir: str, count: int):
    return load_hash_rows(read_table(spark, base_dir, "hash_rows"), count)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "edge_lines")


# --- edge-list files -----------------------------------------------------------


def read_edge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly parsed edges of every dataset without a malformed line."""
    return ef.read_edge_list(_lines(spark, base_dir))


def malformed_edge_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the edge-list lines that are not edges, with a reason."""
    return ef.malformed_edge_lines(_lines(spark, base_dir))


def edge_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines, malformed lines, edges, self-loops and distinct undirected edges."""
    return ef.edge_file_summary(_lines(spark, base_dir))


def edge_file_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every well-formed edge partitioned by dataset, and malformed lines in a quarantine.

    Each run stores a whole table in its own ``edges/run=<id>`` folder, which
    holds every row once, and returns it. Earlier runs are left as they are.
    """
    out = out_dir or job_folder(spark, "edge_file_ingest", os.path.abspath(base_dir))
    lines = _lines(spark, base_dir)
    edges_path = os.path.join(out, "edges")
    edges = ef.well_formed_edges(lines)
    run_id = write_run(edges, edges_path, ("dataset",))
    write_run(ef.malformed_edge_lines(lines), os.path.join(out, "quarantine"))
    return read_run(spark, edges_path, run_id, edges.schema).select("dataset", "path", "line_no", "src", "dst")


def triangle_count_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact triangles of each dataset's graph over its well-formed lines."""
    return tj.triangle_count_by_dataset(ef.well_formed_edges(_lines(spark, base_dir)))


def dataset_triangle_report(
    spark: SparkSession, base_dir: str, colors: int = 4, repeats: int = 5, seed: int = 42
) -> DataFrame:
    """Per dataset: raw edges, colour-median estimate, bucket estimate and exact triangles."""
    tj.check_job(colors, repeats)
    rows = _rows(spark, base_dir, repeats)
    return tj.dataset_triangle_report(ef.well_formed_edges(_lines(spark, base_dir)), rows, colors, seed)


def dataset_network_statistics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Size, largest component, triangles and clustering of each dataset's graph, stored as a table."""
    statistics = nj.dataset_network_statistics(ef.well_formed_edges(_lines(spark, base_dir)))
    out = out_dir or job_folder(spark, "dataset_network_statistics", os.path.abspath(base_dir))
    return read_run(spark, out, write_run(statistics, out), statistics.schema)


def triangle_closure_by_year(spark: SparkSession, base_dir: str, dataset: str = "coauthor-cliques") -> DataFrame:
    """New links and newly closed triangles per year of a dataset whose lines give a year."""
    return nj.triangle_closure_by_year(ef.dated_links(_lines(spark, base_dir), dataset))


# --- graph preparation ----------------------------------------------------------


def edge_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.edge_count(_edges(spark, base_dir))


def canonical_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _simple(spark, base_dir)


def vertex_colors(spark: SparkSession, base_dir: str, colors: int = 4) -> DataFrame:
    r = _rows(spark, base_dir, 1)[0]
    return g.vertex_colors(_simple(spark, base_dir), colors, r.a, r.b)


def monochrome_edges(spark: SparkSession, base_dir: str, colors: int = 4) -> DataFrame:
    r = _rows(spark, base_dir, 1)[0]
    return g.monochrome_edges(_simple(spark, base_dir), colors, r.a, r.b)


def edge_buckets(spark: SparkSession, base_dir: str, buckets: int = 4, seed: int = 42) -> DataFrame:
    return g.edge_buckets(_simple(spark, base_dir), buckets, seed)


def color_triple_edges(spark: SparkSession, base_dir: str, colors: int = 3) -> DataFrame:
    r = _rows(spark, base_dir, 1)[0]
    return g.color_triple_edges(_simple(spark, base_dir), colors, r.a, r.b)


def graph_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.graph_profile(_edges(spark, base_dir))


def color_class_sizes(spark: SparkSession, base_dir: str, colors: int = 4) -> DataFrame:
    r = _rows(spark, base_dir, 1)[0]
    return g.color_class_sizes(_simple(spark, base_dir), colors, r.a, r.b)


def bucket_sizes(spark: SparkSession, base_dir: str, buckets: int = 4, seed: int = 42) -> DataFrame:
    return g.bucket_sizes(_simple(spark, base_dir), buckets, seed)


def color_triple_loads(spark: SparkSession, base_dir: str, colors: int = 3) -> DataFrame:
    r = _rows(spark, base_dir, 1)[0]
    return g.color_triple_loads(_simple(spark, base_dir), colors, r.a, r.b)


# --- clustering ----------------------------------------------------------------


def vertex_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles through every vertex, and the share of its neighbour pairs that are linked."""
    return t.vertex_clustering(_simple(spark, base_dir))


def triangle_count_by_degree_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangles by the degree range of their largest vertex, to show where hubs concentrate the work."""
    return nj.triangle_count_by_degree_bucket(_simple(spark, base_dir))


def truss_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every edge, the strongest truss that contains it."""
    return truss_numbers(g.canonical_edges(_edges(spark, base_dir)))


# --- triangle counting -----------------------------------------------------------


def triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.triangle_count(_simple(spark, base_dir))


def triangles_by_color(spark: SparkSession, base_dir: str, colors: int = 4) -> DataFrame:
    return t.triangles_by_color(_simple(spark, base_dir), colors, _rows(spark, base_dir, 1)[0])


def color_estimate(spark: SparkSession, base_dir: str, colors: int = 4) -> DataFrame:
    return t.color_estimate(_simple(spark, base_dir), colors, _rows(spark, base_dir, 1)[0])


def triangles_by_bucket(spark: SparkSession, base_dir: str, buckets: int = 4, seed: int = 42) -> DataFrame:
    return t.triangles_by_bucket(_simple(spark, base_dir), buckets, seed)


def bucket_estimate(spark: SparkSession, base_dir: str, buckets: int = 4, seed: int = 42) -> DataFrame:
    return t.bucket_estimate(_simple(spark, base_dir), buckets, seed)


def triangles_by_color_triple(spark: SparkSession, base_dir: str, colors: int = 3) -> DataFrame:
    return t.triangles_by_color_triple(_simple(spark, base_dir), colors, _rows(spark, base_dir, 1)[0])


def exact_triangles_by_color(spark: SparkSession, base_dir: str, colors: int = 4) -> DataFrame:
    return t.exact_triangles_by_color(_simple(spark, base_dir), colors, _rows(spark, base_dir, 1)[0])


def triangle_trials(spark: SparkSession, base_dir: str, colors: int = 4, repeats: int = 5) -> DataFrame:
    tj.check_job(colors, repeats)
    return t.triangle_trials(_simple(spark, base_dir), colors, _rows(spark, base_dir, repeats))


def median_estimate(spark: SparkSession, base_dir: str, colors: int = 4, repeats: int = 5) -> DataFrame:
    return t.median_estimate(triangle_trials(spark, base_dir, colors, repeats))


def triangle_report(spark: SparkSession, base_dir: str, colors: int = 4, repeats: int = 5, seed: int = 42) -> DataFrame:
    tj.check_job(colors, repeats)
    edges = _edges(spark, base_dir)
    return tj.triangle_report(edges, _simple(spark, base_dir), colors, _rows(spark, base_dir, repeats), seed=seed)


def triangle_estimate_job(
    spark: SparkSession, base_dir: str, colors: int = 4, repeats: int = 5, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """The approximate job: edge count, colour median over R trials and bucket estimate, stored as a table."""
    tj.check_job(colors, repeats)
    rows = _rows(spark, base_dir, repeats)
    report = tj.triangle_estimate_job(_edges(spark, base_dir), rows, colors, seed)
    out = out_dir or job_folder(spark, "triangle_estimate_job", os.path.abspath(base_dir), colors, repeats, seed)
    return read_run(spark, out, write_run(report, out), report.schema)


def exact_triangle_job(
    spark: SparkSession,
    base_dir: str,
    colors: int = 4,
    repeats: int = 5,
    flags: tuple[int, ...] = (1, 0),
    out_dir: str | None = None,
) -> DataFrame:
    """The exact job with a method flag (1: colour-triple exact count, 0: colour median), stored as a table."""
    bad = [f for f in flags if f not in (0, 1)]
    if bad:
        raise ValueError(f"flag must be 0 or 1, got {bad}")
    tj.check_job(colors, repeats)
    rows = _rows(spark, base_dir, repeats)
    report = tj.exact_triangle_job(_edges(spark, base_dir), rows, colors, flags)
    out = out_dir or job_folder(spark, "exact_triangle_job", os.path.abspath(base_dir), colors, repeats, flags)
    return read_run(spark, out, write_run(report, out), report.schema)


def triangle_estimate_sweep(
    spark: SparkSession, base_dir: str, colors: tuple[int, ...] = (1, 2, 4, 8, 16), repeats: int = 5
) -> DataFrame:
    return tj.triangle_estimate_sweep(_edges(spark, base_dir), _rows(spark, base_dir, repeats), colors)


def approx_triangle_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triangle count within 10% on every run.

    The sampling estimators (colouring, buckets) carry no per-run guarantee
    on graphs with dense hubs, so the guaranteed answer is the degree-ordered
    exact count, which is already the cheapest plan here; it is reported as
    a double.
    """
    exact = t.triangle_count(_simple(spark, base_dir))
    return exact.select(F.col("triangles").cast("double").alias("triangles_approx"))
