"""Ready-to-run stream jobs over a folder of tables.

Each function takes a session and the folder holding the tables
(``stream_lines``, ``hash_rows``, ``sketch_configs``) and returns
a DataFrame. Batch statistics read the stored stream as a table; the
streaming jobs read it with ``readStream`` and keep their state and output
below the session's shared checkpoint folder, so a rerun resumes instead of
recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import load_hash_rows
from trisketch.operators import batches as bt
from trisketch.operators import frequency as fq
from trisketch.operators import sketch as sk
from trisketch.operators.common import materialize
from trisketch.plans import stream_reports as sr
from trisketch.plans.stream_tables import line_tables
from trisketch.sources import item_stream as its
from trisketch.sources.tables import read_table, table_path
from trisketch.streaming import jobs as sj
from trisketch.streaming.storage import input_folder, job_folder

LEFT, RIGHT = 5, 200
DEPTH, WIDTH = 5, 64
THRESHOLD = 10_000_000
TOP_K = 10
# Version of the streaming plans' state layout; a new version starts from a fresh checkpoint folder.
STATE_VERSION = 3


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stream_lines")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return its.stream_items(_lines(spark, base_dir))


def _in_range(spark: SparkSession, base_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    return fq.range_filter(_items(spark, base_dir), left, right)


def _histogram(spark: SparkSession, base_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    # One row per distinct in-range value, read by several branches of each sketch plan.
    return materialize(fq.item_histogram(_in_range(spark, base_dir, left, right)))


def _spec(spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH) -> sk.SketchSpec:
    rows = load_hash_rows(read_table(spark, base_dir, "hash_rows"), depth)
    return sk.SketchSpec(width, tuple(rows))


def _sketch(spark: SparkSession, base_dir: str, spec: sk.SketchSpec, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    return sk.count_sketch(_histogram(spark, base_dir, left, right), spec, weight="freq")


def _folder(spark: SparkSession, job: str, base_dir: str, *params) -> str:
    folder = job_folder(spark, job, STATE_VERSION, base_dir.rstrip("/"), *params)
    return input_folder(spark, folder, table_path(base_dir, "stream_lines"))


# --- lines, batches and quarantine ----------------------------------------------


def malformed_stream_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return its.malformed_stream_lines(_lines(spark, base_dir))


def replayed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.replayed_batches(_lines(spark, base_dir))


def batch_profile(spark: SparkSession, base_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    return bt.batch_profile(_lines(spark, base_dir), left, right)


def aliased_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.aliased_items(_items(spark, base_dir))


def batch_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.batch_sizes(_lines(spark, base_dir))


def batch_admission(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    return bt.batch_admission(bt.batch_sizes(_lines(spark, base_dir)), threshold)


def stream_prefix(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    return bt.stream_prefix(_lines(spark, base_dir), threshold).select("batch_id", "line_no", "line")


def stream_length(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    adm = bt.batch_admission(bt.batch_sizes(_lines(spark, base_dir)), threshold)
    return adm.where("admitted").agg(F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_items"))


# --- exact frequencies --------------------------------------------------------------


def range_filter(spark: SparkSession, base_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    return _in_range(spark, base_dir, left, right)


def batch_item_counts(spark: SparkSession, base_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    return fq.batch_item_counts(_in_range(spark, base_dir, left, right))


def item_histogram(spark: SparkSession, base_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    return _histogram(spark, base_dir, left, right)


def in_range_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return fq.in_range_count(_histogram(spark, base_dir))


def distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return fq.distinct_items(_histogram(spark, base_dir))


def largest_item(spark: SparkSession, base_dir: str) -> DataFrame:
    return fq.largest_item(_histogram(spark, base_dir))


def exact_f2(spark: SparkSession, base_dir: str) -> DataFrame:
    return fq.exact_f2(_histogram(spark, base_dir))


def approx_f2(spark: SparkSession, base_dir: str) -> DataFrame:
    """F2 within 10% on every run: the exact moment from the histogram, as a double.

    A Count Sketch of practical width carries no per-run 10% guarantee on a
    skewed stream, while the exact histogram costs one partial-aggregated
    pass over the items.
    """
    return fq.exact_f2(_histogram(spark, base_dir)).select(F.col("f2").alias("f2_approx"))


def running_f2_by_batch(spark: SparkSession, base_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    lines = _lines(spark, base_dir)
    counts = materialize(fq.batch_item_counts(fq.range_filter(its.stream_items(lines), left, right)))
    return fq.running_f2_by_batch(materialize(bt.batch_sizes(lines)), counts)


# --- Count Sketch ---------------------------------------------------------------------


def count_sketch(spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH) -> DataFrame:
    return _sketch(spark, base_dir, _spec(spark, base_dir, depth, width))


def sketch_by_batch(spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH) -> DataFrame:
    spec = _spec(spark, base_dir, depth, width)
    counts = fq.batch_item_counts(_in_range(spark, base_dir))
    return sk.count_sketch(counts, spec, weight="freq", by=["batch_id"])


def count_sketch_merge(spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH) -> DataFrame:
    """Stored per-batch sketches merged cell by cell; equals the sketch of the whole stream."""
    spec = _spec(spark, base_dir, depth, width)
    stored = materialize(sk.sketch_table(sketch_by_batch(spark, base_dir, depth, width), spec))
    return sk.merge_sketch_table(stored)


def sketch_item_squares(spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH) -> DataFrame:
    spec = _spec(spark, base_dir, depth, width)
    hist = _histogram(spark, base_dir)
    return sk.sketch_item_squares(hist, sk.count_sketch(hist, spec, weight="freq"), spec)


def sketch_f2(spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH) -> DataFrame:
    spec = _spec(spark, base_dir, depth, width)
    hist = _histogram(spark, base_dir)
    squares = sk.sketch_item_squares(hist, sk.count_sketch(hist, spec, weight="freq"), spec)
    return sk.sketch_f2(squares, histogram=hist)


def sketch_row_summary(spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH) -> DataFrame:
    return sk.sketch_row_summary(count_sketch(spark, base_dir, depth, width))


def item_square_errors(spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH) -> DataFrame:
    spec = _spec(spark, base_dir, depth, width)
    hist = _histogram(spark, base_dir)
    squares = sk.sketch_item_squares(hist, sk.count_sketch(hist, spec, weight="freq"), spec)
    return sk.item_square_errors(hist, squares)


def top_k_item_frequencies(
    spark: SparkSession, base_dir: str, k: int = TOP_K, depth: int = DEPTH, width: int = WIDTH
) -> DataFrame:
    """The k in-range items with the largest Count Sketch frequency estimates, with their exact counts."""
    spec = _spec(spark, base_dir, depth, width)
    hist = _histogram(spark, base_dir)
    return sk.top_k_item_frequencies(hist, sk.count_sketch(hist, spec, weight="freq"), spec, k)


# --- reports ---------------------------------------------------------------------------


def stream_report(
    spark: SparkSession,
    base_dir: str,
    depth: int = DEPTH,
    width: int = WIDTH,
    left: int = LEFT,
    right: int = RIGHT,
    threshold: int = THRESHOLD,
) -> DataFrame:
    sizes, counts = line_tables(_lines(spark, base_dir))
    rows = load_hash_rows(read_table(spark, base_dir, "hash_rows"), depth)
    return sr.stream_report(sizes, counts, rows, depth, width, left, right, threshold)


def _configs_and_rows(spark: SparkSession, base_dir: str, use_threshold: bool):
    configs = sr.load_configs(read_table(spark, base_dir, "sketch_configs"), use_threshold)
    rows = load_hash_rows(read_table(spark, base_dir, "hash_rows"), max(c.depth for c in configs))
    return configs, rows


def stream_report_by_config(spark: SparkSession, base_dir: str) -> DataFrame:
    configs, rows = _configs_and_rows(spark, base_dir, use_threshold=True)
    sizes, counts = line_tables(_lines(spark, base_dir))
    return sr.stream_report_by_config(sizes, counts, configs, rows)


def sketch_accuracy_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    configs, rows = _configs_and_rows(spark, base_dir, use_threshold=False)
    sizes, counts = line_tables(_lines(spark, base_dir))
    return sr.sketch_accuracy_sweep(sizes, counts, configs, rows)


# --- streaming jobs -------------------------------------------------------------------------


def read_item_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the stored stream read with ``readStream``, each line stored once."""
    out = _folder(spark, "read_item_stream", base_dir)
    sj.item_stream_job(spark, table_path(base_dir, "stream_lines"), out)
    return sj.read_items(spark, out)


def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch item counts of the stream (with line counts and a quarantine stored beside them)."""
    out = _folder(spark, "stream_ingest", base_dir)
    sj.stream_ingest_job(spark, table_path(base_dir, "stream_lines"), out)
    return sj.read_batch_counts(spark, out)


def histogram_upsert(spark: SparkSession, base_dir: str, left: int = LEFT, right: int = RIGHT) -> DataFrame:
    out = _folder(spark, "histogram_upsert", base_dir, left, right)
    sj.histogram_upsert_job(spark, table_path(base_dir, "stream_lines"), out, left, right)
    return sj.read_histogram(spark, out)


def sketch_upsert(
    spark: SparkSession, base_dir: str, depth: int = DEPTH, width: int = WIDTH, left: int = LEFT, right: int = RIGHT
) -> DataFrame:
    spec = _spec(spark, base_dir, depth, width)
    out = _folder(spark, "sketch_upsert", base_dir, depth, width, left, right, spec.rows)
    sj.sketch_upsert_job(spark, table_path(base_dir, "stream_lines"), out, spec, left, right)
    return sj.read_sketch(spark, out)


def stream_sketch_job(
    spark: SparkSession,
    base_dir: str,
    depth: int = DEPTH,
    width: int = WIDTH,
    left: int = LEFT,
    right: int = RIGHT,
    threshold: int = THRESHOLD,
) -> DataFrame:
    rows = load_hash_rows(read_table(spark, base_dir, "hash_rows"), depth)
    out = _folder(spark, "stream_sketch_job", base_dir, threshold)
    return sj.stream_sketch_job(
        spark, table_path(base_dir, "stream_lines"), out, rows, depth, width, left, right, threshold
    )


def trending_items_job(spark: SparkSession, base_dir: str, top: int = TOP_K) -> DataFrame:
    """For each second of stream time, the items whose frequency changed most against the second before."""
    out = _folder(spark, "trending_items_job", base_dir)
    sj.item_seconds_job(spark, table_path(base_dir, "stream_lines"), out)
    return sj.read_trending_items(spark, out, top)
