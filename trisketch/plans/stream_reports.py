"""Bounded stream reports: exact statistics against the Count Sketch, for one or many settings.

A report reads two stored tables of a stream, both small aggregates of it:

* ``sizes``  ``(batch_id, n_items)`` – lines per batch, whatever they hold;
* ``counts`` ``(batch_id, item, freq)`` – occurrences of each item per batch.

For a setting (depth D, width W, range [lo, hi], threshold T) the report
admits batches by the threshold rule, folds the admitted counts of in-range
items into a histogram, and derives: stream length, N, distinct items, the
largest item (at least 0), exact F2 and the sketched F2 (Σ over distinct
items of the median squared counter they read). Norms divide by N² and are
NULL when N = 0.

Many settings run as **one plan**: each count row is tagged with every
setting by ``inline`` of a literal array and filtered by that setting's
admission and range, so every aggregate is keyed by ``config_id`` and no
setting re-reads the stream. Settings are parameters (a few rows), not data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME, HashRow, hash_rows_literal, sketch_bucket, sketch_sign
from trisketch.operators.batches import prefix_sums
from trisketch.operators.common import materialize, require
from trisketch.operators.frequency import norm

# Upper bound on the total cells of all settings for the broadcast probe side.
BROADCAST_CELL_LIMIT = 1 << 21
# Largest number of settings taken as literals into one plan.
MAX_CONFIGS = 4096


@dataclass(frozen=True)
class StreamConfig:
    """One report setting. ``threshold=None`` admits every batch."""

    config_id: int
    depth: int
    width: int
    lo: int
    hi: int
    threshold: int | None = None

    def check(self, available_rows: int) -> None:
        require(self.depth >= 1, f"config {self.config_id}: depth must be >= 1")
        require(self.width >= 1, f"config {self.config_id}: width must be >= 1")
        require(self.depth <= available_rows, f"config {self.config_id}: depth {self.depth} exceeds the hash rows")
        require(self.threshold is None or self.threshold >= 0, f"config {self.config_id}: threshold must be >= 0")


def load_configs(configs: DataFrame, use_threshold: bool = True) -> list[StreamConfig]:
    """Read a bounded settings table ``(config_id, depth, width, lo, hi, threshold)`` as parameters."""
    rows = configs.select("config_id", "depth", "width", "lo", "hi", "threshold").limit(MAX_CONFIGS + 1).collect()
    require(len(rows) <= MAX_CONFIGS, f"at most {MAX_CONFIGS} settings are supported")
    out = [
        StreamConfig(
            int(r["config_id"]),
            int(r["depth"]),
            int(r["width"]),
            int(r["lo"]),
            int(r["hi"]),
            int(r["threshold"]) if use_threshold and r["threshold"] is not None else None,
        )
        for r in rows
    ]
    require(len({c.config_id for c in out}) == len(out), "config ids must be unique")
    return sorted(out, key=lambda c: c.config_id)


def _config_literal(configs: Sequence[StreamConfig]) -> Column:
    big = 2**63 - 1
    return F.array(
        *[
            F.struct(
                F.lit(c.config_id).cast("int").alias("config_id"),
                F.lit(c.lo).cast("bigint").alias("_lo"),
                F.lit(c.hi).cast("bigint").alias("_hi"),
                F.lit(big if c.threshold is None else c.threshold).cast("bigint").alias("_t"),
            )
            for c in configs
        ]
    )


def _spec_maps(configs: Sequence[StreamConfig], rows: Sequence[HashRow]) -> tuple[Column, Column]:
    rows_by_cfg = F.create_map(
        *[x for c in configs for x in (F.lit(c.config_id), hash_rows_literal(list(rows[: c.depth])))]
    )
    width_by_cfg = F.create_map(*[x for c in configs for x in (F.lit(c.config_id), F.lit(c.width))])
    return rows_by_cfg, width_by_cfg


def config_histograms(
    sizes: DataFrame,
    counts: DataFrame,
    configs: Sequence[StreamConfig],
) -> tuple[DataFrame, DataFrame]:
    """Per setting: admitted stream length ``(config_id, n_items)`` and histogram ``(config_id, item, freq)``.

    Batch counts are first folded into one histogram per *distinct*
    threshold (usually a handful), and each setting then takes its range
    from the histogram of its threshold, so the per-batch table is expanded
    by the number of thresholds, not the number of settings.
    """
    big = 2**63 - 1
    lo = min(c.lo for c in configs)
    hi = max(c.hi for c in configs)
    limits = sorted({big if c.threshold is None else c.threshold for c in configs})
    limit_tags = F.array(*[F.lit(t).cast("bigint") for t in limits])
    in_span = counts.where(F.col("item").between(lo, hi))
    if limits == [big]:
        sized = sizes.select("batch_id", "n_items", F.lit(0).cast("bigint").alias("_before"))
        tagged_counts = in_span.select("item", "freq", F.lit(0).cast("bigint").alias("_before"))
    else:
        sized = prefix_sums(sizes.select("batch_id", "n_items"), "batch_id", ["n_items"]).withColumnRenamed(
            "n_items_before", "_before"
        )
        tagged_counts = in_span.join(sized.select("batch_id", "_before"), "batch_id").select("item", "freq", "_before")
    per_limit_len = (
        sized.select("n_items", "_before", F.explode(limit_tags).alias("_t"))
        .where(F.col("_before") < F.col("_t"))
        .groupBy("_t")
        .agg(F.sum("n_items").alias("n_items"))
    )
    per_limit_hist = (
        tagged_counts.select("item", "freq", "_before", F.explode(limit_tags).alias("_t"))
        .where(F.col("_before") < F.col("_t"))
        .groupBy("_t", "item")
        .agg(F.sum("freq").alias("freq"))
    )
    tags = _config_literal(configs)
    lengths = per_limit_len.select("n_items", "_t", F.inline(tags).alias("config_id", "_lo", "_hi", "_ct")).where(
        F.col("_t") == F.col("_ct")
    )
    lengths = lengths.select("config_id", F.col("n_items").cast("bigint").alias("n_items"))
    hist = (
        per_limit_hist.select("item", "freq", "_t", F.inline(tags).alias("config_id", "_lo", "_hi", "_ct"))
        .where((F.col("_t") == F.col("_ct")) & F.col("item").between(F.col("_lo"), F.col("_hi")))
        .select("config_id", "item", F.col("freq").cast("bigint").alias("freq"))
    )
    return lengths, hist


def config_sketches(
    hist: DataFrame, configs: Sequence[StreamConfig], rows: Sequence[HashRow], p: int = DEFAULT_PRIME
) -> tuple[DataFrame, DataFrame]:
    """Cells ``(config_id, row_id, bucket, counter)`` of each setting and the squared estimates
    ``(config_id, item, sq_estimate)`` of each setting's distinct items."""
    rows_by_cfg, width_by_cfg = _spec_maps(configs, rows)
    width = F.element_at(width_by_cfg, F.col("config_id"))
    tagged = hist.select("config_id", "item", "freq", F.inline(F.element_at(rows_by_cfg, F.col("config_id"))))
    bucket = sketch_bucket(F.col("item"), F.col("a"), F.col("b"), width, p)
    sign = sketch_sign(F.col("item"), F.col("c"), F.col("d"), p)
    probes = tagged.select("config_id", "item", "freq", "row_id", bucket.alias("bucket"), sign.alias("sign"))
    cells = probes.groupBy("config_id", "row_id", "bucket").agg(
        F.sum(F.col("sign") * F.col("freq")).cast("bigint").alias("counter")
    )
    total_cells = sum(c.depth * c.width for c in configs)
    side = F.broadcast(cells) if total_cells <= BROADCAST_CELL_LIMIT else cells
    read = probes.select("config_id", "item", "row_id", "bucket").join(side, ["config_id", "row_id", "bucket"], "left")
    sq = F.coalesce(F.col("counter"), F.lit(0)).cast("double")
    squares = read.groupBy("config_id", "item").agg(F.median(sq * sq).cast("double").alias("sq_estimate"))
    return cells, squares


def stream_report_by_config(
    sizes: DataFrame,
    counts: DataFrame,
    configs: Sequence[StreamConfig],
    rows: Sequence[HashRow],
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """One row per setting: ``(config_id, n_items, n_in_range, n_distinct, max_item, f2, f2_norm,
    f2_approx, f2_approx_norm)``."""
    require(len(configs) >= 1, "need at least one setting")
    for c in configs:
        c.check(len(rows))
    spark: SparkSession = sizes.sparkSession
    # Both tables are read by many branches below; compute each once.
    sizes = materialize(sizes)
    counts = materialize(counts)
    lengths, hist = config_histograms(sizes, counts, configs)
    _, squares = config_sketches(hist, configs, rows, p)
    f = F.col("freq").cast("double")
    exact = hist.groupBy("config_id").agg(
        F.sum("freq").cast("bigint").alias("n_in_range"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.max("item").alias("_max"),
        F.sum(f * f).alias("_f2"),
    )
    approx = squares.groupBy("config_id").agg(F.sum("sq_estimate").alias("_f2a"))
    ids = spark.createDataFrame([(c.config_id,) for c in configs], "config_id int")
    joined = ids.join(lengths, "config_id", "left").join(exact, "config_id", "left").join(approx, "config_id", "left")
    n = F.coalesce(F.col("n_in_range"), F.lit(0)).cast("bigint")
    f2 = F.coalesce(F.col("_f2"), F.lit(0.0)).cast("double")
    f2a = F.coalesce(F.col("_f2a"), F.lit(0.0)).cast("double")
    return joined.select(
        "config_id",
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        n.alias("n_in_range"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.greatest(F.lit(0), F.coalesce("_max", F.lit(0))).cast("bigint").alias("max_item"),
        f2.alias("f2"),
        norm(f2, n).alias("f2_norm"),
        f2a.alias("f2_approx"),
        norm(f2a, n).alias("f2_approx_norm"),
    )


REPORT_COLUMNS = ["n_items", "n_in_range", "n_distinct", "max_item", "f2", "f2_norm", "f2_approx", "f2_approx_norm"]


def stream_report(
    sizes: DataFrame,
    counts: DataFrame,
    rows: Sequence[HashRow],
    depth: int = 5,
    width: int = 64,
    left: int = 5,
    right: int = 200,
    threshold: int | None = 10_000_000,
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """One-row report of a bounded run with a single setting."""
    cfg = StreamConfig(0, depth, width, left, right, threshold)
    return stream_report_by_config(sizes, counts, [cfg], rows, p).select(*REPORT_COLUMNS)


def sketch_accuracy_sweep(
    sizes: DataFrame,
    counts: DataFrame,
    configs: Sequence[StreamConfig],
    rows: Sequence[HashRow],
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """Exact against sketched normalised F2 for every setting over the whole stream (no threshold).

    ``(config_id, depth, width, lo, hi, f2_norm, f2_approx_norm, rel_error)``.
    """
    open_configs = [StreamConfig(c.config_id, c.depth, c.width, c.lo, c.hi, None) for c in configs]
    rep = stream_report_by_config(sizes, counts, open_configs, rows, p)
    spark: SparkSession = sizes.sparkSession
    params = spark.createDataFrame(
        [(c.config_id, c.depth, c.width, c.lo, c.hi) for c in configs],
        "config_id int, depth int, width int, lo bigint, hi bigint",
    )
    return params.join(rep, "config_id").select(
        "config_id",
        "depth",
        "width",
        "lo",
        "hi",
        "f2_norm",
        "f2_approx_norm",
        F.try_divide(F.abs(F.col("f2_approx_norm") - F.col("f2_norm")), F.col("f2_norm")).alias("rel_error"),
    )


def width_sweep(
    sizes: DataFrame,
    counts: DataFrame,
    rows: Sequence[HashRow],
    widths: Sequence[int] = (16, 64, 256, 1024),
    depth: int = 5,
    left: int = 5,
    right: int = 200,
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """``(width, f2, f2_approx, f2_norm, f2_approx_norm)`` for each sketch width, all batches."""
    configs = [StreamConfig(i, depth, w, left, right, None) for i, w in enumerate(widths)]
    rep = stream_report_by_config(sizes, counts, configs, rows, p)
    spark: SparkSession = sizes.sparkSession
    params = spark.createDataFrame([(i, w) for i, w in enumerate(widths)], "config_id int, width int")
    return params.join(rep, "config_id").select("width", "f2", "f2_approx", "f2_norm", "f2_approx_norm")
