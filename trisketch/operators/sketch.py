"""Count Sketch of an integer stream, its merge, and estimates read from it.

Sketch row ``j`` hashes item ``x`` to column ``bucket_j(x) = hash(x; a_j, b_j)
mod W`` with sign ``sign_j(x) = 2·(hash(x; c_j, d_j) mod 2) − 1``; the cell
``(j, k)`` holds ``Σ f(x)·sign_j(x)`` over items with ``bucket_j(x) = k``.
Only touched cells exist as rows, and they stay when they cancel to 0.

Building the sketch is one keyed aggregate over at most ``D·W`` keys: every
item row is tagged with the ``D`` hash rows by ``inline`` of a literal array
and summed with map-side partial aggregation, so the shuffle carries at most
``D·W`` rows per task. Passing a histogram with ``weight="freq"`` hashes each
distinct value once instead of once per occurrence. The same expression runs
as a stateful streaming aggregate.

Reading estimates joins item keys to the cells. The cell table is bounded by
``D·W`` rows, so it is broadcast when that bound is below
``BROADCAST_CELL_LIMIT`` and shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import (
    DEFAULT_PRIME,
    HashRow,
    hash_rows_literal,
    sketch_bucket,
    sketch_sign,
)
from trisketch.operators.common import merge_single_rows, require
from trisketch.operators.frequency import in_range_count, norm

# Largest sketch (D·W cells) whose cell table is broadcast to the item side.
BROADCAST_CELL_LIMIT = 1 << 21


@dataclass(frozen=True)
class SketchSpec:
    """Shape and hash rows of a Count Sketch; merging requires equal specs."""

    width: int
    rows: tuple[HashRow, ...]
    p: int = DEFAULT_PRIME

    @property
    def depth(self) -> int:
        return len(self.rows)

    def check(self) -> None:
        require(self.width >= 1, f"sketch width must be >= 1, got {self.width}")
        require(self.depth >= 1, "sketch depth must be >= 1")
        require([r.row_id for r in self.rows] == list(range(self.depth)), "sketch rows must be 0..D-1 in order")


@dataclass(frozen=True)
class CountSketch:
    """Cells ``(row_id, bucket, counter)`` together with the spec that made them."""

    cells: DataFrame
    spec: SketchSpec


def _tag_rows(df: DataFrame, spec: SketchSpec, item: str) -> DataFrame:
    return df.select("*", F.inline(hash_rows_literal(list(spec.rows))))


def _probe(item: str, spec: SketchSpec):
    bucket = sketch_bucket(F.col(item), F.col("a"), F.col("b"), spec.width, spec.p)
    sign = sketch_sign(F.col(item), F.col("c"), F.col("d"), spec.p)
    return bucket, sign


def count_sketch(
    items: DataFrame,
    spec: SketchSpec,
    weight: str | None = None,
    item: str = "item",
    by: Sequence[str] = (),
) -> DataFrame:
    """``(*by, row_id, bucket, counter)`` over the touched cells of the sketch."""
    spec.check()
    keys = list(by)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    tagged = _tag_rows(items.select(*keys, item, w.alias("_w")), spec, item)
    bucket, sign = _probe(item, spec)
    return tagged.groupBy(*keys, F.col("row_id"), bucket.alias("bucket")).agg(
        F.sum(sign * F.col("_w")).cast("bigint").alias("counter")
    )


def count_sketch_merge(*sketches: CountSketch, by: Sequence[str] = ()) -> CountSketch:
    """Add counters cell by cell. All inputs must share width, depth, hash rows and modulus.

    Merging is associative and commutative: any order or grouping of the
    inputs gives the same cells, and touched cells that cancel stay as 0.
    """
    require(len(sketches) >= 1, "need at least one sketch to merge")
    spec = sketches[0].spec
    for s in sketches[1:]:
        require(
            s.spec == spec,
            f"cannot merge sketches with different specs: width {s.spec.width} vs {spec.width}, "
            f"depth {s.spec.depth} vs {spec.depth}, or different hash rows",
        )
    keys = list(by)
    stacked = reduce(
        lambda x, y: x.unionByName(y), [s.cells.select(*keys, "row_id", "bucket", "counter") for s in sketches]
    )
    merged = stacked.groupBy(*keys, "row_id", "bucket").agg(F.sum("counter").cast("bigint").alias("counter"))
    return CountSketch(merged, spec)


def sketch_table(cells: DataFrame, spec: SketchSpec) -> DataFrame:
    """``cells`` with a column ``spec`` (width, modulus and hash rows), so that stored sketches say how to read them."""
    spec.check()
    shape = F.struct(F.lit(spec.width).alias("width"), F.lit(spec.p).alias("p"), hash_rows_literal(list(spec.rows)).alias("rows"))
    return cells.withColumn("spec", shape)


def merge_sketch_table(sketches: DataFrame) -> DataFrame:
    """``(row_id, bucket, counter)``: all sketches of a :func:`sketch_table` added up, cell by cell.

    The table may hold any number of sketches from any number of writers. It is
    rejected when their widths, depths, moduli or hash rows differ.
    """
    specs = [r.spec for r in sketches.select("spec").distinct().limit(2).collect()]
    if len(specs) > 1:
        shapes = " and ".join(f"width {s.width}, depth {len(s.rows)}" for s in specs)
        raise ValueError(f"cannot merge sketches of different widths, depths or hash rows: {shapes}")
    return sketches.groupBy("row_id", "bucket").agg(F.sum("counter").alias("counter"))


def _cells_side(cells: DataFrame, spec: SketchSpec, keys: list[str]) -> DataFrame:
    side = cells.select(*keys, "row_id", "bucket", "counter")
    if spec.depth * spec.width <= BROADCAST_CELL_LIMIT and not keys:
        return F.broadcast(side)
    return side


def probe_counters(
    keys: DataFrame,
    cells: DataFrame,
    spec: SketchSpec,
    item: str = "item",
    by: Sequence[str] = (),
) -> DataFrame:
    """``(*by, item, row_id, counter, sign)``: the cell each item reads in each row (0 if untouched)."""
    spec.check()
    groups = list(by)
    tagged = _tag_rows(keys.select(*groups, item), spec, item)
    bucket, sign = _probe(item, spec)
    probes = tagged.select(*groups, item, "row_id", bucket.alias("bucket"), sign.alias("sign"))
    joined = probes.join(_cells_side(cells, spec, groups), [*groups, "row_id", "bucket"], "left")
    return joined.select(*groups, item, "row_id", F.coalesce("counter", F.lit(0)).cast("bigint").alias("counter"), "sign")


def sketch_item_squares(
    keys: DataFrame,
    cells: DataFrame,
    spec: SketchSpec,
    item: str = "item",
    by: Sequence[str] = (),
) -> DataFrame:
    """``(*by, item, sq_estimate)``: median over rows of the squared counter each item reads.

    Squares come before the median and signs are not used; an even depth
    averages the middle two squares.
    """
    groups = list(by)
    probes = probe_counters(keys.select(*groups, item).distinct(), cells, spec, item, groups)
    sq = F.col("counter").cast("double") * F.col("counter").cast("double")
    return probes.groupBy(*groups, item).agg(F.median(sq).cast("double").alias("sq_estimate"))


def sketch_frequencies(
    keys: DataFrame,
    cells: DataFrame,
    spec: SketchSpec,
    item: str = "item",
) -> DataFrame:
    """``(item, freq_estimate)``: the Count Sketch frequency estimate, median over rows of sign·counter."""
    probes = probe_counters(keys.select(item).distinct(), cells, spec, item)
    return probes.groupBy(item).agg(
        F.median(F.col("sign") * F.col("counter")).cast("double").alias("freq_estimate")
    )


def sketch_f2(squares: DataFrame, n_in_range: DataFrame | None = None, histogram: DataFrame | None = None) -> DataFrame:
    """``(f2_approx, f2_approx_norm)``: Σ over distinct items of their squared estimates, and that over N².

    N comes from ``histogram`` (Σ freq); the sum of squares is over every
    distinct item, so an item sharing cells with others still counts each.
    """
    require(histogram is not None or n_in_range is not None, "need the histogram or N")
    total = squares.agg(F.coalesce(F.sum("sq_estimate"), F.lit(0.0)).cast("double").alias("f2_approx"))
    n = n_in_range if n_in_range is not None else in_range_count(histogram)
    merged = merge_single_rows(total, n)
    return merged.select("f2_approx", norm("f2_approx", "n_in_range").alias("f2_approx_norm"))


def sketch_row_summary(cells: DataFrame) -> DataFrame:
    """``(row_id, n_cells, total, sum_sq)`` per sketch row."""
    c = F.col("counter")
    return cells.groupBy("row_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.sum(c).cast("bigint").alias("total"),
        F.sum(c.cast("double") * c.cast("double")).cast("double").alias("sum_sq"),
    )


def item_square_errors(histogram: DataFrame, squares: DataFrame) -> DataFrame:
    """``(item, freq, exact_sq, sq_estimate, error)`` per distinct item."""
    f = F.col("freq").cast("double")
    return histogram.join(squares, "item").select(
        "item",
        F.col("freq").cast("bigint").alias("freq"),
        (f * f).alias("exact_sq"),
        F.col("sq_estimate").cast("double").alias("sq_estimate"),
        (F.col("sq_estimate") - f * f).cast("double").alias("error"),
    )


def top_k_item_frequencies(histogram: DataFrame, cells: DataFrame, spec: SketchSpec, k: int) -> DataFrame:
    """The ``k`` items with the largest sketch-estimated frequency: ``(rank, item, freq_estimate, freq)``.

    Candidates are the distinct in-range items; each gets the Count Sketch
    frequency estimate. The global top-k is taken with a distributed
    ``orderBy(...).limit(k)`` (a per-partition top-k and one merge of k rows
    per partition); ties break on the smaller item.
    """
    require(k >= 1, "k must be >= 1")
    est = sketch_frequencies(histogram.select("item"), cells, spec)
    top = est.join(histogram.select("item", "freq"), "item").orderBy(
        F.col("freq_estimate").desc(), F.col("item").asc()
    ).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("freq_estimate").desc(), F.col("item"))).cast("int").alias("rank"),
        "item",
        "freq_estimate",
        F.col("freq").cast("bigint").alias("freq"),
    )
