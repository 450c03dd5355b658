"""Exact stream statistics: range filter, histograms and frequency moments.

``item_histogram`` and ``batch_item_counts`` are plain keyed aggregates with
map-side partial aggregation; on a streaming DataFrame they run as stateful
aggregates. Moments are computed from the histogram, never from raw items,
so they cost one pass over at most one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_filter(items: DataFrame, left: int, right: int, item: str = "item") -> DataFrame:
    """Items with ``left <= item <= right`` (both ends included)."""
    return items.where(F.col(item).between(F.lit(left), F.lit(right)))


def batch_item_counts(items: DataFrame) -> DataFrame:
    """``(batch_id, item, freq)``: frequency of each item within each batch."""
    return items.groupBy("batch_id", "item").agg(F.count(F.lit(1)).cast("bigint").alias("freq"))


def item_histogram(items: DataFrame, weight: str | None = None) -> DataFrame:
    """``(item, freq)``: exact frequency of every item. With ``weight``, sums that column (e.g. batch counts)."""
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    return items.groupBy("item").agg(agg.cast("bigint").alias("freq"))


def stream_length(lines: DataFrame) -> DataFrame:
    """``(n_items)``: lines of the stream, whatever they hold."""
    return lines.agg(F.count(F.lit(1)).cast("bigint").alias("n_items"))


def in_range_count(histogram: DataFrame) -> DataFrame:
    """``(n_in_range)``: N = Σ f(x); 0 for an empty histogram."""
    return histogram.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("n_in_range"))


def distinct_items(histogram: DataFrame) -> DataFrame:
    """``(n_distinct)``: exact number of distinct values."""
    return histogram.agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))


def largest_item(histogram: DataFrame) -> DataFrame:
    """``(max_item)``: the greater of 0 and the largest value; 0 when empty."""
    return histogram.agg(F.greatest(F.lit(0), F.coalesce(F.max("item"), F.lit(0))).cast("bigint").alias("max_item"))


def norm(value, n) -> F.Column:
    """``value / n²`` as a double, NULL when ``n`` is 0."""
    v = F.col(value) if isinstance(value, str) else value
    c = F.col(n) if isinstance(n, str) else n
    return F.try_divide(v.cast("double"), c.cast("double") * c.cast("double"))


def exact_f2(histogram: DataFrame) -> DataFrame:
    """``(f2, f2_norm)``: Σ f(x)² as a double, and that over N² (NULL when N = 0)."""
    sq = F.col("freq").cast("double") * F.col("freq").cast("double")
    agg = histogram.agg(
        F.coalesce(F.sum(sq), F.lit(0.0)).alias("f2"),
        F.coalesce(F.sum("freq"), F.lit(0)).alias("_n"),
    )
    return agg.select("f2", norm("f2", "_n").alias("f2_norm"))


def running_f2_by_batch(
    sizes: DataFrame,
    counts: DataFrame,
) -> DataFrame:
    """``(batch_id, n_items, n_in_range, f2)`` after each batch, in batch order.

    ``sizes`` is ``(batch_id, n_items)`` and ``counts`` is ``(batch_id, item,
    freq)`` for in-range items. Batch ``b`` raises F2 by
    ``Σ_x (2·F(x)·c + c²)`` where ``c`` is x's count in b and ``F(x)`` its
    count before b; ``F`` is a window per item over that item's batch counts
    (one row per batch the item occurs in, never per line).
    """
    from trisketch.operators.batches import prefix_sums

    before = Window.partitionBy("item").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.coalesce(F.sum("freq").over(before), F.lit(0)).cast("double")
    c = F.col("freq").cast("double")
    deltas = counts.select("batch_id", "freq", (F.lit(2.0) * prev * c + c * c).alias("_d"))
    per_batch = deltas.groupBy("batch_id").agg(F.sum("freq").alias("_n"), F.sum("_d").alias("_d"))
    joined = sizes.select("batch_id", "n_items").join(per_batch, "batch_id", "left").select(
        "batch_id",
        "n_items",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("_n"),
        F.coalesce("_d", F.lit(0.0)).alias("_d"),
    )
    runs = prefix_sums(joined, "batch_id", ["n_items", "_n", "_d"], inclusive=True)
    return runs.select(
        "batch_id",
        F.col("n_items_upto").cast("bigint").alias("n_items"),
        F.col("_n_upto").cast("bigint").alias("n_in_range"),
        F.col("_d_upto").cast("double").alias("f2"),
    )


def largest_changes(counts: DataFrame, period: str, top: int) -> DataFrame:
    """``(period, item, freq, prev_freq)``: the items whose frequency changed most against the period before.

    ``counts`` holds ``(period, item, freq)`` with whole-numbered periods; items
    without a row did not occur. Each period with an item, except the earliest,
    has up to ``top`` rows: the largest changes, ties to the smaller item,
    without items that did not change.
    """
    earliest = counts.agg(F.min(period)).first()[0]
    now = counts.select(period, "item", "freq", F.lit(0).cast("bigint").alias("prev_freq"))
    later = counts.select((F.col(period) + 1).alias(period), "item", F.lit(0).cast("bigint").alias("freq"), F.col("freq").alias("prev_freq"))
    both = now.unionByName(later).groupBy(period, "item").agg(F.sum("freq").alias("freq"), F.sum("prev_freq").alias("prev_freq"))
    changed = both.where(F.col("freq") != F.col("prev_freq")).join(counts.select(period).distinct(), period, "left_semi")
    order = Window.partitionBy(period).orderBy(F.desc(F.abs(F.col("freq") - F.col("prev_freq"))), "item")
    ranked = changed.where(F.col(period) != F.lit(earliest)).withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= top).drop("_rank")
