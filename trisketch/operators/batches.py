"""Micro-batch bookkeeping: sizes, threshold admission, replays and profiles.

A stored stream is a table of lines keyed by ``(batch_id, line_no)``. Batch
admission follows a running-total rule: batches are taken in ``batch_id``
order, and a batch is admitted *whole* while fewer than ``T`` lines lie in
earlier batches, so the last admitted batch may overshoot ``T``.

Running totals over batches are summed within range partitions of batch ids, and
each partition adds one number: the total of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME
from trisketch.operators.common import materialize, require
from trisketch.sources.item_stream import LINE_KEY, distinct_lines, parse_stream_lines

DEFAULT_THRESHOLD = 10_000_000


def prefix_sums(df: DataFrame, order: str, values: list[str], inclusive: bool = False) -> DataFrame:
    """Add ``<value>_before`` (or ``<value>_upto`` when ``inclusive``) running sums in ``order``.

    ``order`` must be unique per row. The rows are range-partitioned by it and
    stored, so that partitions keep their bounds when tasks are repeated. Only
    the partitions' totals, one row each, are summed across partitions.
    """
    suffix = "_upto" if inclusive else "_before"
    ranged = materialize(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values])
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = ranged.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_sum_{v}") for v in values])
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns, *[(F.col(f"_sum_{v}") + F.col(f"_off_{v}")).alias(f"{v}{suffix}") for v in values]
    )


def batch_sizes(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(batch_id, n_items)``: lines per non-empty batch, before any parsing; copies count once."""
    base = distinct_lines(lines) if dedupe else lines
    return base.groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_items"))


def batch_admission(
    sizes: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    size_col: str = "n_items",
) -> DataFrame:
    """``(batch_id, n_lines, earlier_lines, admitted)`` for every batch of a size table."""
    require(threshold >= 0, "threshold must be >= 0")
    runs = prefix_sums(sizes.select("batch_id", F.col(size_col).alias("n_lines")), "batch_id", ["n_lines"])
    return runs.select(
        "batch_id",
        "n_lines",
        F.col("n_lines_before").cast("bigint").alias("earlier_lines"),
        (F.col("n_lines_before") < F.lit(threshold)).alias("admitted"),
    )


def admitted_batches(lines: DataFrame, threshold: int = DEFAULT_THRESHOLD, dedupe: bool = True) -> DataFrame:
    """``(batch_id)`` of the batches the threshold rule admits."""
    adm = batch_admission(batch_sizes(lines, dedupe), threshold)
    return adm.where("admitted").select("batch_id")


def stream_prefix(lines: DataFrame, threshold: int = DEFAULT_THRESHOLD, dedupe: bool = True) -> DataFrame:
    """Every line of an admitted batch, unchanged; later batches are ignored whole.

    The admitted set has one row per batch, so the semi join broadcasts it
    while small and shuffles otherwise.
    """
    base = distinct_lines(lines) if dedupe else lines
    return base.join(admitted_batches(base, threshold, dedupe=False), "batch_id", "left_semi")


def replayed_batches(lines: DataFrame) -> DataFrame:
    """``(batch_id, n_lines, n_rows, copies)`` for batches with a line stored more than once."""
    per_line = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = per_line.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.max("_copies").cast("bigint").alias("copies"),
    )
    return per_batch.where(F.col("copies") > 1)


def batch_profile(lines: DataFrame, left: int = 5, right: int = 200) -> DataFrame:
    """Per batch: ``batch_time``, lines, items, in-range items, non-item lines and stored rows."""
    per_line = lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("line", ignorenulls=False).alias("line"),
        F.first("batch_time").alias("batch_time"),
    )
    parsed = parse_stream_lines(per_line)
    is_item = F.col("reason").isNull()
    return parsed.groupBy("batch_id").agg(
        F.min("batch_time").alias("batch_time"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(is_item).cast("bigint").alias("n_items"),
        F.count_if(is_item & F.col("item").between(left, right)).cast("bigint").alias("n_in_range"),
        F.count_if(~is_item).cast("bigint").alias("n_bad"),
        F.sum("_copies").cast("bigint").alias("n_rows"),
    )


def aliased_items(items: DataFrame, p: int = DEFAULT_PRIME) -> DataFrame:
    """``(residue, n_values, n_lines, min_item, max_item)`` for residues mod p shared by 2+ distinct values.

    Lines are first counted per value (partial aggregation), then values are
    grouped by residue.
    """
    per_value = items.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
    per_res = per_value.groupBy(F.pmod(F.col("item"), F.lit(p)).cast("bigint").alias("residue")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.sum("_n").cast("bigint").alias("n_lines"),
        F.min("item").alias("min_item"),
        F.max("item").alias("max_item"),
    )
    return per_res.where(F.col("n_values") >= 2)
