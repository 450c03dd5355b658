"""Contiguous shards of near-equal byte size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.llm.storage import Workspace, unpack, whole_rows


def shard_by_bytes(
    rows: DataFrame,
    size: Column,
    order_by: Sequence[Column],
    shards: int = 16,
    group_by: Column | None = None,
) -> DataFrame:
    """Number ``rows`` in a global order and cut them into ``shards`` of near-equal bytes.

    The rows are range-partitioned by ``order_by``; each partition sums its
    own sizes, and the prefix sums of those totals (one row per partition)
    give every row its global byte offset. A row belongs to the shard in whose
    equal share of the total it starts.

    ``group_by`` names the leading part of the order. A cut that would split a
    group moves to the nearer end of it, so each group lies in one shard. Only
    groups larger than a whole shard are split, which no cut can avoid without
    unbalancing the shards.

    Adds ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each
    shard), replacing columns of those names. Null or negative sizes count as
    0; rows of equal order, repeated rows too, each get a slot of their own in
    an unspecified order. Fewer rows than shards leave some shards empty, and
    an empty table stays empty. Every row is written once to the checkpoint
    folder, so pass keys rather than texts where those suffice.
    """
    work = Workspace(rows.sparkSession)
    keys = [f"k{i}" for i in range(len(order_by))]
    keyed = rows.select(
        whole_rows(rows).alias("row"),
        F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("bytes"),
        (F.lit(0) if group_by is None else group_by).alias("group"),
        *[c.alias(k) for k, c in zip(keys, order_by, strict=True)],
        F.monotonically_increasing_id().alias("tie"),
    )
    within = Window.partitionBy("part").orderBy(*keys, "tie").rowsBetween(Window.unboundedPreceding, 0)
    ranged = work.store(
        keyed.repartitionByRange(*keys, "tie")
        .withColumn("part", F.spark_partition_id())
        .withColumn("bytes_to", F.sum("bytes").over(within))
        .withColumn("rows_to", F.count(F.lit(1)).over(within))
        .drop(*keys, "tie")
    )

    # One row per partition: small enough for one task and for every executor.
    totals = ranged.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(everything).alias("total"),
    )
    share = F.expr(f"({shards} * (bytes_before + bytes_to - bytes)) div total")
    placed = ranged.join(F.broadcast(offsets), "part").select(
        "row",
        "bytes",
        "group",
        "total",
        (F.col("bytes_before") + F.col("bytes_to") - F.col("bytes")).alias("start"),
        (F.col("rows_before") + F.col("rows_to")).alias("rank"),
        F.when(F.col("total") > 0, F.least(share, F.lit(shards - 1))).otherwise(0).cast("int").alias("shard"),
    )
    if group_by is not None:
        # The group at the head of a shard is the only one that its cut can split.
        heads = placed.groupBy("shard").agg(F.min_by("group", "rank").alias("group")).select("group").distinct()
        # The cut lies at the nearer end if the whole group follows its middle.
        middle = F.expr(f"({shards} * (2 * min(start) + sum(bytes))) div (2 * max(total))")
        moved = (
            placed.join(F.broadcast(heads), "group")
            .groupBy("group")
            .agg(F.least(middle, F.lit(shards - 1)).cast("int").alias("whole"), (F.sum("bytes") * shards <= F.max("total")).alias("fits"))
            .where("fits AND whole IS NOT NULL")
            .select("group", "whole")
        )
        placed = placed.join(F.broadcast(moved), "group", "left").withColumn("shard", F.coalesce("whole", "shard"))
    firsts = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    numbered = placed.join(F.broadcast(firsts), "shard")
    return unpack(numbered, "row", shard=F.col("shard"), slot=F.col("rank") - F.col("first"))
