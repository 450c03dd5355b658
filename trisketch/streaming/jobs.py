"""Streaming jobs over stored text streams.

Each job reads its source with ``readStream`` (Parquet files, a folder or a
single file), keeps its progress in a checkpoint folder, and writes results
that are safe to replay:

* a line counts once, by its ``(batch_id, line_no)``: each micro-batch drops
  the lines whose keys an earlier one stored, however late they arrive;
* ``foreachBatch`` sinks write each micro-batch as its own ``epoch``
  partition with dynamic overwrite, so Spark's retry of a micro-batch
  rewrites the same files instead of appending;
* running tables (histogram, sketch) are stored as increments, which are
  folded into a total from time to time.

A restart with the same checkpoint resumes after the last committed
micro-batch: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.hashing import DEFAULT_PRIME, HashRow
from trisketch.operators.frequency import largest_changes, range_filter
from trisketch.operators.sketch import SketchSpec, count_sketch
from trisketch.plans.stream_reports import stream_report
from trisketch.sources.item_stream import LINE_KEY, parse_stream_lines, stream_source
from trisketch.streaming.storage import read_epochs, read_running, unseen_lines, write_epoch, write_increment, write_keys

SIZES_SCHEMA = "batch_id bigint, n_items bigint"
COUNTS_SCHEMA = "batch_id bigint, item bigint, freq bigint"
QUARANTINE_SCHEMA = "batch_id bigint, line_no int, line string, reason string"
ITEMS_SCHEMA = "batch_id bigint, line_no int, item bigint"
HISTOGRAM_SCHEMA = "item bigint, freq bigint"
SECONDS_SCHEMA = "second bigint, item bigint, freq bigint"
SKETCH_SCHEMA = "row_id int, bucket int, counter bigint"


@dataclass(frozen=True)
class Trigger:
    """How a job runs: ``available_now`` drains what exists and stops; otherwise a processing-time trigger."""

    available_now: bool = True
    processing_time: str = "100 milliseconds"
    max_files_per_trigger: int | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.processing_time)


def _source_schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


class ThresholdReached(Exception):
    """Ends a live run before it takes a micro-batch that can no longer count."""


def _run(query, trigger: Trigger, reached: threading.Event | None = None):
    """Wait for a run that drains its source, or for a live one that ends once ``reached`` is set."""
    if trigger.available_now:
        query.awaitTermination()
    elif reached is not None:
        while query.isActive and not reached.wait(0.2):
            pass
        if reached.is_set():
            query.stop()
        else:
            query.awaitTermination()  # raises what ended it
    return query


def _run_lines(
    spark: SparkSession,
    source: str,
    out_dir: str,
    name: str,
    trigger: Trigger,
    write: Callable[[DataFrame, int], None],
    reached: threading.Event | None = None,
    also: Sequence[str] = (),
):
    """Give ``write`` the parsed lines of each micro-batch that no earlier one held.

    They come with the columns ``also`` of the source. Lines are parsed before
    they are compared, so only the text of those that are no items is shuffled.
    """
    raw = stream_source(spark, source, _source_schema(spark, source), trigger.max_files_per_trigger)
    keys = os.path.join(out_dir, "keys", name)

    def handle(df: DataFrame, epoch_id: int) -> None:
        if reached is not None and reached.is_set():
            raise ThresholdReached
        lines = parse_stream_lines(df.select(*LINE_KEY, "line", *also))
        short = lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        parsed = unseen_lines(short, keys, epoch_id).persist()
        try:
            write_keys(parsed, keys, epoch_id)
            write(parsed, epoch_id)
        finally:
            parsed.unpersist()

    writer = raw.writeStream.foreachBatch(handle).option("checkpointLocation", _ckpt(out_dir, name))
    return _run(trigger.apply(writer).start(), trigger, reached)


def _ckpt(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "_checkpoints", name)


# --- items -----------------------------------------------------------------


def item_stream_job(spark: SparkSession, source: str, out_dir: str, trigger: Trigger = Trigger()):
    """Parse a stored line stream into ``items/`` ``(batch_id, line_no, item)``, each line once."""

    def write(parsed: DataFrame, epoch_id: int) -> None:
        items = parsed.where(F.col("reason").isNull()).select("batch_id", "line_no", "item")
        write_epoch(items, os.path.join(out_dir, "items"), epoch_id)

    return _run_lines(spark, source, out_dir, "items", trigger, write)


def read_items(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, os.path.join(out_dir, "items"), ITEMS_SCHEMA)


# --- per-batch counts, sizes and quarantine ----------------------------------


def _write_batch_tables(
    parsed: DataFrame,
    epoch_id: int,
    out_dir: str,
    threshold: int | None,
    quarantine: bool,
    reached: threading.Event | None = None,
) -> None:
    """Store one micro-batch: line counts per batch, item counts per batch and (optionally) the quarantine.

    With a threshold, item counts are not stored once ``threshold`` lines lie
    before all batches of the micro-batch: earlier lines only grow as late
    batches arrive, so these are never admitted. Once as many lines are stored,
    ``reached`` is set.
    """
    spark = parsed.sparkSession
    parsed = parsed.persist()
    try:
        sizes = parsed.groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_items"))
        write_epoch(sizes, os.path.join(out_dir, "sizes"), epoch_id)
        counts = (
            parsed.where(F.col("reason").isNull())
            .groupBy("batch_id", "item")
            .agg(F.count(F.lit(1)).cast("bigint").alias("freq"))
        )
        if threshold is not None:
            first = sizes.agg(F.min("batch_id")).first()[0]
            before = read_batch_sizes(spark, out_dir).where(F.col("batch_id") < F.lit(first)).agg(F.sum("n_items")).first()[0]
            counts = counts.where(F.lit((before or 0) < threshold))
        write_epoch(counts, os.path.join(out_dir, "counts"), epoch_id)
        if quarantine:
            bad = parsed.where(F.col("reason").isNotNull()).select("batch_id", "line_no", "line", "reason")
            write_epoch(bad, os.path.join(out_dir, "quarantine"), epoch_id)
        if reached is not None and (read_batch_sizes(spark, out_dir).agg(F.sum("n_items")).first()[0] or 0) >= threshold:
            reached.set()
    finally:
        parsed.unpersist()


def stream_ingest_job(
    spark: SparkSession,
    source: str,
    out_dir: str,
    trigger: Trigger = Trigger(),
    threshold: int | None = None,
):
    """Store per-batch item counts, per-batch line counts and a quarantine of non-item lines.

    A live run (``available_now=False``) with a ``threshold`` returns once that
    many lines are stored; without one it goes on and its query is returned.
    """
    reached = _stop_event(trigger, threshold)

    def write(parsed: DataFrame, epoch_id: int) -> None:
        _write_batch_tables(parsed, epoch_id, out_dir, threshold, quarantine=True, reached=reached)

    return _run_lines(spark, source, out_dir, "ingest", trigger, write, reached)


def _stop_event(trigger: Trigger, threshold: int | None) -> threading.Event | None:
    return None if trigger.available_now or threshold is None else threading.Event()


def read_batch_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_id, n_items)`` folded over all stored epochs."""
    raw = read_epochs(spark, os.path.join(out_dir, "sizes"), SIZES_SCHEMA)
    return raw.groupBy("batch_id").agg(F.sum("n_items").cast("bigint").alias("n_items"))


def read_batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_id, item, freq)`` folded over all stored epochs."""
    raw = read_epochs(spark, os.path.join(out_dir, "counts"), COUNTS_SCHEMA)
    return raw.groupBy("batch_id", "item").agg(F.sum("freq").cast("bigint").alias("freq"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_SCHEMA)


def text_stream_job(
    spark: SparkSession,
    out_dir: str,
    source_format: str = "text",
    options: dict[str, str] | None = None,
    path: str | None = None,
    threshold: int | None = None,
    trigger: Trigger = Trigger(),
):
    """Store per-batch sizes, item counts and quarantine of a plain text stream (one item per line).

    For sources without batch ids – a socket, a folder of text files – each
    micro-batch is one batch and its epoch id is the batch id, so batch
    admission follows processing-time batches; ``line_no`` is a position id
    within the micro-batch. Text folders and other
    replayable sources recover exactly from the checkpoint; a socket cannot
    replay, so a restart there resumes with whatever the socket sends next.
    """
    reader = spark.readStream.format(source_format)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if trigger.max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(trigger.max_files_per_trigger))
    raw = reader.load(path) if path is not None else reader.load()
    lines = raw.select(F.col("value").alias("line"))

    def handle(df: DataFrame, epoch_id: int) -> None:
        numbered = df.select(
            F.lit(int(epoch_id)).cast("bigint").alias("batch_id"),
            F.monotonically_increasing_id().alias("line_no"),
            "line",
        )
        _write_batch_tables(parse_stream_lines(numbered), epoch_id, out_dir, threshold, quarantine=True)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", _ckpt(out_dir, "text"))
    return _run(trigger.apply(writer).start(), trigger)


# --- running tables -----------------------------------------------------------


def histogram_upsert_job(
    spark: SparkSession,
    source: str,
    out_dir: str,
    left: int = 5,
    right: int = 200,
    trigger: Trigger = Trigger(),
):
    """Keep ``histogram/`` – exact frequency of every in-range item – updated batch by batch."""

    def write(parsed: DataFrame, epoch_id: int) -> None:
        items = range_filter(parsed.where(F.col("reason").isNull()), left, right)
        added = items.groupBy("item").agg(F.count(F.lit(1)).cast("bigint").alias("freq"))
        write_increment(added, os.path.join(out_dir, "histogram"), epoch_id, HISTOGRAM_SCHEMA, "freq")

    return _run_lines(spark, source, out_dir, "histogram", trigger, write)


def read_histogram(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_running(spark, os.path.join(out_dir, "histogram"), HISTOGRAM_SCHEMA, "freq")


def sketch_upsert_job(
    spark: SparkSession,
    source: str,
    out_dir: str,
    spec: SketchSpec,
    left: int = 5,
    right: int = 200,
    trigger: Trigger = Trigger(),
):
    """Keep ``sketch/`` – the Count Sketch of in-range items – updated cell by cell.

    A micro-batch adds at most ``D·W`` cells, whatever its length.
    """

    def write(parsed: DataFrame, epoch_id: int) -> None:
        cells = count_sketch(range_filter(parsed.where(F.col("reason").isNull()), left, right), spec)
        write_increment(cells, os.path.join(out_dir, "sketch"), epoch_id, SKETCH_SCHEMA, "counter")

    return _run_lines(spark, source, out_dir, "sketch", trigger, write)


def read_sketch(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_running(spark, os.path.join(out_dir, "sketch"), SKETCH_SCHEMA, "counter")


# --- trends ---------------------------------------------------------------------


def item_seconds_job(spark: SparkSession, source: str, out_dir: str, trigger: Trigger = Trigger()):
    """Keep ``seconds/`` – the frequency of every item in every second of stream time – updated batch by batch.

    A line belongs to the second of its ``batch_time``, so a batch that lands
    late adds to a past second and thereby corrects it.
    """

    def write(parsed: DataFrame, epoch_id: int) -> None:
        items = parsed.where(F.col("reason").isNull() & F.col("batch_time").isNotNull())
        added = items.groupBy(F.unix_seconds("batch_time").alias("second"), "item").agg(F.count(F.lit(1)).alias("freq"))
        write_increment(added, os.path.join(out_dir, "seconds"), epoch_id, SECONDS_SCHEMA, "freq")

    return _run_lines(spark, source, out_dir, "seconds", trigger, write, also=["batch_time"])


def read_trending_items(spark: SparkSession, out_dir: str, top: int = 10) -> DataFrame:
    """``(second_start, item, freq, prev_freq)``: the ``top`` changes of every second, as known by now.

    It may be read while the job runs; late batches change what it says about the past.
    """
    counts = read_running(spark, os.path.join(out_dir, "seconds"), SECONDS_SCHEMA, "freq")
    return largest_changes(counts, "second", top).withColumn("second", F.timestamp_seconds("second")).withColumnRenamed("second", "second_start")


# --- bounded report ------------------------------------------------------------


def stream_sketch_job(
    spark: SparkSession,
    source: str,
    out_dir: str,
    rows: Sequence[HashRow],
    depth: int = 5,
    width: int = 64,
    left: int = 5,
    right: int = 200,
    threshold: int = 10_000_000,
    trigger: Trigger = Trigger(),
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """Run the bounded sketch job on a stored line stream and return its one-row report.

    Batches are admitted whole in ``batch_id`` order while fewer than
    ``threshold`` lines lie in earlier batches. The stream stores per-batch
    sizes and counts (dropping counts of batches that can no longer be
    admitted); the report is computed from the stored tables, so late batches
    and restarts give the same answer.
    """
    SketchSpec(width, tuple(rows[:depth]), p).check()
    stream_ingest_job(spark, source, out_dir, trigger, threshold=threshold)
    sizes = read_batch_sizes(spark, out_dir)
    counts = read_batch_counts(spark, out_dir)
    return stream_report(sizes, counts, rows, depth, width, left, right, threshold, p)


def line_stream_report_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    rows: Sequence[HashRow],
    depth: int = 5,
    width: int = 64,
    left: int = 5,
    right: int = 200,
    threshold: int = 10_000_000,
    trigger: Trigger = Trigger(),
    p: int = DEFAULT_PRIME,
) -> DataFrame:
    """The bounded sketch job over any streaming DataFrame of parsed lines.

    ``lines`` is a streaming ``(batch_id, line_no, item, reason)`` where
    ``reason`` is NULL for items. Per-batch sizes and counts are stored as in
    :func:`stream_ingest_job`, and the one-row report is computed from them.
    """
    SketchSpec(width, tuple(rows[:depth]), p).check()

    reached = _stop_event(trigger, threshold)

    def handle(df: DataFrame, epoch_id: int) -> None:
        if reached is not None and reached.is_set():
            raise ThresholdReached
        _write_batch_tables(df, epoch_id, out_dir, threshold, quarantine=False, reached=reached)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", _ckpt(out_dir, "lines"))
    _run(trigger.apply(writer).start(), trigger, reached)
    sizes = read_batch_sizes(spark, out_dir)
    counts = read_batch_counts(spark, out_dir)
    return stream_report(sizes, counts, rows, depth, width, left, right, threshold, p)
