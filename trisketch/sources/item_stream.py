"""Text streams of integer items: de-duplication, strict parsing, quarantine.

Stored stream rows are keyed by ``(batch_id, line_no)``; rows that share that
key are copies of one line (a replayed delivery) and count once. A line is an
item when, stripped of space, tab, CR and LF at both ends, it is a strict
signed 64-bit integer. Everything else (NULL, blank, decimals, hexadecimal,
non-ASCII digits, values beyond 64 bits) goes to a quarantine with a reason.

The same column logic serves batch DataFrames and streaming DataFrames.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.functions.parsing import STREAM_PAD, extract_int64, single_integer_pattern, strict_int64_text, stripped

REASON_NULL = "null"
REASON_BLANK = "blank"
REASON_OUT_OF_RANGE = "out_of_range"
REASON_NOT_INTEGER = "not_integer"

LINE_KEY = ["batch_id", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(batch_id, line_no)``: stored copies of a line count once.

    A batch DataFrame is de-duplicated with a shuffle on the full line key, so
    a batch holding a large share of the stream still spreads over tasks. Few
    lines have copies, so they are dealt out before copies are looked for: a
    task holds the keys of its share, not those of a whole input file.
    """
    if not lines.isStreaming:
        lines = lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), *LINE_KEY)
    return lines.dropDuplicates(LINE_KEY)


def parse_stream_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``item`` (the integer, or NULL) and ``reason`` (NULL for items)."""
    value = extract_int64(line, single_integer_pattern(STREAM_PAD))
    s = stripped(line, STREAM_PAD)
    reason = (
        F.when(value.isNotNull(), F.lit(None).cast("string"))
        .when(F.col(line).isNull(), F.lit(REASON_NULL))
        .when(s == "", F.lit(REASON_BLANK))
        .when(strict_int64_text(s), F.lit(REASON_OUT_OF_RANGE))
        .otherwise(F.lit(REASON_NOT_INTEGER))
    )
    return lines.withColumn("item", value).withColumn("reason", reason)


def stream_items(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(batch_id, line_no, item)`` for every line that is an item."""
    items = parse_stream_lines(lines).where(F.col("reason").isNull()).select("batch_id", "line_no", "item")
    # Copies are equal in every column, so they are dropped after parsing and no text is shuffled.
    return distinct_lines(items) if dedupe else items


def malformed_stream_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Quarantine: ``(batch_id, line_no, line, reason)`` for every line that is not an item."""
    bad = parse_stream_lines(lines).where(F.col("reason").isNotNull()).select("batch_id", "line_no", "line", "reason")
    return distinct_lines(bad) if dedupe else bad


def stream_source(
    spark: SparkSession,
    path: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over Parquet files at ``path``.

    ``path`` is a folder of files, or one table stored as ``<name>.parquet``
    (a single file or a folder of part files). A named table is streamed
    through a one-name glob on its parent folder, which the file source
    accepts for files and folders alike. New files are picked up in
    modification-time order; ``max_files_per_trigger`` bounds how many a
    micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, name = os.path.split(path.rstrip("/"))
    if name.endswith(".parquet"):
        return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(path)
