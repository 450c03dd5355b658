"""Small helpers shared by operators."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into a single row.

    The rows are stacked with ``unionByName`` and folded by one global
    aggregate, so no join (and no cartesian product) is planned. Every input
    must produce exactly one row, as a global aggregate does.
    """
    columns: list[str] = []
    for f in frames:
        for c in f.columns:
            if c in columns:
                raise ValueError(f"column {c!r} appears in more than one input")
            columns.append(c)
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def require(condition: bool, message: str) -> None:
    """Parameter check raised before any data is read."""
    if not condition:
        raise ValueError(message)


def shared_folder(spark: SparkSession) -> str:
    """The folder shared by driver and executors, named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. A cluster must
    name one, since its machines cannot read each other's disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="trisketch-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the session's shared folder.

    Used for intermediates that a plan reads several times (the simple edge
    set, per-batch stream tables) and for each round of an iterative job:
    without it each branch of the plan would recompute them from the raw
    tables. Stored tables survive lost executors, end the lineage of later
    plans, and tell the optimizer their size.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/trisketch/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled so that rows of equal ``keys`` meet, for a grouping by them that joins few rows.

    Spark otherwise groups within each task first, which then holds nearly all rows of
    its input file, or spills them. Here a task holds the keys of its share only.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize_by(df: DataFrame, *keys: str, dealt: bool = False) -> DataFrame:
    """:func:`materialize`, stored in buckets of ``keys``, so that joins on them do not shuffle the table again.

    ``dealt`` tells that ``df`` ends with a grouping by ``keys``, so that it need not be shuffled for its buckets.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"trisketch_{uuid.uuid4().hex}"
    path = f"{shared_folder(spark).rstrip('/')}/trisketch/tables/{name}"
    rows = df if dealt else dealt_by(df, *keys)
    rows.write.bucketBy(parts, *keys).options(path=path, compression="zstd").saveAsTable(name)
    table = spark.table(name)
    table._stored_at, table._stored_as = path, name
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`materialize` or :func:`materialize_by` returned and that no later step reads."""
    for table in tables:
        spark = table.sparkSession
        if name := getattr(table, "_stored_as", None):
            spark.sql(f"DROP TABLE {name}")
        path = spark._jvm.org.apache.hadoop.fs.Path(table._stored_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
