"""Intermediate tables in the checkpoint folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster
    must name one, since executors cannot read another machine's disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="trisketch-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


class Workspace:
    """Tables written once and read several times by one job.

    Written tables survive lost executors, and their lineage ends at the
    files. ``drop`` removes tables of this workspace that no later step reads.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/llm-{uuid.uuid4().hex}"
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table._stored_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this workspace stored."""
        jvm = self.spark._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(table._stored_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def whole_rows(df: DataFrame) -> F.Column:
    """All columns of ``df`` as one struct, so that helper columns cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def unpack(df: DataFrame, row: str, **added: F.Column) -> DataFrame:
    """The fields of struct ``row`` followed by ``added``, which replace fields of the same name."""
    taken = {c.lower() for c in added}
    fields = [f.name for f in df.schema[row].dataType.fields if f.name.lower() not in taken]
    return df.select(*[df[row].getField(f).alias(f) for f in fields], *[c.alias(n) for n, c in added.items()])


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        found.append(name)
    return found
