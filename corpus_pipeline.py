"""Corpus preparation: filter, deduplicate, decontaminate and pack documents for training.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm import decontamination, jaccard_join, packing, suffix_dedup, toxicity
from trisketch.llm.queries import table, toxicity_weights
from trisketch.llm.storage import Workspace, free_names, unpack, whole_rows

#: Documents with at least this probability of being toxic are rejected.
TOXIC = 0.3
#: Words of a benchmark passage that rejects a document.
PASSAGE = 10


def _boxed(docs: DataFrame) -> DataFrame:
    """``row`` (all columns, out of reach of those that an operator adds), ``doc_id`` and ``text``."""
    return docs.select(whole_rows(docs).alias("row"), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of all labels does not take for toxic."""
    scored = toxicity.score(_boxed(docs), toxicity_weights(spark, folder), ["row"])
    return scored.where(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id from each group of near-duplicates; rows without id stay.

    Different texts of one id are different documents.
    """
    own, first = free_names(docs, "own_key", "first_key")
    keyed = docs.where("doc_id IS NOT NULL").withColumn(own, F.xxhash64("doc_id", "text"))
    groups = jaccard_join.near_duplicates(keyed.select(F.col(own).alias("doc_id"), "text")).distinct()
    ids = keyed.select("doc_id", own).distinct().join(groups.select(F.col("doc_id").alias(own), "component_id"), own)
    kept = ids.groupBy("component_id").agg(F.min(F.struct("doc_id", own)).alias(first)).select(f"{first}.*")
    once = keyed.join(kept, ["doc_id", own]).dropDuplicates(["doc_id", own])
    return once.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those of which nothing is left go."""
    cut = suffix_dedup.remove_repeats(_boxed(docs), whole_characters=True)
    whole = F.size("removed") == 0
    left = cut.where(whole | (F.octet_length("kept") > 0)).withColumn("left", F.when(whole, F.col("text")).otherwise(F.col("kept").cast("string")))
    return unpack(left, "row", text=F.col("left"), n_chars=F.length("left").cast("long")).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of ``PASSAGE`` words of a benchmark item.

    Shorter items, such as a name or a yes, also occur in clean documents and reject none.
    """
    long = F.size(decontamination.words_of(F.col("text"))) >= PASSAGE
    return decontamination.drop_contaminated(_boxed(docs), table(spark, folder, "benchmark").where(long), PASSAGE).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stored before the next one reads it."""
    work = Workspace(spark)
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, folder))
    return docs
