"""Ready-to-run jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trisketch.llm import decontamination, jaccard_join, language_model, neighbours, packing, sharding, suffix_dedup, toxicity, url_filter

#: Which hosts and paths the pages of a crawl are taken from.
PAGE_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in a benchmark item, and in which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size(decontamination.hit_words(F.col("hit_spans"))).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document; copies of a text lie together."""
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    order = [F.col("text_hash"), F.col("doc_id")]
    shards = sharding.shard_by_bytes(docs, F.col("size"), order, shards=16, group_by=F.col("text_hash"))
    return shards.drop("text_hash").withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def toxicity_weights(spark: SparkSession, folder: str, fold: Column | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A model learnt from the labelled documents, or only from those with ``fold``."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    sample = toxicity.sample_labels(labels if fold is None else labels.where(fold))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.train(docs.join(F.broadcast(sample), "doc_id"))  # at most TRAINING_DOCS labels


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that a quarter of the documents is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = toxicity_weights(spark, folder, ~held_out)
    scored = toxicity.score(table(spark, folder, "documents"), weights, ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every 20th vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier passage of 100 bytes, and what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model that a seventh of the documents is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = language_model.score_corpus(table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL filter lets each page into the corpus, and the rule that decides; pages without one stay."""
    pages = table(spark, folder, "pages").select("page_id", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path"))
    rule, verdict = url_filter.judge(F.col("host"), F.col("path"), PAGE_RULES, default="allow")
    return pages.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
