"""Toxicity classifier: logistic regression over hashed n-grams, trained by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trisketch.llm.text_hashing import combine, frugal, text_blocks, word_hashes

BITS = 20
#: Most labelled documents that the model is trained on, taken evenly by a hash of doc_id.
TRAINING_DOCS = 20_000
#: Words are runs of digits, letters and characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs that skip a word, and the text each occurs in.

    Feature 0 stands in every text; its weight is the bias.
    """
    hashes, before = word_hashes(data, offsets, _BETWEEN)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    found, owners = [np.zeros(len(offsets) - 1, np.uint64), hashes], [np.arange(len(offsets) - 1), owner]
    for gap in (1, 2):
        same = owner[:-gap] == owner[gap:]
        found.append(combine(hashes[:-gap][same], hashes[gap:][same] + np.uint64(gap)))
        owners.append(owner[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def train_ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = 5, alpha: float = 0.3, beta: float = 1.0, l1: float = 10.0, l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` online passes over ``(distinct features, label)`` pairs.

    Each weight has a learning rate of its own, which falls with its past
    gradients, and stays exactly 0 until its gradients outweigh ``l1``.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha * w
            n[at] += error * error
    return weights(slice(None))


def train(labelled: DataFrame, max_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the weights that are not 0, learnt from ``doc_id, text, label``.

    At most ``max_docs`` documents are used, evenly chosen by a hash of their
    id, so one task can pass over their features in a fixed order. Rows
    without label are left out. Without any rows there are no weights.
    """

    @frugal
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found, owner = features(data, offsets)
            distinct = np.unique(owner << BITS | found)
            cuts = np.searchsorted(distinct, np.arange(1, rows.num_rows) << BITS)
            lists = [x.astype("<i4").tobytes() for x in np.split(distinct & ((1 << BITS) - 1), cuts)]
            yield pa.RecordBatch.from_arrays([rows["place"], rows["label"], pa.array(lists, pa.binary())], ["place", "label", "features"])

    @frugal
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = [(np.frombuffer(f, "<i4"), y) for b in batches for f, y in zip(b["features"], b["label"], strict=True)]
        learnt = train_ftrl(examples)
        at = np.flatnonzero(learnt)
        yield pd.DataFrame({"at": at, "weight": learnt[at]})

    rows = labelled.where("label IS NOT NULL").select(F.xxhash64("doc_id", "text").alias("place"), F.col("label").cast("int").alias("label"), "text")
    extracted = rows.mapInArrow(extract, "place long, label int, features binary")
    fitted = extracted.repartition(1).sortWithinPartitions("place").mapInPandas(fit, "at long, weight double").toPandas()
    return fitted["at"].to_numpy(np.int64), fitted["weight"].to_numpy(float)


def sample_labels(labels: DataFrame, max_docs: int = TRAINING_DOCS) -> DataFrame:
    """``doc_id, label`` of at most ``max_docs`` documents; one labelled differently counts as toxic."""
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)


def score(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray], columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) and ``score``, the probability that a text is toxic.

    Every text is scored whole; a null or empty one gets the probability of a
    text without known signs. Repeated rows are each scored, and a column named
    ``score`` is replaced. ``weights`` are at most 2**BITS numbers, so every
    executor can hold them.
    """
    kept = [c for c in columns or docs.columns if c.lower() != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @frugal
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << BITS)
        dense[shared.value[0]] = shared.value[1]
        for rows, data, offsets in text_blocks(batches):
            found, owner = features(data, offsets)
            known = dense[found] != 0
            distinct = np.unique(owner[known] << BITS | found[known])
            sums = np.bincount(distinct >> BITS, dense[distinct & ((1 << BITS) - 1)], rows.num_rows)
            rated = pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
            yield pa.RecordBatch.from_arrays([*map(rows.column, kept), rated], [*kept, "score"])

    schema = StructType([docs.schema[c] for c in kept] + [StructField("score", DoubleType())])
    read = kept if "text" in kept else [*kept, "text"]
    return docs.select(*[f"`{c}`" for c in read]).mapInArrow(rate, schema)
