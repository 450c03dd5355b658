"""Hashed maximum-entropy language model with a class-factored softmax, trained on a whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.storage import Workspace
from trisketch.llm.text_hashing import mix, prefix_hashes, stretch_hashes, text_blocks, words

#: Frequent words whose counts every executor holds; all others are looked up by a join.
FREQUENT = 1 << 16
#: The most frequent words have classes of their own, the end of a text has one, and the rest go by their ending.
CLASSES, OWN_CLASSES = 64, 31
#: Rows of weights for each kind of feature: the word before, the word before that, and the classes of both.
ROWS = 1 << 13
BATCH = 4096
_END = np.uint64(0x5F3759DF5F3759DF)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Model(NamedTuple):
    """Counts of frequent words (sorted by hash), classes and weights; all of fixed size."""

    frequent: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    class_totals: np.ndarray
    weights: np.ndarray
    tokens: int
    distinct: int


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and text of every token: the words of each text and one end."""
    data = _LOWER[data]
    starts, ends, before = words(data, offsets)
    n = len(offsets) - 1
    to = np.arange(len(starts)) + np.repeat(np.arange(n), np.diff(before))
    tokens, endings = np.full(len(starts) + n, _END), np.zeros(len(starts) + n, np.int64)
    tokens[to] = mix(stretch_hashes(prefix_hashes(data), starts, ends))
    last = data[ends - 1].astype(np.int64) * 31 + data[np.maximum(ends - 2, starts)]
    endings[to] = OWN_CLASSES + 1 + last % (CLASSES - OWN_CLASSES - 1)
    return tokens, endings, np.repeat(np.arange(n), np.diff(before) + 1)


def classes_of(tokens: np.ndarray, endings: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The class of each token; ``own`` holds the sorted hashes of words with a class of their own."""
    found = np.where(tokens == _END, OWN_CLASSES, endings)
    if len(own):
        at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
        found = np.where(own[at] == tokens, at, found)
    return found


def contexts(tokens: np.ndarray, classes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Three rows of weights for each token, from the two tokens before it in its text."""
    before = []
    for gap in (1, 2):
        word, group = np.zeros(len(tokens), np.uint64), np.full(len(tokens), CLASSES)
        same = owner[gap:] == owner[:-gap]
        word[gap:][same], group[gap:][same] = tokens[:-gap][same], classes[:-gap][same]
        before.append((word, group))
    (one, near), (two, far) = before
    rows = [(one % np.uint64(ROWS)).astype(np.int64), (two % np.uint64(ROWS)).astype(np.int64), (near * (CLASSES + 1) + far) % ROWS]
    return np.stack([row + ROWS * kind for kind, row in enumerate(rows)])


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each column of ``rows``."""
    logits = weights[rows[0]] + weights[rows[1]] + weights[rows[2]]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(axis=1, keepdims=True)


def take_step(weights: np.ndarray, past: np.ndarray, rows: np.ndarray, classes: np.ndarray, rate: float = 0.3) -> None:
    """One gradient step in place; ``past`` holds the squared gradients of each row so far."""
    error = class_chances(weights, rows)
    error[np.arange(len(classes)), classes] -= 1
    for row in rows:
        order = np.argsort(row)
        starts = np.flatnonzero(np.append(True, np.diff(row[order]) > 0))
        slope, at = np.add.reduceat(error[order], starts), row[order][starts]
        past[at] += (slope * slope).mean(axis=1)
        weights[at] -= rate * slope / np.sqrt(past[at] + 1e-6)[:, None]


def train(docs: DataFrame, work: Workspace) -> tuple[Model, DataFrame]:
    """A model of all ``docs`` (``text``) and the count of every word (``word``, ``n``).

    Every partition takes gradient steps over all its texts, and the weights
    are averaged by how often each was used.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            tokens, endings, _ = tokens_of(data, offsets)
            found, first, times = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(endings[first]), pa.array(times)], ["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, ending long, n long").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    vocabulary = work.store(counted)
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    top["word"] = top["word"].to_numpy(np.int64).view(np.uint64)
    own = np.sort(top["word"][top["word"] != _END].to_numpy()[:OWN_CLASSES])
    top = top.sort_values("word")
    # Rows of each class: a word counts once more than it occurs, and each class has room for one unknown word.
    endings = vocabulary.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("mass"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    totals = np.ones(CLASSES)
    totals[endings["ending"].to_numpy(int)] += endings["mass"].to_numpy(float)
    totals[OWN_CLASSES] += totals[0] - 1  # the end has ending 0
    totals[0] = 1
    alone = top[top["word"].isin(own)]
    np.subtract.at(totals, alone["ending"].to_numpy(int), alone["n"].to_numpy(float) + 1)
    totals[: len(own)] = alone["n"].to_numpy(float) + 2

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, past = np.zeros((3 * ROWS, CLASSES), np.float32), np.zeros(3 * ROWS, np.float32)
        used = np.zeros(3 * ROWS, np.int64)
        for _, data, offsets in text_blocks(batches):
            tokens, endings, owner = tokens_of(data, offsets)
            classes = classes_of(tokens, endings, own)
            rows = contexts(tokens, classes, owner)
            used += np.bincount(rows.ravel(), minlength=len(used))
            for at in range(0, len(tokens), BATCH):
                take_step(weights, past, rows[:, at : at + BATCH], classes[at : at + BATCH])
        parts = [(k, (w * u[:, None]).astype("<f4").tobytes(), u.astype("<i8").tobytes()) for k, (w, u) in enumerate(zip(np.split(weights, 24), np.split(used, 24), strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*parts, strict=True)], ["part", "weights", "used"])

    def average(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(w, "<f4").reshape(-1, CLASSES).astype(float) for w in part["weights"])
        used = sum(np.frombuffer(u, "<i8") for u in part["used"])
        return pd.DataFrame({"part": part["part"][:1], "weights": [(total / np.maximum(used, 1)[:, None]).astype("<f4").tobytes()]})

    learnt = docs.select("text").mapInArrow(learn, "part long, weights binary, used binary").groupBy("part").applyInPandas(average, "part long, weights binary").collect()  # 24 rows
    weights = np.concatenate([np.frombuffer(r.weights, "<f4").reshape(-1, CLASSES) for r in sorted(learnt)]) if learnt else np.zeros((3 * ROWS, CLASSES), np.float32)
    tokens, distinct = int(endings["n"].sum()), int(endings["words"].sum())
    return Model(top["word"].to_numpy(), top["n"].to_numpy(np.int64), own, totals, weights, tokens, distinct), vocabulary.select("word", "n")


def score(docs: DataFrame, model: Model, vocabulary: DataFrame, work: Workspace) -> DataFrame:
    """Log10 probabilities of the whole texts of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_tokens, n_known, base_score`` (add-one unigram model)
    and ``score``. The chance of a token is that of its class, given the two
    tokens before, times its share of the class. A null or empty text is its end
    alone. Repeated rows are each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row_id = shared.value, TaskContext.get().partitionId() << 36
        for rows, data, offsets in text_blocks(batches):
            tokens, endings, owner = tokens_of(data, offsets)
            classes = classes_of(tokens, endings, m.own)
            found = contexts(tokens, classes, owner)
            chances = np.concatenate([class_chances(m.weights, found[:, i : i + BATCH])[np.arange(len(classes[i : i + BATCH])), classes[i : i + BATCH]] for i in range(0, len(tokens), BATCH)])
            of_class = np.log10(np.maximum(chances, 1e-30)) - np.log10(m.class_totals[classes])
            counts = np.zeros(len(tokens), np.int64)
            if len(m.frequent):
                at = np.minimum(np.searchsorted(m.frequent, tokens), len(m.frequent) - 1)
                counts = np.where(m.frequent[at] == tokens, m.counts[at], 0)
            n, rare = rows.num_rows, counts == 0
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(owner[rare], minlength=n))), pa.int32()), pa.array(tokens[rare].view(np.int64)))
            sums = [np.bincount(owner, x, n) for x in (np.log10(counts + 1.0), of_class)]
            columns = [np.arange(n) + row_id, np.bincount(owner, minlength=n), np.bincount(owner, ~rare, n).astype(np.int64), *sums]
            row_id += n
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, columns), lists], ["doc_id", "row_id", "n_tokens", "n_known", "counts", "classes", "rare"])

    rated = work.store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, row_id long, n_tokens long, n_known long, counts double, classes double, rare array<long>"))
    rare = rated.select("row_id", F.explode("rare").alias("word")).join(vocabulary, "word")
    more = rare.groupBy("row_id").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("more"), F.count(F.lit(1)).alias("known"))
    counts = F.col("counts") + F.coalesce("more", F.lit(0.0))
    return rated.join(more, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (counts - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (counts + F.col("classes")).alias("score"),
    )


def score_corpus(docs: DataFrame, in_training: Column) -> DataFrame:
    """``score`` of all ``docs`` by a model of those for which ``in_training`` holds, with ``train_tokens``."""
    work = Workspace(docs.sparkSession)
    model, vocabulary = train(docs.where(in_training), work)
    return score(docs, model, vocabulary, work).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
