"""Hard negatives for contrastive training: vectors of another label that are nearly as close as a true match.

Scores are inner products of whole-number vectors. They are computed tile by
tile with Strassen's method, which needs only seven products of half the size
where the plain method needs eight, and are exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.llm.storage import Workspace

#: Rows of a block. A task scores one block of vectors against one of anchors.
VECTOR_BLOCK, ANCHOR_BLOCK = 16384, 16384
#: Rows of a tile, the part of a block that is multiplied at once.
TILE = 1024
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 16
#: Vectors up to this length have products that fit 64 bits, also times 100.
MAX_LENGTH = 2.0**27


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices.

    Odd sides are padded with zeros. Sums may wrap around on the way; as only
    sums and products are taken, an end result that fits 64 bits is exact.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    if n % 2 or k % 2 or m % 2:
        a = np.pad(a, ((0, n % 2), (0, k % 2)))
        b = np.pad(b, ((0, k % 2), (0, m % 2)))
        return strassen(a, b)[:n, :m]
    n, k, m = n // 2, k // 2, m // 2
    a11, a12, a21, a22 = a[:n, :k], a[:n, k:], a[n:, :k], a[n:, k:]
    b11, b12, b21, b22 = b[:k, :m], b[:k, m:], b[k:, :m], b[k:, m:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Heaps:
    """The ``k`` best ``(score, id)`` of each row; higher scores come first, then smaller ids."""

    def __init__(self, rows: int, k: int):
        self.k = k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(rows)]

    def add(self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of ``scores``, whose rows start at ``first``, where ``allowed``."""
        if scores.shape[1] > self.k:
            # Only scores that reach the tile's own k-th best can stay.
            known = np.where(allowed, scores, np.iinfo(np.int64).min)
            allowed = allowed & (scores >= np.partition(known, -self.k, axis=1)[:, -self.k, None])
        row, column = np.nonzero(allowed)
        score, vec_id = scores[row, column], ids[column]
        order = np.lexsort((vec_id, -score, row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < self.k]
        for r, s, v in zip((row[order] + first).tolist(), score[order].tolist(), vec_id[order].tolist(), strict=True):
            if len(self.heaps[r]) < self.k:
                heapq.heappush(self.heaps[r], (s, -v))
            else:
                heapq.heappushpop(self.heaps[r], (s, -v))

    def rows(self) -> list[tuple[int, int, int]]:
        """``(row, id, score)`` of all that was kept."""
        return [(r, -v, s) for r, heap in enumerate(self.heaps) for s, v in heap]


def _tiles(anchors: pd.DataFrame, among: pd.DataFrame):
    """``first anchor, first vector, scores`` for all tiles of two blocks."""
    a, b = np.stack(anchors["codes"].to_numpy()), np.stack(among["codes"].to_numpy())
    for low in range(0, len(a), TILE):
        for at in range(0, len(b), TILE):
            yield low, at, strassen(a[low : low + TILE], b[at : at + TILE].T)


def find_positives(anchors: pd.DataFrame, among: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of each anchor's own label in one pair of blocks."""
    heaps = Heaps(len(anchors), k)
    if len(anchors) and len(among):
        ids, labels, own, own_label = (f[c].to_numpy() for f in (among, anchors) for c in ("vec_id", "label"))
        for low, at, scores in _tiles(anchors, among):
            rows, columns = slice(low, low + TILE), slice(at, at + TILE)
            same = (own_label[rows, None] == labels[columns]) & (own[rows, None] != ids[columns])
            heaps.add(low, scores, same, ids[columns])
    own = anchors["vec_id"].tolist()
    return pd.DataFrame([(own[r], v, s) for r, v, s in heaps.rows()], columns=["anchor_id", "positive_id", "positive_score"])


def find_negatives(anchors: pd.DataFrame, among: pd.DataFrame, k: int, low_share: int, high_share: int) -> pd.DataFrame:
    """The ``k`` best vectors of other labels in the window of each positive, in one pair of blocks."""
    found = []
    if len(anchors) and len(among):
        ids, labels, own_label = among["vec_id"].to_numpy(), among["label"].to_numpy(), anchors["label"].to_numpy()
        positives, reached = anchors["positive_ids"].tolist(), anchors["positive_scores"].tolist()
        slots = max(len(p) for p in positives)
        # An anchor with fewer positives has empty windows, from 1 to 0, in their place.
        least, most = np.ones((slots, len(anchors)), np.int64), np.zeros((slots, len(anchors)), np.int64)
        for row, some in enumerate(reached):
            least[: len(some), row], most[: len(some), row] = low_share * some, high_share * some
        heaps = [Heaps(len(anchors), k) for _ in range(slots)]
        for low, at, scores in _tiles(anchors, among):
            rows, columns = slice(low, low + TILE), slice(at, at + TILE)
            other, hundredfold = own_label[rows, None] != labels[columns], 100 * scores
            for slot in range(slots):
                window = other & (least[slot, rows, None] <= hundredfold) & (hundredfold <= most[slot, rows, None])
                heaps[slot].add(low, scores, window, ids[columns])
        own = anchors["vec_id"].tolist()
        for slot, one in enumerate(heaps):
            found += [(own[r], positives[r][slot], reached[r][slot], v, s) for r, v, s in one.rows()]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_share: int = 50,
    high_share: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor among all rows of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Each component ``x`` becomes ``floor(scale * x)``, and the score of two
    vectors is the inner product of these whole numbers; ties go to the smaller
    ``vec_id``. An anchor's positives are its ``positives`` best other rows of
    the same label. For each of them, the ``negatives`` best rows of other
    labels count that score between ``low_share`` and ``high_share`` percent of
    the positive. The first pass over the blocks finds the positives, which set
    the windows of the second; the best of all blocks are merged.

    Rows without id or label take no part, nor do null or empty vectors, those
    with a null or non-finite component, and those longer than ``MAX_LENGTH``
    after scaling. A ``vec_id`` stored more than once counts once, with its
    smallest label and vector. Only vectors of equal dimension are compared.
    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``; no rows for an empty table.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    work = Workspace(vectors.sparkSession)
    usable = work.store(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
        .withColumn("scaled", F.transform("embedding", lambda x: x.cast("double") * scale))
        .where(squares < MAX_LENGTH**2)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.transform("scaled", lambda x: F.floor(x).cast("long")).alias("codes"))).alias("row"))
        .select("vec_id", "row.*", F.size("row.codes").alias("dimension"))
    )
    anchors = usable.where(is_anchor)
    vector_blocks = -(-usable.count() // VECTOR_BLOCK) or 1
    anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
    cell = ["dimension", "vector_block", "anchor_block"]

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        each = F.explode(F.expr(f"sequence(0L, {others - 1}L)"))
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(other, each)

    def best(found: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
        order = Window.partitionBy(keys).orderBy(F.desc(score), vec_id)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    candidates = dealt(usable, "vector_block", vector_blocks, "anchor_block", anchor_blocks)
    near = (
        dealt(anchors, "anchor_block", anchor_blocks, "vector_block", vector_blocks)
        .groupBy(cell)
        .cogroup(candidates.groupBy(cell))
        .applyInPandas(lambda a, b: find_positives(a, b, positives), "anchor_id long, positive_id long, positive_score long")
    )
    known = best(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id"))
    pairs = known.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    pairs = pairs.select("vec_id", F.col("pairs.positive_id").alias("positive_ids"), F.col("pairs.positive_score").alias("positive_scores"))
    windows = work.store(anchors.join(pairs, "vec_id"))
    far = (
        dealt(windows, "anchor_block", anchor_blocks, "vector_block", vector_blocks)
        .groupBy(cell)
        .cogroup(candidates.groupBy(cell))
        .applyInPandas(
            lambda a, b: find_negatives(a, b, negatives, low_share, high_share),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
    )
    ranked = best(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
