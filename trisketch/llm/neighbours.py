"""Nearest neighbours by inner product: a block matrix join over 8-bit vectors with exact re-ranking."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block. A task multiplies one block of queries with one of vectors.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 4096
#: Vectors of a tile, the part of a block that is multiplied at once.
TILE = 1024
#: Pairs whose exact products are computed at once.
EXACT_PAIRS = 1 << 16


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of ``vectors``, their scales, and the lengths of the coded vectors and of the errors."""
    scales = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scales).astype(np.int8)
    coded = codes * scales
    return codes, scales[:, 0], np.linalg.norm(coded, axis=1), np.linalg.norm(vectors - coded, axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query, a heap of its ``k`` best ``(inner product, -id)`` among ``vectors``.

    Products of the 8-bit codes give each product up to a bound that follows
    from the lengths of the rounding errors. Only pairs whose upper bound
    reaches the query's k-th best product so far, or the k-th best lower bound
    of the tile, are computed in double precision and put on the heap.
    """
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    worst = np.full(len(query_ids), -np.inf)
    # Sums of products of 8-bit codes are exact in single precision up to about 1,000 dimensions.
    exact = np.float32 if vectors.shape[1] <= 1000 else np.float64
    q_codes, q_scale, q_coded, q_error = quantise(queries)
    for at in range(0, len(ids), TILE):
        tile, tile_ids = vectors[at : at + TILE], ids[at : at + TILE]
        codes, scale, coded, error = quantise(tile)
        for low in range(0, len(query_ids), TILE):
            some = slice(low, low + TILE)
            about = (q_codes[some].astype(exact) @ codes.astype(exact).T) * np.outer(q_scale[some], scale)
            bound = np.outer(q_error[some], coded + error) + np.outer(q_coded[some], error)
            bound += 1e-9 * (1 + np.outer(q_coded[some], coded))
            own = query_ids[some, None] == tile_ids[None]
            least = np.where(own, -np.inf, about - bound)
            floor = worst[some]
            if len(tile_ids) > k:
                floor = np.maximum(floor, np.partition(least, -k, axis=1)[:, -k])
            rows, columns = np.nonzero((about + bound >= floor[:, None]) & ~own)
            for part in range(0, len(rows), EXACT_PAIRS):
                i, j = rows[part : part + EXACT_PAIRS] + low, columns[part : part + EXACT_PAIRS]
                products = np.einsum("ij,ij->i", queries[i], tile[j])
                # Of equal vectors, only the k of smallest id can stay.
                order = np.lexsort((tile_ids[j], -products, i))
                order = order[np.arange(len(i)) - np.searchsorted(i, i) < k]
                for row, product, vec_id in zip(i[order].tolist(), products[order].tolist(), tile_ids[j[order]].tolist(), strict=True):
                    if len(heaps[row]) < k:
                        heapq.heappush(heaps[row], (product, -vec_id))
                    elif (product, -vec_id) > heaps[row][0]:
                        heapq.heapreplace(heaps[row], (product, -vec_id))
        worst = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    return heaps


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query among all other rows of ``vectors`` (``vec_id``, ``embedding``).

    Nearness is the inner product in double precision; ties go to the smaller
    ``vec_id``. Queries and vectors are dealt into blocks of fixed size, each
    pair of blocks is one task, and the best of all blocks are merged; the
    result is exact.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without id. A ``vec_id`` stored more than once counts
    once, with its smallest vector. Only vectors of equal dimension are
    compared. Returns ``query_id, rank`` (from 1), ``vec_id, score``; fewer
    than ``k`` rows where there are fewer candidates, and none for an empty table.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
        .withColumn("dimension", F.size("embedding"))
    )
    queries = usable.where(is_query)
    vector_blocks = -(-usable.count() // VECTOR_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        each = F.explode(F.expr(f"sequence(0L, {others - 1}L)"))
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(other, each)

    def search(found: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(found) and len(among):
            query_ids, ids = found["vec_id"].to_numpy(), among["vec_id"].to_numpy()
            heaps = search_block(query_ids, np.stack(found["embedding"]), ids, np.stack(among["embedding"]), k)
            rows = [(q, -vec_id, score) for q, heap in zip(query_ids.tolist(), heaps, strict=True) for score, vec_id in heap]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    cell = ["dimension", "vector_block", "query_block"]
    best = (
        dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks)
        .groupBy(cell)
        .cogroup(dealt(usable, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(cell))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
