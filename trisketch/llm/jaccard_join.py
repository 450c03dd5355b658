"""Exact n-gram Jaccard join of documents with R-trees over count vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.components import connected_components
from trisketch.llm.storage import Workspace
from trisketch.llm.text_hashing import combine, frugal, mix, return_memory, text_blocks, word_hashes

SHINGLE = 5
#: Shingles are hashed into this many groups; a document's counts are its point in the tree.
GROUPS = 256
#: Counters that tell common shingles from rare ones.
COUNTER_BITS = 18
#: Entries that one task compares when it looks for shared shingles.
BUCKET_ENTRIES = 500_000
#: Entries that a task holds before it sends them on.
FLUSH_ENTRIES = 250_000
#: Size of the bitmap that tells which documents may have a link (16 MB).
FILTER_BITS = 27
#: Points of a leaf and children of a node of the tree.
NODE = 16
#: Rare shingles that linked documents share at least, if they have so many.
SHARED = 4
#: Members of a larger block with which all others are compared first: one, then some more where it is crowded.
CENTRES = (1, 12)
#: Blocks of this many sets are compared with one member first; smaller ones are left to the tree.
SEVERAL = 8
#: Blocks of this many sets are crowded, and mostly hold the same sets as other blocks.
CROWDED = 64
#: Bits of a set's signature, which rules out most pairs without moving their shingles.
SIGNATURE_BITS = 4096
#: Points that one search compares; larger blocks are searched tile by tile.
TILE = 2_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, by text and hash, and the text of each.

    A text of fewer words than ``SHINGLE``, but not none, is one shorter shingle.
    """
    hashes, before = word_hashes(data, offsets)
    lengths = np.diff(before)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(np.arange(len(hashes)) + SHINGLE <= before[owner + 1])
    found, owners = [combine(*[hashes[at + k] for k in range(SHINGLE)])], [owner[at]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(lengths == length)
        found.append(combine(*[hashes[before[short] + k] for k in range(length)]))
        owners.append(short)
    found, owners = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(found)
    order = order[np.argsort(owners[order].astype(_small(len(lengths))), kind="stable")]
    found, owners = found[order], owners[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[first], owners[first]


def _small(n: int) -> type:
    return np.uint16 if n < 1 << 16 else np.int64


def set_keys(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One key for each set of shingles; equal sets have equal keys."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def signatures(found: np.ndarray, owners: np.ndarray, rows: int) -> np.ndarray:
    """``SIGNATURE_BITS`` bits for each set, in words of 64, with one set for each shingle."""
    bits = np.zeros((rows, SIGNATURE_BITS), np.uint8)
    bits[owners, ((found >> np.uint64(20)) % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1).view(np.int64)


def rare_shingles(found: np.ndarray, owners: np.ndarray, sizes: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Places of the shingles of which two linked documents must share some.

    With all shingles in one global order, rare ones first, documents that
    link share ``SHARED`` of the first n - ceil(0.8 n) + ``SHARED`` of each
    (small sets: as many as they must have in common).
    """
    common = counters[found >> np.uint64(64 - COUNTER_BITS)]
    order = np.argsort(common, kind="stable")
    order = order[np.argsort(owners[order].astype(_small(len(sizes))), kind="stable")]
    starts = np.cumsum(sizes) - sizes
    overlap = -(-8 * sizes // 10)
    kept = np.arange(len(found)) - starts[owners] < (sizes - overlap + np.minimum(SHARED, overlap))[owners]
    return order[kept]


def pack_counts(found: np.ndarray, owners: np.ndarray, rows: int) -> list[bytes]:
    """How many shingles of each set fall into each of ``GROUPS`` groups: a byte each, or four if any count needs more."""
    counts = np.bincount(owners * GROUPS + (found % np.uint64(GROUPS)).astype(np.int64), minlength=rows * GROUPS).reshape(rows, GROUPS)
    return [c.astype("<u4" if c.max() > 255 else np.uint8).tobytes() for c in counts]


def unpack_counts(packed: pd.Series) -> np.ndarray:
    """The count vectors that ``pack_counts`` made, one a row."""
    return np.stack([np.frombuffer(c, np.uint8 if len(c) == GROUPS else "<u4").astype(np.int32) for c in packed])


def pack_entries(entries: np.ndarray) -> bytes:
    """Pairs of a shingle and a set's key in 13 bytes each: the upper 40 bits of the shingle, all of the key.

    Shingles that differ only below look shared, which adds candidates but loses none.
    """
    return np.ascontiguousarray(entries, "<u8").view(np.uint8)[:, 3:].tobytes()


def unpack_entries(packed: bytes) -> np.ndarray:
    """The pairs that ``pack_entries`` made, one a row, with the lower bits of the shingles 0."""
    rows = np.frombuffer(packed, np.uint8).reshape(-1, 13)
    entries = np.zeros((len(rows), 16), np.uint8)
    entries[:, 3:] = rows
    return entries.view("<u8")


class CountTree:
    """R-tree over count vectors, each level an array of upper corners and smallest set sizes."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts.argmax(axis=1), sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > NODE:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(least), NODE)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def search(self, counts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, point)`` pairs that are ``wanted`` and whose overlap may be large enough to link them.

        Two sets share at most the sum of the smaller count in each group. The
        upper corner of a node bounds that for all points below it.
        """
        queries = np.repeat(np.arange(len(sizes)), len(self.levels[-1][1]))
        nodes = np.tile(np.arange(len(self.levels[-1][1])), len(sizes))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[level]
            if not level:
                open_ = wanted[queries, self.order[nodes]]
                queries, nodes = queries[open_], nodes[open_]
            bound = np.concatenate(
                [np.minimum(counts[queries[i : i + 4096]], corners[nodes[i : i + 4096]]).sum(axis=1, dtype=np.int64) for i in range(0, len(nodes), 4096)]
                or [np.zeros(0, np.int64)]
            )
            near = 9 * bound >= 4 * (sizes[queries] + least[nodes])
            queries, nodes = queries[near], nodes[near]
            if level:
                queries = np.repeat(queries, NODE)
                nodes = (nodes[:, None] * NODE + np.arange(NODE)).ravel()
                inside = nodes < len(self.levels[level - 1][1])
                queries, nodes = queries[inside], nodes[inside]
        return queries, self.order[nodes]


def shingle_table(docs: DataFrame, work: Workspace) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, n_shingles, set_key`` of every document, and a coarse count of every shingle."""

    @frugal
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.int64)
        names = ["doc_id", "n_shingles", "set_key", "counters"]
        for rows, data, offsets in text_blocks(batches):
            found, owners = shingle_sets(data, offsets)
            sizes = np.bincount(owners, minlength=rows.num_rows)
            counters += np.bincount((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counters))
            columns = [rows["doc_id"], pa.array(sizes), pa.array(set_keys(found, sizes)), pa.nulls(rows.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
        # The counters of the partition, in 16 rows.
        parts = [part.astype("<u4").tobytes() for part in np.split(counters, 16)]
        yield pa.RecordBatch.from_arrays([pa.nulls(16, pa.int64()), pa.nulls(16, pa.int64()), pa.array(range(16)), pa.array(parts, pa.binary())], names)

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<u4").astype(np.int64) for c in part["counters"])
        return pd.DataFrame({"place": part["set_key"][:1], "counters": [total.astype("<i8").tobytes()]})

    table = work.store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, set_key long, counters binary"))
    sums = table.where("counters IS NOT NULL").groupBy("set_key").applyInPandas(add, "place long, counters binary").collect()  # 16 rows
    counts = np.concatenate([np.frombuffer(r.counters, "<i8") for r in sorted(sums)]) if sums else np.zeros(1 << COUNTER_BITS, np.int64)
    return table.where("counters IS NULL").drop("counters"), counts


def shared_shingle_groups(docs: DataFrame, counts: np.ndarray, buckets: int, work: Workspace) -> DataFrame:
    """``block, set_key, shared``: the sets that hold the same rare shingles, and how many those are."""
    # Logarithms in 16 bits keep the order good enough and fast to sort by.
    shared = docs.sparkSession.sparkContext.broadcast((np.log2(counts + 1.0) * 1024).astype(np.uint16))

    @frugal
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            entries = np.concatenate(held) if held else np.zeros((0, 2), np.uint64)
            to = (entries[:, 0] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            there, starts = np.unique(to[order], return_index=True)
            parts = [pack_entries(x) for x in np.split(entries[order], starts[1:])] if len(there) else []
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(there), pa.array(parts, pa.binary())], ["bucket", "entries"])

        for rows, data, offsets in text_blocks(batches):
            found, owners = shingle_sets(data, offsets)
            sizes = np.bincount(owners, minlength=rows.num_rows)
            rare = rare_shingles(found, owners, sizes, shared.value)
            held.append(np.column_stack([found[rare], set_keys(found, sizes).view(np.uint64)[owners[rare]]]))
            if sum(map(len, held)) > FLUSH_ENTRIES:
                yield flush()
        yield flush()

    def match(bucket: pd.DataFrame) -> pd.DataFrame:
        entries = unpack_entries(b"".join(bucket["entries"]))
        entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
        new = np.ones(len(entries), bool)
        new[1:] = (entries[1:] != entries[:-1]).any(axis=1)
        shingles, keys = entries[new].T
        starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
        sizes = np.diff(np.append(starts, len(shingles)))
        blocks = set_keys(keys, sizes)  # groups of the same sets are one
        _, once, times = np.unique(blocks, return_index=True, return_counts=True)
        shared = np.zeros(len(sizes), np.int64)
        shared[once] = times
        inside = np.repeat((shared > 0) & (sizes > 1), sizes)
        found = pd.DataFrame({"block": np.repeat(blocks, sizes)[inside], "set_key": keys[inside].view(np.int64), "shared": np.repeat(shared, sizes)[inside]})
        del entries, shingles, keys, blocks
        return_memory()
        return found

    dealt = docs.select("text").mapInArrow(deal, "bucket long, entries binary")
    return work.store(dealt.groupBy("bucket").applyInPandas(match, "block long, set_key long, shared long"))


def linkable_sets(table: DataFrame, members: DataFrame) -> DataFrame:
    """``set_key, doc_id``: sets that share enough rare shingles for a link, and a document that has each."""
    shared = members.groupBy("set_key").agg(F.sum("shared").alias("shared"))
    least = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * 0.64))  # the other set may be smaller by a fifth
    return table.join(shared, "set_key").where(F.col("shared") >= least).groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))


def document_filter(chosen: DataFrame) -> np.ndarray:
    """A bitmap of ``1 << FILTER_BITS`` bits with one set for each ``doc_id`` of ``chosen``."""
    size = 1 << FILTER_BITS - 6

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size, bool)
        bits[part["bit"].to_numpy() % size] = True
        return pd.DataFrame({"part": [part["bit"].iloc[0] // size], "bits": [np.packbits(bits).tobytes()]})

    places = chosen.select(F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)).alias("bit")).distinct()
    bitmap = np.zeros((64, size // 8), np.uint8)
    for row in places.groupBy(F.floor(F.col("bit") / size)).applyInPandas(mark, "part long, bits binary").collect():  # at most 64 rows
        bitmap[row.part] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def sets_with_points(docs: DataFrame, chosen: DataFrame, work: Workspace) -> DataFrame:
    """``set_key, n, shingles, counts, bits`` of the texts of the ``chosen`` documents.

    No text is shuffled: a bitmap of fixed size tells which documents to take.
    It may let others through, so a set can have several rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(document_filter(chosen))

    @frugal
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            taken = batch.filter(pa.array((shared.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1))
            for rows, data, offsets in text_blocks([taken]):
                found, owners = shingle_sets(data, offsets)
                sizes = np.bincount(owners, minlength=rows.num_rows)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(found.view(np.int64)))
                counts = pa.array(pack_counts(found, owners, rows.num_rows), pa.binary())
                words = SIGNATURE_BITS // 64
                bits = pa.ListArray.from_arrays(pa.array(np.arange(rows.num_rows + 1) * words, pa.int32()), pa.array(signatures(found, owners, rows.num_rows).ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(set_keys(found, sizes)), pa.array(sizes), lists, counts, bits], ["set_key", "n", "shingles", "counts", "bits"])

    texts = docs.where("doc_id IS NOT NULL").select("text", F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << FILTER_BITS)).alias("bit"))
    return work.store(texts.mapInArrow(build, "set_key long, n long, shingles array<long>, counts binary, bits array<long>"))


def verified(pairs: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of sets whose Jaccard similarity is 0.8 or more.

    A bit that only one signature has stands for a shingle that the other set
    lacks. That bounds the overlap, so that only the shingles of sets with a
    near partner are moved.
    """

    def side(name: str, *columns: str, sets: DataFrame = sets) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    needed = (F.col("n_a") + F.col("n_b")) * 4

    def most(own: str, other: str) -> F.Column:
        lacking = F.zip_with(f"bits_{own}", f"bits_{other}", lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.col(f"n_{own}") - F.aggregate(lacking, F.lit(0), lambda total, x: total + x)

    both = pairs.join(side("a", "n", "bits"), "a").join(side("b", "n", "bits"), "b")
    alike = both.where((F.least("n_a", "n_b") * 9 >= needed) & (most("a", "b") * 9 >= needed) & (most("b", "a") * 9 >= needed))
    near = work.store(alike.select("a", "b", needed.alias("needed")).distinct())
    ends = work.store(near.select(F.explode(F.array("a", "b")).alias("set_key")).distinct())
    few = sets.join(ends, "set_key", "left_semi")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    both = near.join(side("a", "shingles", sets=few), "a").join(side("b", "shingles", sets=few), "b")
    linked = work.store(both.where(shared * 9 >= F.col("needed")).select("a", "b").distinct())
    work.drop(near, ends)
    return linked


def search_blocks(placed: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Pairs ``a, b`` of sets that share a block, lie in different components and may link by their counts.

    ``placed`` has ``block, set_key, component``. Every pair of tiles of a block
    is searched by itself. A pair that shares several crowded blocks is
    searched in the first of them.
    """

    def search(bucket: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)]
        for (block, low, high), rows in bucket.groupby(["block", "low", "high"], sort=False):
            points = unpack_counts(rows["counts"])
            sizes, keys, part, tile = (rows[c].to_numpy() for c in ("n", "set_key", "component", "tile"))
            earlier = [c[c < block] if c is not None else np.zeros(0, np.int64) for c in rows["crowded"]]
            names, at = np.unique(np.concatenate(earlier), return_inverse=True)
            inside = np.zeros((len(keys), len(names)), np.float32)
            inside[np.repeat(np.arange(len(keys)), [len(e) for e in earlier]), at] = 1
            tree = CountTree(points, sizes)
            for k in range(0, len(keys), 256):
                own = slice(k, k + 256)
                wanted = (part[own, None] != part) & (keys[own, None] < keys) & ((tile[own, None] != tile) | (low == high))
                if len(names) and rows["crowded_here"].iloc[0]:
                    wanted &= inside[own] @ inside.T == 0
                i, j = tree.search(points[own], sizes[own], wanted)
                found.append(np.column_stack([keys[own][i], keys[j]]))
        return_memory()
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    blocks = placed.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"))
    left = work.store(placed.join(blocks.where("low <> high").select("block", "size"), "block"))
    crowded = left.where(F.col("size") >= CROWDED).groupBy("set_key").agg(F.collect_set("block").alias("crowded"))
    tiles = F.ceil(F.col("size") * 2 / TILE)
    tiled = left.withColumn("tile", F.pmod(F.xxhash64("set_key"), tiles)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    tiled = tiled.select("block", "set_key", "component", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), (F.col("size") >= CROWDED).alias("crowded_here"))
    buckets = left.count() // TILE + 1
    points = tiled.join(sets.select("set_key", "n", "counts"), "set_key").join(crowded, "set_key", "left")
    return points.groupBy(F.pmod(F.xxhash64("block", "low", "high"), F.lit(buckets)).alias("bucket")).applyInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of each document of ``docs`` (``doc_id``, ``text``).

    Words are separated by white space, with A to Z in lower case. Documents
    link if their sets of 5-word shingles have a Jaccard similarity of 0.8 or
    more, and a group is all that links connect.

    Equal sets are handled as one. Sets that share a rare shingle form blocks.
    An R-tree over the shingle counts of a block's sets finds the pairs that may
    link, and these are verified. Larger blocks are first compared with a few of
    their members, which joins large groups of near copies by few pairs; the
    tree then searches what is left apart. No link is lost.

    Returns ``doc_id, n_shingles, component_id`` (smallest ``doc_id`` of the
    group) for every row. A text that is null or has no words has no shingles
    and is alone, as is a row without ``doc_id``. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession)
    table, counts = shingle_table(docs, work)
    groups = shared_shingle_groups(docs, counts, int(counts.sum()) // 5 // BUCKET_ENTRIES + 1, work)
    chosen = work.store(linkable_sets(table, groups))
    members = work.store(groups.select("block", "set_key").distinct().join(chosen, "set_key", "left_semi"))
    work.drop(groups)
    sets = sets_with_points(docs, chosen, work)
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    parts = chosen.select("set_key", F.col("set_key").alias("component"))
    for turn, centres in enumerate(CENTRES):
        placed = members.join(parts, "set_key")
        chosen_few = [F.min_by(F.struct("set_key", "component"), F.xxhash64("set_key", F.lit(turn), F.lit(k))) for k in range(centres)]
        blocks = placed.groupBy("block").agg(F.array_distinct(F.array(*chosen_few)).alias("c"), F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"))
        centre = blocks.where((F.col("low") != F.col("high")) & (F.col("size") >= (CROWDED if turn else SEVERAL))).select("block", F.explode("c").alias("c"))
        pairs = placed.join(centre, "block").where("component <> c.component").select(F.col("set_key").alias("a"), F.col("c.set_key").alias("b"))
        links = work.store(links.unionByName(verified(pairs.distinct(), sets, work)))
        parts = _parts(chosen, links, work, rounds=1)  # what stays apart is only compared once more

    pairs = search_blocks(members.join(parts, "set_key"), sets, work)
    parts = _parts(chosen, work.store(links.unionByName(verified(pairs, sets, work))), work)
    work.drop(sets, members)  # no later step reads them

    known = table.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    grouped = known.join(parts, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest, "component").select("set_key", "component_id")
    alone = F.col("n_shingles") == 0
    return table.join(named, "set_key", "left").select("doc_id", "n_shingles", F.when(alone | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _parts(sets: DataFrame, links: DataFrame, work: Workspace, rounds: int | None = None) -> DataFrame:
    """``set_key, component`` of every set under ``links``."""
    found = connected_components(links, work, rounds).withColumnRenamed("node", "set_key")
    return work.store(sets.select("set_key").join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key")))
