"""Removal of repeated passages across a corpus by a hash-compared suffix sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.llm.storage import Workspace, free_names
from trisketch.llm.text_hashing import frugal, mix, prefix_hashes, stretch_hashes, text_blocks

#: Bytes of a passage that counts as repeated.
LENGTH = 100
#: A passage is filed under the substring of this many bytes in it that has the least hash.
ANCHOR = 36
#: Anchors that one task compares.
BUCKET_ANCHORS = 400_000
#: Entries that a task holds before it sends them on.
FLUSH_ENTRIES = 250_000
#: Passages around an anchor with more kinds of runs than this are compared one by one, dealt by their own bytes.
CROWDED = 1_000
_ENTRY = np.dtype([("anchor", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("tag", "<i8"), ("start", "<u4"), ("count", "u1")])
_NULL_ID = -(1 << 63)
_KEY = "doc long, tag long"


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with the same anchor.

    Returns for each run the text, the first passage's start in the buffer, the
    number of passages, the anchor's hash and a hash of all bytes of the run.
    Equal passages have their anchor at the same place, wherever they occur.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    sums = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = mix(stretch_hashes(sums, at, at + ANCHOR))
    # Hash above, place below: the least value is the leftmost place of the least hash.
    least = hashes >> np.uint64(31) << np.uint64(31) | at.astype(np.uint64)
    width, windows = 1, LENGTH - ANCHOR + 1
    while width * 2 <= windows:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < windows:
        least = np.minimum(least[: width - windows], least[windows - width :])
    anchor = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= offsets[owner + 1])
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[whole[1:]] != anchor[whole[:-1]]) | (whole[1:] != whole[:-1] + 1)
    first = np.flatnonzero(new)
    starts, counts = whole[first], np.diff(np.append(first, len(whole)))
    place = (anchor[starts] - starts).astype(np.uint64)
    around = mix(stretch_hashes(sums, starts, starts + counts + LENGTH - 1) + place * np.uint64(131) + counts.astype(np.uint64))
    return owner[starts], starts, counts, hashes[anchor[starts]], around


def common_extension(sums: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Length (up to ``LENGTH``) to which the suffixes at ``x`` and ``y`` agree, by binary search over prefix hashes."""
    low, high = np.zeros(len(x), np.int64), np.full(len(x), LENGTH)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = stretch_hashes(sums, x, x + middle) == stretch_hashes(sums, y, y + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, sums: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """``suffixes`` in the order of their first ``LENGTH`` bytes.

    Suffixes are dealt by their first 8 bytes, and each deal is merge-sorted;
    all merges of one width run at once, and a comparison takes a logarithmic
    number of hashes.
    """
    heads = np.zeros(len(suffixes), np.uint64)
    for k in range(8):
        heads = heads << np.uint64(8) | data[suffixes + k].astype(np.uint64)
    order = np.argsort(heads, kind="stable")
    suffixes, heads = suffixes[order], heads[order]
    starts = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) if len(heads) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(heads)))
    begin, end = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    width = 1
    while width < (sizes.max() if len(sizes) else 0):
        here = np.flatnonzero(end - begin > width)
        run = (here - begin[here]) // width
        low = begin[here] + (run ^ 1) * width
        high = np.minimum(low + width, end[here])
        low = np.minimum(low, high)
        from_there = low.copy()
        right = (run & 1).astype(bool)
        while (open_ := low < high).any():
            who = np.flatnonzero(open_)
            middle = (low[who] + high[who]) // 2
            x, y = suffixes[here[who]], suffixes[middle]
            shared = common_extension(sums, x, y)
            tie = shared >= LENGTH
            at = np.minimum(shared, LENGTH - 1)
            before = np.where(tie, right[who], data[y + at] < data[x + at])
            low[who], high[who] = np.where(before, middle + 1, low[who]), np.where(before, high[who], middle)
        to = begin[here] + (run & ~1) * width + (here - begin[here] - run * width) + (low - from_there)
        merged = suffixes.copy()
        merged[to] = suffixes[here]
        suffixes, width = merged, width * 2
    return suffixes


def repeated_passages(data: np.ndarray, suffixes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ``places`` of passages that also start at a smaller place.

    ``places[i]`` orders the passage that starts at ``suffixes[i]`` in ``data``.
    """
    sums = prefix_hashes(data)
    # Passages whose hash occurs once cannot be repeated and need no sorting.
    hashes = stretch_hashes(sums, suffixes, suffixes + LENGTH)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    kept = order[np.append(same, False) | np.append(False, same)]
    place_of = np.zeros(len(data), np.int64)
    place_of[suffixes] = places
    ranked = sort_suffixes(data, sums, suffixes[kept])
    if not len(ranked):
        return places[:0]
    equal = common_extension(sums, ranked[1:], ranked[:-1]) >= LENGTH
    for at in range(0, len(equal), 1 << 16):  # equal hashes are checked byte by byte
        x, y = ranked[1:][at : at + (1 << 16)], ranked[:-1][at : at + (1 << 16)]
        step = np.arange(LENGTH)
        equal[at : at + (1 << 16)] &= (data[x[:, None] + step] == data[y[:, None] + step]).all(axis=1)
    starts = np.flatnonzero(np.append(True, ~equal))
    ordered = place_of[ranked]
    first = np.repeat(np.minimum.reduceat(ordered, starts), np.diff(np.append(starts, len(ordered))))
    return ordered[ordered > first]


def first_passages(data: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the passages at ``starts``: which to compare with other texts, their hashes, and which repeat one of these.

    Equal passages are reduced to the one of least place (``places`` are numbers
    in order); passages of equal place are one.
    """
    hashes = mix(stretch_hashes(prefix_hashes(data), starts, starts + LENGTH))
    order = np.lexsort([places, hashes])
    new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[: len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    equal = ~new
    for at in range(0, len(order), 1 << 16):
        x, y = starts[order[at : at + (1 << 16)]], starts[first[at : at + (1 << 16)]]
        step = np.arange(LENGTH)
        equal[at : at + (1 << 16)] &= (data[x[:, None] + step] == data[y[:, None] + step]).all(axis=1)
    sent = order[~equal]
    return sent, hashes[sent], np.sort(order[equal & (places[order] != places[first])])


@frugal
def joined_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text that should equal an earlier stretch, from its sorted ``runs``.

    Neighbouring runs whose earlier runs are neighbours too become one stretch.
    """
    for rows in batches:
        fields = rows["runs"].flatten()
        owner = np.repeat(np.arange(rows.num_rows), rows["runs"].value_lengths().to_numpy())
        start, count, of_doc, of_tag, of_start = (fields.field(k).to_numpy() for k in range(5))
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (of_doc[1:] != of_doc[:-1]) | (of_tag[1:] != of_tag[:-1])
        new[1:] |= (start[1:] != start[:-1] + count[:-1]) | (of_start[1:] != of_start[:-1] + count[:-1])
        at = np.flatnonzero(new)
        size = (np.add.reduceat(count, at) if len(at) else count) + LENGTH - 1
        columns = [rows["doc"].to_numpy()[owner[at]], rows["tag"].to_numpy()[owner[at]], start[at], size, of_doc[at], of_tag[at], of_start[at]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc", "tag", "start", "size", "of_doc", "of_tag", "of_start"])


def unequal_copies(copies: pd.DataFrame) -> bool:
    """Whether ``bytes`` differ between rows of the same ``doc, tag, start``."""
    first = copies.groupby(["doc", "tag", "start"])["bytes"].transform("first")
    return bool((first != copies["bytes"]).any())


def repeated_spans(docs: DataFrame, work: Workspace, attempt: int = 0) -> DataFrame:
    """``doc, tag, start, count``: runs of repeated passages (``count`` starts from byte ``start``) in each text.

    ``docs`` has ``doc, tag, text``. Runs that equal an earlier one by hash are
    compared with it byte by byte. Should any differ, all is done again with
    other hashes, which depend on ``attempt``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // 25 // BUCKET_ANCHORS + 1
    crowded = CROWDED
    code = np.random.default_rng(attempt).permutation(256).astype(np.uint8)

    @frugal
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            entries = np.concatenate(held) if held else np.zeros(0, _ENTRY)
            to = (entries["anchor"] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            there, starts = np.unique(to[order], return_index=True)
            parts = [x.tobytes() for x in np.split(entries[order], starts[1:])] if len(there) else []
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(there), pa.array(parts, pa.binary())], ["bucket", "entries"])

        for rows, data, offsets in text_blocks(batches):
            owner, starts, counts, anchor, around = anchored_runs(code[data], offsets)
            entries = np.zeros(len(owner), _ENTRY)
            entries["anchor"], entries["around"], entries["count"] = anchor, around, counts
            entries["doc"], entries["tag"] = rows["doc"].to_numpy()[owner], rows["tag"].to_numpy()[owner]
            entries["start"] = starts - offsets[owner]
            held.append(entries)
            if sum(map(len, held)) > FLUSH_ENTRIES:
                yield flush()
        yield flush()

    def match(bucket: pd.DataFrame) -> pd.DataFrame:
        entries = np.concatenate([np.frombuffer(x, _ENTRY) for x in bucket["entries"]])
        entries = entries[np.lexsort([entries[f] for f in ("start", "tag", "doc", "around", "anchor")])]
        entries = entries[np.append(True, entries[1:] != entries[:-1])[: len(entries)]]  # a row stored twice is one document
        same_anchor = entries["anchor"][1:] == entries["anchor"][:-1]
        again = np.append(False, same_anchor & (entries["around"][1:] == entries["around"][:-1]))
        starts = np.flatnonzero(np.append(True, ~same_anchor))
        sizes = np.diff(np.append(starts, len(entries)))
        kinds = np.repeat(np.add.reduceat((~again).astype(int), starts), sizes)
        kept = np.flatnonzero(again | (kinds > 1))
        found = {f: entries[f][kept].astype(np.int64) for f in ("doc", "tag", "start", "count")}
        # Each repeated run is compared with the one before it, so that no run is compared with very many.
        found |= {f"of_{f}": entries[f][kept - again[kept]].astype(np.int64) for f in ("doc", "tag", "start")}
        to = np.where(kinds[kept] > crowded, -1, bucket["bucket"].iloc[0])
        return pd.DataFrame(found | {"again": again[kept], "bucket": to})

    dealt = docs.mapInArrow(deal, "bucket long, entries binary")
    of = "of_doc long, of_tag long, of_start long"
    runs = work.store(dealt.groupBy("bucket").applyInPandas(match, f"{_KEY}, start long, count long, {of}, again boolean, bucket long"))

    by_text = runs.where("again").groupBy("doc", "tag").agg(F.sort_array(F.collect_list(F.struct("start", "count", "of_doc", "of_tag", "of_start"))).alias("runs"))
    copies = work.store(by_text.mapInArrow(joined_copies, f"{_KEY}, start long, size long, {of}"))
    # Copies and single passages have buckets of their own, so that no task holds them beside the runs it sorts.
    pair = (F.pmod(F.xxhash64("of_doc", "of_tag", "of_start"), F.lit(buckets)) + buckets).alias("bucket")
    both = [copies.select(*text, F.struct(F.col(start).alias("at"), "size", pair, F.lit(True).alias("copy"), "of_doc", "of_tag", "of_start").alias("piece")) for text, start in (
        (("doc", "tag"), "start"),
        ((F.col("of_doc").alias("doc"), F.col("of_tag").alias("tag")), "of_start"),
    )]
    # The first run of each kind around a shared anchor: some of its passages may still occur elsewhere.
    size = (F.col("count") + (LENGTH - 1)).alias("size")
    unclear = runs.where("NOT again").select("doc", "tag", F.struct(F.col("start").alias("at"), size, "bucket", F.lit(False).alias("copy"), "of_doc", "of_tag", "of_start").alias("piece"))
    wanted = unclear.unionByName(both[0]).unionByName(both[1]).groupBy("doc", "tag").agg(F.collect_list("piece").alias("pieces"))

    names = ["bucket", "copy", "doc", "tag", "start", "known", "bytes"]

    @frugal
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            pieces = rows["pieces"].flatten()
            owner = np.repeat(np.arange(rows.num_rows), rows["pieces"].value_lengths().to_numpy())
            at, size, bucket = (pieces.field(k).to_numpy() for k in range(3))
            starts, raw = offsets[owner] + at, data.tobytes()
            alone = bucket < 0
            whole = np.flatnonzero(~alone)
            texts = [raw[s : s + n] for s, n in zip(starts[whole].tolist(), size[whole].tolist(), strict=True)]
            columns = [pieces.field(k).take(pa.array(whole)) for k in range(2, 7)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.zeros(len(whole), np.int64)), pa.array(texts, pa.binary())], names)
            if not alone.any():
                continue
            # Passages around crowded anchors go one by one; those that repeat another of this block need no comparison.
            passages = size[alone] - LENGTH + 1
            piece = np.repeat(np.flatnonzero(alone), passages)
            step = np.arange(len(piece)) - np.repeat(np.cumsum(passages) - passages, passages)
            doc, tag, start = pieces.field(4).to_numpy()[piece], pieces.field(5).to_numpy()[piece], at[piece] + step
            order = np.lexsort([start, tag, doc])
            new = np.zeros(len(order), np.int64)
            new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in (doc, tag, start)], axis=0)
            places = np.empty(len(order), np.int64)
            places[order] = np.cumsum(new)
            sent, hashes, known = first_passages(data, starts[piece] + step, places)
            for chosen, to, count in ((sent, hashes, 0), (known, places[known].astype(np.uint64), 1)):
                texts = [b"" if count else raw[s : s + LENGTH] for s in (starts[piece] + step)[chosen].tolist()]
                columns = [(to % np.uint64(buckets)).astype(np.int64) + 2 * buckets, np.zeros(len(chosen), bool), doc[chosen], tag[chosen], start[chosen], np.full(len(chosen), count)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(texts, pa.binary())], names)

    def settle(bucket: pd.DataFrame) -> pd.DataFrame:
        if bucket["copy"].iloc[0]:
            wrong = [0] * unequal_copies(bucket)
            return pd.DataFrame({"doc": wrong, "tag": wrong, "start": wrong, "count": [-1] * len(wrong)}, dtype=np.int64)
        known = bucket.loc[bucket["known"] > 0, ["doc", "tag", "start"]].assign(count=1)
        bucket = bucket[bucket["known"] == 0].drop_duplicates(["doc", "tag", "start"]).sort_values(["doc", "tag", "start"], ignore_index=True)
        data = np.frombuffer(b"".join(bucket["bytes"]), np.uint8)
        lengths = bucket["bytes"].str.len().to_numpy(np.int64)
        passages = lengths - LENGTH + 1
        row = np.repeat(np.arange(len(bucket)), passages)
        step = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
        suffixes = (np.cumsum(lengths) - lengths)[row] + step
        # Runs are in order and share no passage, so places order the passages too.
        found = np.sort(repeated_passages(data, suffixes, row << 8 | step))
        first = np.append(True, found[1:] != found[:-1] + 1) if len(found) else np.zeros(0, bool)
        at = np.flatnonzero(first)
        row, step = found[at] >> 8, found[at] & 255
        spans = bucket.iloc[row][["doc", "tag", "start"]]
        return pd.concat([known, spans.assign(start=spans["start"].to_numpy() + step, count=np.diff(np.append(at, len(found))))])

    texts = docs.join(wanted, ["doc", "tag"]).select("text", "pieces").mapInArrow(cut, f"bucket long, copy boolean, {_KEY}, start long, known long, bytes binary")
    settled = work.store(texts.groupBy("bucket").applyInPandas(settle, f"{_KEY}, start long, count long"))
    if settled.where("count < 0").head(1):
        return repeated_spans(docs, work, attempt + 1)
    return runs.where("again").select(*settled.columns).unionByName(settled)


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, more) without the bytes of passages that occur earlier.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
    earlier: in a document of smaller ``doc_id``, or before in the same one.
    Passages are judged on the input and never cross documents.

    Every passage is filed under an anchor, a substring that its bytes alone
    determine. Runs of passages whose surroundings are equal are found by one
    hash and compared byte by byte. The rest is settled by sorting the suffixes
    around each anchor.

    Adds ``kept`` (the remaining bytes) and
    ``removed`` (start and end of each maximal removed run, in bytes),
    replacing columns of those names. A cut may split a character; with
    ``whole_characters`` such a character goes too, so that the rest is text. A null text counts as empty. A null
    ``doc_id`` comes before all others. Different texts of one ``doc_id``, or without any,
    are different documents, in an order of their own. Rows of equal ``doc_id`` and text
    are one document stored more than once and get the same result.
    """
    work = Workspace(docs.sparkSession)
    doc, tag, runs = free_names(docs, "run_doc", "run_tag", "runs")
    key = {doc: F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)), tag: F.xxhash64("text")}
    keyed = docs.withColumns(key)
    spans = repeated_spans(keyed.select(F.col(doc).alias("doc"), F.col(tag).alias("tag"), "text"), work)
    grouped = spans.groupBy(F.col("doc").alias(doc), F.col("tag").alias(tag)).agg(F.collect_list(F.struct("start", "count")).alias(runs))
    columns = [c for c in docs.columns if c.lower() not in ("kept", "removed")]

    @frugal
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            kept, removed = [], []
            for at, spans in enumerate(rows[runs]):
                text = data[offsets[at] : offsets[at + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    starts, counts = (spans.values.field(f).to_numpy() for f in ("start", "count"))
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + counts + LENGTH - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                if whole_characters and gone.any():
                    first = np.flatnonzero(text & 0xC0 != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(text))))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                kept.append(text[~gone].tobytes())
                removed.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*map(rows.column, columns), pa.array(kept, pa.binary()), pa.array(removed, spans_type)], [*columns, "kept", "removed"])

    schema = docs.select(*[f"`{c}`" for c in columns], F.lit(b"").alias("kept"), F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))).alias("removed")).schema
    return keyed.join(grouped, [doc, tag], "left").mapInArrow(cut, schema)
