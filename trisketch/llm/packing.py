"""Bounded-space online packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from trisketch.llm.storage import Workspace
from trisketch.llm.text_hashing import frugal

#: ``token_ids`` holds little-endian unsigned 32-bit integers.
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary, "
    "sequence_id long, offset long, part long, closed boolean"
)
#: Windows that a partition keeps open.
OPEN_WINDOWS = 32
#: Leftover windows of so many partitions are merged by one task.
FAN_IN = 16
#: Distinct word parts whose ids a Python worker remembers.
KNOWN_PARTS = 400_000
_SPACE, _LATIN = " \\t\\n\\v\\f\\r", "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_WORD = re.compile(f"[^{_SPACE}]+")
_PART = re.compile(f"[^{_SPACE}{_LATIN}]*[{_LATIN}]+|[^{_SPACE}{_LATIN}]+")
#: Characters that may combine with the one before or change with it in lower case.
_JOINING = re.compile("[^\\x00-\u024f\u2010-\u203a\u20ac]")


class PartTokenizer:
    """Token ids of texts, each distinct part of a word being encoded once.

    Holds for tokenizers that ignore case, drop white space and end a token
    where a run of letters ends: the ids of a text are then those of its
    parts, one after another. Texts with characters beyond Latin letters are
    split at white space only.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # A part of Latin letters in lower case is a single run already, so only the merges are left to do.
        self.merges = Tokenizer(self.tokenizer.model)
        runs = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), runs])
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        latin = not ("<|" in text or _JOINING.search(text))
        parts = _PART.findall(text.lower()) if latin else _WORD.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            if len(self.known) > KNOWN_PARTS:
                self.known.clear()
            new = {p for p in parts if p not in self.known}
            letters = [p for p in new if latin and p.isalpha()]
            others = list(new.difference(letters))
            for part, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
                self.known[part] = array("I", coded.ids).tobytes()
            if letters:  # encoded as one text, which costs less than a call for each
                whole = self.merges.encode(" ".join(letters), add_special_tokens=False)
                ids = array("I", whole.ids).tobytes()
                ends = (4 * np.cumsum(np.bincount(whole.word_ids, minlength=len(letters)))).tolist()
                self.known.update((part, ids[start:end]) for part, start, end in zip(letters, [0, *ends], ends))
            return b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=1)
def part_tokenizer(path: str) -> PartTokenizer:
    """The tokenizer of this Python worker, kept with its known parts for later tasks."""
    return PartTokenizer(path)


class Packer:
    """Best-fit placement of pieces into at most ``limit`` open windows."""

    def __init__(self, window: int, limit: int, first_id: int):
        self.window, self.limit = window, limit
        self.ids = count(first_id)
        self.open: list[tuple[int, int, list[dict]]] = []  # tokens used, sequence id, pieces

    def place(self, piece: dict) -> list[dict]:
        """Place ``piece``; returns the pieces of a window that had to be emitted for it."""
        fits = [w for w in self.open if w[0] + piece["length"] <= self.window]
        emitted: list[dict] = []
        if fits:
            best = max(fits, key=lambda w: w[0])
            self.open.remove(best)
        else:
            best = (0, next(self.ids), [])
            if len(self.open) >= self.limit:
                fullest = max(self.open, key=lambda w: w[0])
                self.open.remove(fullest)
                emitted = fullest[2]
        used, sequence, pieces = best
        pieces.append(piece | {"sequence_id": sequence, "offset": used})
        if used + piece["length"] == self.window:
            return emitted + pieces
        self.open.append((used + piece["length"], sequence, pieces))
        return emitted

    def rest(self) -> list[dict]:
        """The pieces of all windows still open."""
        return [p for _, _, pieces in self.open for p in pieces]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into windows of ``window`` tokens.

    Each document ends with ``end_id``. One longer than a window is cut into
    full windows and a rest. Each partition keeps ``OPEN_WINDOWS`` windows
    open, puts a piece into the fullest that still has room for it and, when
    none has, emits the fullest and opens another. Windows left at the end of
    the partitions are merged in groups of ``FAN_IN`` partitions, in rounds,
    until one group is left; so no task holds more than a fixed number of windows.

    Returns one row per piece: ``doc_id, start`` (ids of the document before
    it), ``length, doc_tokens, token_ids, sequence_id, offset``. A null text
    counts as empty, and an empty text is its end id alone. Repeated rows are
    packed as often as they occur; an empty table gives no rows. Other columns
    are ignored. ``tokenizer_path`` must be readable on all executors.
    """
    work = Workspace(docs.sparkSession)
    schema = pa.schema(
        [(n, {"binary": pa.binary(), "boolean": pa.bool_()}.get(t, pa.int64())) for n, t in (c.split() for c in PIECES.split(", "))]
    )

    def table(pieces: list[dict], part: int, closed: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([p | {"part": part, "closed": closed} for p in pieces], schema)

    @frugal
    def tokenise_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = part_tokenizer(tokenizer_path), array("I", [end_id]).tobytes()
        part = TaskContext.get().partitionId()
        packer = Packer(window, OPEN_WINDOWS, part << 32)
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            done: list[dict] = []
            held = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = tokenizer.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    chunk = ids[4 * start : 4 * (start + window)]
                    done += packer.place(
                        {"doc_id": doc_id, "start": start, "length": len(chunk) // 4, "doc_tokens": total, "token_ids": chunk}
                    )
                    held += len(chunk)
                if held > 1 << 22:
                    yield table(done, part, True)
                    done, held = [], 0
            yield table(done, part, True)
        yield table(packer.rest(), part, False)

    def merge(round_no: int, last: bool):
        def merge_group(key: tuple, left: pd.DataFrame) -> pd.DataFrame:
            packer = Packer(window, len(left), (round_no << 56) + (int(key[0]) << 32))
            left = left.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
            full = [p for piece in left.drop(columns=["sequence_id", "offset"]).to_dict("records") for p in packer.place(piece)]
            packer.open.sort(key=lambda w: -w[0])
            kept = len(packer.open) if last else max(0, len(packer.open) - OPEN_WINDOWS)
            for at, (_, _, pieces) in enumerate(packer.open):
                full += [p | {"closed": at < kept} for p in pieces]
            return pd.DataFrame([{"closed": True} | p | {"part": key[0]} for p in full], columns=schema.names)

        return merge_group

    packed = work.store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise_and_pack, PIECES))
    finished = [packed.where("closed")]
    parts = (packed.agg(F.max("part")).first()[0] or 0) + 1
    left, round_no = packed.where("NOT closed"), 0
    while round_no == 0 or parts > 1:
        parts, round_no = -(-parts // FAN_IN), round_no + 1
        merged = work.store(
            left.withColumn("part", F.expr(f"part div {FAN_IN}")).groupBy("part").applyInPandas(merge(round_no, parts == 1), PIECES)
        )
        finished.append(merged.where("closed"))
        left = merged.where("NOT closed")
    out = finished[0]
    for more in finished[1:]:
        out = out.unionByName(more)
    return out.drop("part", "closed")
