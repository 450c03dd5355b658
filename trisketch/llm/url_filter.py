"""URL filters: all glob rules matched at once by a bit-parallel automaton.

The rules are packed into 64-bit words, one bit for each byte of a rule and one
for its start. Reading a byte of a URL shifts all words by one bit and masks
them, which moves every rule on together.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest size of all rules together, in bytes. The masks take 64 times as much in every task.
MAX_RULE_BYTES = 1 << 20
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict on all pages of ``host`` and its subdomains whose path starts with ``path``.

    Both may hold globs: ``*`` stands for any characters but a slash, ``**`` for any at all.
    """

    host: str
    path: str
    verdict: str


class Automaton(NamedTuple):
    """Bit masks of some globs. All but ``ends`` are 64-bit words, by byte value where two-dimensional."""

    start: np.ndarray
    enter: np.ndarray  # bits that a byte moves to from the bit before
    stay: np.ndarray  # bits that a byte leaves set
    accept: np.ndarray
    settled: np.ndarray  # accepting bits that every byte leaves set
    ends: np.ndarray  # the accepting bit of each glob


def compile_globs(globs: Sequence[str]) -> Automaton:
    """The automaton that matches all ``globs`` against whole texts."""
    enter, stay, start, ends = [], [], [], []
    for glob in globs:
        start.append(len(enter))
        enter.append(None)
        stay.append("")
        text, at = glob.encode(), 0
        while at < len(text):
            if text[at] == ord("*"):
                run = len(text[at:]) - len(text[at:].lstrip(b"*"))
                stay[-1] = "any" if run > 1 or stay[-1] == "any" else "segment"
                at += run
            else:
                enter.append(text[at])
                stay.append("")
                at += 1
        ends.append(len(enter) - 1)
    words = len(enter) // 64 + 1

    def mask(bits: np.ndarray) -> np.ndarray:
        """Rows of flags as rows of 64-bit words."""
        flags = np.zeros((*bits.shape[:-1], words * 64), bool)
        flags[..., : bits.shape[-1]] = bits
        return np.packbits(flags, axis=-1, bitorder="little").view("<u8")

    byte, place = np.arange(256)[:, None], np.arange(len(enter))
    value = np.array([-1 if b is None else b for b in enter])
    loops, inside = np.array([s == "any" for s in stay], bool), np.array([s != "" for s in stay], bool)
    accept = np.isin(place, ends)
    return Automaton(
        mask(np.isin(place, start)),
        mask(value == byte),
        mask(loops | (inside & (byte != ord("/")))),
        mask(accept),
        mask(accept & loops),
        np.array(ends, np.int64),
    )


def last_match(rules: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, a stretch of ``data``, the number of the last glob that matches it, or -1.

    All texts are read in step. A text is left alone once no further byte can
    change what matches it, for URLs mostly a few bytes after the host.
    """
    state = np.repeat(rules.start[None], len(starts), axis=0)
    final = np.zeros_like(state)
    live, at = np.arange(len(starts)), starts.astype(np.int64)
    while len(live):
        done = (at == ends[live]) | ~(state & ~rules.settled).any(axis=1)
        if done.any():
            final[live[done]] = state[done]
            live, at, state = live[~done], at[~done], state[~done]
        byte = data[at]
        moved = state << np.uint64(1)
        moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
        state = (moved & rules.enter[byte]) | (state & rules.stay[byte])
        at += 1
    final &= rules.accept
    word = final.shape[1] - 1 - np.argmax((final != 0)[:, ::-1], axis=1)
    top = final[np.arange(len(final)), word]
    upper = top >> np.uint64(32)
    half = np.where(upper > 0, upper, top & np.uint64(0xFFFFFFFF)).astype(np.float64)
    bit = word * 64 + np.where(upper > 0, 32, 0) + np.frexp(half)[1] - 1
    return np.where(top > 0, np.searchsorted(rules.ends, bit), -1)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, with A to Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def judge(host: Column, path: Column, rules: Sequence[Rule], default: str) -> tuple[Column, Column]:
    """The rule that decides on a page, as its host and path, and its verdict.

    Of several rules that fit, the longest decides, and of equally long ones the
    last. Where none fits, null or empty hosts included, the rule is null and
    the verdict is ``default``. Whole URLs are matched, however long. The rules
    go to every task, so larger lists than ``MAX_RULE_BYTES`` are refused.
    """
    ranked = sorted(rules, key=lambda r: len((r.host + r.path).encode()))
    if sum(len((r.host + r.path).encode()) + 2 for r in ranked) > MAX_RULE_BYTES:
        raise ValueError(f"rules of more than {MAX_RULE_BYTES} bytes; split the list")
    if not ranked:
        return F.lit(None).cast("string"), F.lit(default)
    # The dot in front lets a rule start at any part of the host.
    automaton = compile_globs([f"*.{r.host}{r.path}**" for r in ranked])

    @F.arrow_udf("int")
    def match(pages: pa.Array) -> pa.Array:
        pages = pages.cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(pages.buffers()[1], np.int64)[pages.offset : pages.offset + len(pages) + 1]
        data = np.frombuffer(pages.buffers()[2] or b"", np.uint8)
        return pa.array(last_match(automaton, data, at[:-1], at[1:]), pa.int32())

    found = match(F.concat(F.lit("."), host, path))
    rule = F.get(F.array(*[F.lit(r.host + r.path) for r in ranked]), found)
    verdict = F.get(F.array(*[F.lit(r.verdict) for r in ranked]), found)
    return F.when(found >= 0, rule), F.when(found >= 0, verdict).otherwise(F.lit(default))
