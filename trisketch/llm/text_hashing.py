"""Vectorised hashing of the words and substrings of many texts at once.

Texts are taken as UTF-8 bytes in one buffer. With prefix sums of a polynomial
modulo 2**64, the hash of any stretch of bytes takes constant time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18
#: Texts that are converted at once.
BLOCK_ROWS = 500

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def return_memory() -> None:
    """Give memory that this process has freed back to the system.

    A worker process idles between stages, while Spark itself needs the memory.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory and have this
    if trim:
        trim(0)


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a partition, which then returns the memory that it took."""

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        return_memory()

    return run


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batches``, each with the bytes of its texts and the offset at which each text starts.

    Null texts are empty. There is one offset more than texts.
    """
    for batch in (whole.slice(at, BLOCK_ROWS) for whole in batches for at in range(0, whole.num_rows, BLOCK_ROWS)):
        texts = pc.fill_null(batch[column].cast(pa.large_string()), "")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1)
            part = texts.slice(at, to - at)
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            yield batch.slice(at, to - at), data, offsets - offsets[0]
            at = to


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of ``data``, the empty one first."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``; equal bytes give equal hashes anywhere."""
    return (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread ``hashes`` evenly over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(32))


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text.

    ``between`` marks the byte values that separate words; the end of a text separates them too.
    """
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A to Z in lower case, and the number of words before each text."""
    starts, ends, before = words(data, offsets, between)
    return mix(stretch_hashes(prefix_hashes(_LOWER[data]), starts, ends)), before


def combine(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each sequence of words, given the hashes of its first, second ... words."""
    total = np.zeros(len(hashes[0]), np.uint64)
    for one in hashes:
        total = mix(total * np.uint64(3) + one + np.uint64(1))
    return total
