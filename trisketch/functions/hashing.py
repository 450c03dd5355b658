"""Modular hash family used for node colourings, edge buckets and Count Sketch rows.

Every hash is ``hash(x; a, b) = (a * x + b) mod p`` with a non-negative
remainder, evaluated as ``pmod(a * pmod(x, p) + b, p)`` so that 64-bit ids
never overflow (``a < p < 2**31`` keeps the product below ``2**62``).
All expressions are native Spark columns and stay inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Modulus of the hash family.
DEFAULT_PRIME = 8191


# Largest number of hash rows a job may take as parameters. Parameters are a
# small fixed table; this bound keeps them safe to inline into the plan.
MAX_HASH_ROWS = 1024


@dataclass(frozen=True)
class HashRow:
    """One row of hash parameters: (a, b) for buckets or colours, (c, d) for signs."""

    row_id: int
    a: int
    b: int
    c: int = 1
    d: int = 0


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mod_hash(x, a, b, p: int = DEFAULT_PRIME) -> Column:
    """``(a*x + b) mod p`` in [0, p) for any 64-bit ``x`` (negative too)."""
    a = a if isinstance(a, Column) else F.lit(int(a)).cast("bigint")
    b = b if isinstance(b, Column) else F.lit(int(b)).cast("bigint")
    return F.pmod(a * F.pmod(_col(x).cast("bigint"), F.lit(p)) + b, F.lit(p))


def color_of(x, a, b, colors, p: int = DEFAULT_PRIME) -> Column:
    """Node colour ``hash(x; a, b) mod C`` as an INT in [0, C); ``colors`` may be a column."""
    n = colors if isinstance(colors, Column) else F.lit(int(colors))
    return (mod_hash(x, a, b, p) % n).cast("int")


def edge_bucket(u, v, buckets: int, seed: int = 42) -> Column:
    """Seeded pseudo-random bucket of an edge, independent of data layout.

    The first eight hex digits of ``md5("<seed>:<u>:<v>")`` read as an
    unsigned 32-bit number, modulo ``buckets``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), _col(u).cast("string"), _col(v).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    n = buckets if isinstance(buckets, Column) else F.lit(int(buckets))
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), n).cast("int")


def sketch_bucket(x, a, b, width, p: int = DEFAULT_PRIME) -> Column:
    """Count Sketch column ``hash(x; a, b) mod W``; ``width`` may be a column."""
    w = width if isinstance(width, Column) else F.lit(int(width))
    return (mod_hash(x, a, b, p) % w).cast("int")


def sketch_sign(x, c, d, p: int = DEFAULT_PRIME) -> Column:
    """Count Sketch sign ``2 * (hash(x; c, d) mod 2) - 1`` in {-1, +1}."""
    return (F.lit(2) * (mod_hash(x, c, d, p) % F.lit(2)) - F.lit(1)).cast("bigint")


def load_hash_rows(hash_rows: DataFrame, count: int) -> list[HashRow]:
    """Take hash rows ``0 .. count-1`` of a parameter table as literals.

    The parameter table is tiny and fixed (one row per hash function), so it
    is read to the driver once and inlined into the plan as constants; this is
    bounded by ``count`` and checked, never proportional to the data.
    """
    if count < 1:
        raise ValueError(f"need at least one hash row, got {count}")
    if count > MAX_HASH_ROWS:
        raise ValueError(f"at most {MAX_HASH_ROWS} hash rows are supported, got {count}")
    rows = (
        hash_rows.where(F.col("row_id").between(0, count - 1))
        .select("row_id", "a", "b", "c", "d")
        .limit(count + 1)
        .collect()
    )
    by_id = {int(r["row_id"]): r for r in rows}
    missing = [i for i in range(count) if i not in by_id]
    if missing or len(rows) != count:
        raise ValueError(f"hash rows 0..{count - 1} must each appear once; missing {missing}")
    out = []
    for i in range(count):
        r = by_id[i]
        out.append(HashRow(i, int(r["a"]), int(r["b"]), int(r["c"]), int(r["d"])))
    return out


def hash_rows_literal(rows: list[HashRow]) -> Column:
    """An ``ARRAY<STRUCT<row_id, a, b, c, d>>`` literal, for ``inline``."""
    return F.array(
        *[
            F.struct(
                F.lit(r.row_id).cast("int").alias("row_id"),
                F.lit(r.a).cast("bigint").alias("a"),
                F.lit(r.b).cast("bigint").alias("b"),
                F.lit(r.c).cast("bigint").alias("c"),
                F.lit(r.d).cast("bigint").alias("d"),
            )
            for r in rows
        ]
    )
