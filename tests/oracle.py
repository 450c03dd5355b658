"""Comparison of Spark query results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "graph_edges",
    "edge_lines",
    "stream_lines",
    "hash_rows",
    "sketch_configs",
    "events",
    "lineitem",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append(("f", round(n[1], 6)))
        else:
            out.append(n)
    return tuple(repr(x) for x in out)


def _close(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        x, y = na[1], nb[1]
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    if na[0] == "l" and nb[0] == "l":
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return na == nb


def compare(spark_df, base_dir: str, sql: str) -> None:
    """Assert the Spark result equals the DuckDB result as a multiset of rows (same column order)."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(x, y) for x, y in zip(g, e)), f"row {g} != {e}"
