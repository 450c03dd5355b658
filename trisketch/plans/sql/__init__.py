"""DuckDB reference SQL for the queries, one ``<name>.sql`` file per query.

Each file states, in plain SQL over the tables registered as views under
their own names, what one query returns. Tests compare the Spark query with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def sql_text(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql() -> dict[str, str]:
    """Every reference statement in this folder, keyed by query name."""
    out = {}
    for fname in sorted(os.listdir(_HERE)):
        if fname.endswith(".sql"):
            out[fname[:-4]] = sql_text(fname[:-4])
    return out
