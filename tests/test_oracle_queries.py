"""Every query with reference SQL equals DuckDB over the smallest tables and the odd-row tables."""

from __future__ import annotations

import os

import pytest

from oracle import compare
from trisketch.plans import graph_queries as gq
from trisketch.plans import stream_queries as sq
from trisketch.plans.sql import reference_sql

SQL = reference_sql()


def _query(name):
    return getattr(gq, name, None) or getattr(sq, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    compare(_query(name)(spark, base), base, SQL[name])
