"""Merkle manifests of small tables made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from trisketch.llm import merkle

SCHEMA = "id long, name string, leaf string, proof string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _prove(rows):
    digest = merkle.record_digest(F.col("id"), F.col("name"), F.col("leaf"))
    return merkle.prove(rows, digest, F.col("name"), [F.col("id")])


@pytest.mark.parametrize("sizes", [[1], [1, 1], [2, 1, 3], [16, 17, 33], [700, 1, 5, 256, 257]])
def test_roots_and_proofs(spark, sizes):
    names = [None, "", "B", "a", "é"][: len(sizes)]
    rows = [(i if i % 50 else None, n, "x" * (i % 3), "clash") for n, size in zip(names, sizes) for i in range(size)]
    rows += rows[:1] * 2  # repeated rows are leaves of their own
    found = _prove(spark.createDataFrame(rows, SCHEMA).repartition(3))
    folded = found.select("row.*", "subroot", "root", found.leaf.alias("own"), merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()

    def leaf(r: tuple) -> str:
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]])

    subroots = []
    for name in names:
        own = sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroots.append(_root([leaf(r) for r in own]))
        assert {r.subroot for r in folded if r.name == name} == {subroots[-1]}
    assert {r.root for r in folded} == {_root(subroots)} == {r.folded for r in folded}
    assert sorted(r.own for r in folded) == sorted(leaf(r) for r in rows)


def test_a_changed_row_is_found_and_an_empty_table_has_no_proofs(spark):
    found = _prove(spark.createDataFrame([(i, "n", None, "") for i in range(40)], SCHEMA))
    changed = merkle.record_digest(F.col("row.id") + 1, F.col("row.name"), F.col("row.leaf"))
    assert found.where(merkle.fold(changed, F.col("proof")) == F.col("root")).count() == 0
    assert _prove(spark.createDataFrame([], SCHEMA)).count() == 0
