"""Hard-negative mining on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trisketch.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, codes string"


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for n, k, m in [(1, 1, 1), (17, 33, 40), (64, 64, 64), (101, 70, 35), (0, 40, 40)]:
        a, b = rng.integers(-(2**26), 2**26, (n, k)), rng.integers(-(2**26), 2**26, (k, m))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def brute_force(rows: list[tuple]) -> set[tuple]:
    vectors: dict = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or not vector or any(x is None or not np.isfinite(x) for x in vector):
            continue
        one = (label, [int(np.floor(256 * x)) for x in vector])
        vectors[vec_id] = min(one, vectors.get(vec_id, one))
    found = set()
    for anchor in (v for v in vectors if v % 5 == 0):
        label, own = vectors[anchor]
        scored = sorted((-sum(x * y for x, y in zip(own, c)), v, other) for v, (other, c) in vectors.items() if len(c) == len(own))
        for s, positive in [(s, v) for s, v, other in scored if other == label and v != anchor][:5]:
            window = [(v, -n) for n, v, other in scored if other != label and -50 * s <= -100 * n <= -95 * s][:3]
            found |= {(anchor, positive, rank, v, -s, n) for rank, (v, n) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("block", [16384, 40])
def test_mining_equals_brute_force(spark, monkeypatch, block):
    for name in ("VECTOR_BLOCK", "ANCHOR_BLOCK"):
        monkeypatch.setattr(hard_negatives, name, block)
    monkeypatch.setattr(hard_negatives, "TILE", 32)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] + rng.normal(size=20) * 0.7).tolist(), int(rng.integers(3)), "clash", "clash") for i in range(240)]
    rows += [(300 + i, rows[8][1], i % 3, "clash", "clash") for i in range(30)]  # equal vectors, so equal scores
    rows += [rows[10], (20, rows[21][1], 2, "", ""), (30, rows[31][1], 0, "", "")]
    rows += [(400, None, 1, "", ""), (405, [None] * 20, 1, "", ""), (410, [float("nan")] * 20, 1, "", ""), (415, rows[1][1], None, "", "")]
    rows += [(None, rows[1][1], 1, "", ""), (420, [], 1, "", ""), (425, [1.0, 2.0], 1, "", ""), (430, [0.0] * 20, 1, "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0).collect()]
    expected = brute_force(rows)
    assert len(found) == len(expected) > 300 and set(found) == expected


def test_no_rows_and_rows_that_cannot_be_scored(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
    huge = spark.createDataFrame([(0, [1e300], 1, "", ""), (5, [1e9], 1, "", ""), (6, [1e9], 2, "", "")], SCHEMA)
    assert hard_negatives.mine(huge, F.col("vec_id") % 5 == 0).count() == 0
