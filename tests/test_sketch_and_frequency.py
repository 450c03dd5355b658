"""Exact frequencies, Count Sketch cells, squared estimates and batch admission on small streams."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trisketch.functions.hashing import HashRow
from trisketch.operators import batches as bt
from trisketch.operators import frequency as fq
from trisketch.operators import sketch as sk
from trisketch.plans import stream_reports as sr

ROWS = (
    HashRow(0, 1237, 4001, 2741, 811),
    HashRow(1, 5651, 97, 6553, 3067),
    HashRow(2, 3319, 7703, 977, 5209),
    HashRow(3, 7013, 2459, 4483, 1601),
    HashRow(4, 419, 6007, 7717, 7349),
)
STREAM = [1, 1, 1, 2, 2, 3, 5, 5, 5, 5]


def _items(spark, values, batch=0):
    return spark.createDataFrame([(batch, i, v) for i, v in enumerate(values)], "batch_id bigint, line_no int, item bigint")


def _hist(spark, values):
    return fq.item_histogram(_items(spark, values))


def test_exact_moments(spark):
    hist = _hist(spark, STREAM)
    assert fq.in_range_count(hist).collect()[0].n_in_range == 10
    assert fq.distinct_items(hist).collect()[0].n_distinct == 4
    assert fq.largest_item(hist).collect()[0].max_item == 5
    row = fq.exact_f2(hist).collect()[0]
    assert row.f2 == 30.0 and row.f2_norm == pytest.approx(0.3)


def test_sketch_cells_and_estimates_depth_three(spark):
    spec = sk.SketchSpec(4, ROWS[:3])
    hist = _hist(spark, STREAM)
    cells = {(r.row_id, r.bucket): r.counter for r in sk.count_sketch(hist, spec, weight="freq").collect()}
    assert cells == {(0, 0): 1, (0, 2): -3, (0, 3): 6, (1, 0): 0, (1, 3): -4, (2, 0): 4, (2, 2): 1, (2, 3): -3}
    # Unweighted item rows give the same cells as the weighted histogram.
    unweighted = {(r.row_id, r.bucket): r.counter for r in sk.count_sketch(_items(spark, STREAM), spec).collect()}
    assert unweighted == cells
    cell_df = sk.count_sketch(hist, spec, weight="freq")
    squares = {r.item: r.sq_estimate for r in sk.sketch_item_squares(hist, cell_df, spec).collect()}
    assert squares == {1: 9.0, 2: 1.0, 3: 1.0, 5: 16.0}
    assert sk.sketch_f2(sk.sketch_item_squares(hist, cell_df, spec), histogram=hist).collect()[0].f2_approx == 27.0


def test_sketch_estimates_depth_two(spark):
    spec = sk.SketchSpec(4, ROWS[:2])
    hist = _hist(spark, STREAM)
    cells = sk.count_sketch(hist, spec, weight="freq")
    squares = {r.item: r.sq_estimate for r in sk.sketch_item_squares(hist, cells, spec).collect()}
    assert squares == {1: 4.5, 2: 18.0, 3: 0.5, 5: 26.0}


def test_aliased_items_collide(spark):
    spec = sk.SketchSpec(1024, ROWS)
    hist = _hist(spark, [1, 1, 1, 8192, 8192])
    cells = sk.count_sketch(hist, spec, weight="freq")
    assert fq.exact_f2(hist).collect()[0].f2 == 13.0
    assert sk.sketch_f2(sk.sketch_item_squares(hist, cells, spec), histogram=hist).collect()[0].f2_approx == 50.0


def test_nothing_in_range(spark):
    hist = fq.item_histogram(fq.range_filter(_items(spark, [1, 2, 300]), 5, 200))
    assert fq.in_range_count(hist).collect()[0].n_in_range == 0
    assert fq.distinct_items(hist).collect()[0].n_distinct == 0
    assert fq.largest_item(hist).collect()[0].max_item == 0
    assert fq.exact_f2(hist).collect()[0].f2_norm is None


def test_largest_item_never_below_zero(spark):
    assert fq.largest_item(_hist(spark, [-5, -2])).collect()[0].max_item == 0


def _batched_lines(spark, sizes):
    rows = [(b, i, str(b)) for b, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "batch_id bigint, line_no int, line string")


@pytest.mark.parametrize("threshold", [5, 8])
def test_threshold_admits_whole_batches(spark, threshold):
    lines = _batched_lines(spark, [4, 4, 4])
    adm = {r.batch_id: (r.earlier_lines, r.admitted) for r in bt.batch_admission(bt.batch_sizes(lines), threshold).collect()}
    assert adm == {0: (0, True), 1: (4, True), 2: (8, False)}
    assert bt.stream_prefix(lines, threshold).count() == 8


def test_prefix_sums_cross_partitions(spark):
    rnd = random.Random(3)
    ids = sorted(rnd.sample(range(0, 50_000), 400))
    df = spark.createDataFrame([(i, rnd.randint(0, 9)) for i in ids], "batch_id bigint, n bigint")
    got = {r.batch_id: r.n_before for r in bt.prefix_sums(df, "batch_id", ["n"]).collect()}
    running = 0
    expected = {}
    for r in sorted(df.collect()):
        expected[r.batch_id] = running
        running += r.n
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.integers(min_value=-20, max_value=20000), min_size=1, max_size=200), parts=st.integers(1, 5))
def test_merging_sketches_of_any_split_equals_the_whole(spark, values, parts):
    spec = sk.SketchSpec(16, ROWS[:3])
    whole = {(r.row_id, r.bucket): r.counter for r in sk.count_sketch(_items(spark, values), spec).collect()}
    chunks = [values[i::parts] for i in range(parts)]
    pieces = [sk.CountSketch(sk.count_sketch(_items(spark, c), spec), spec) for c in chunks if c]
    merged = sk.count_sketch_merge(*reversed(pieces)).cells
    assert {(r.row_id, r.bucket): r.counter for r in merged.collect()} == whole


def test_merge_rejects_different_specs(spark):
    a = sk.CountSketch(sk.count_sketch(_items(spark, [1]), sk.SketchSpec(16, ROWS[:3])), sk.SketchSpec(16, ROWS[:3]))
    b = sk.CountSketch(sk.count_sketch(_items(spark, [1]), sk.SketchSpec(32, ROWS[:3])), sk.SketchSpec(32, ROWS[:3]))
    c = sk.CountSketch(sk.count_sketch(_items(spark, [1]), sk.SketchSpec(16, ROWS[:2])), sk.SketchSpec(16, ROWS[:2]))
    with pytest.raises(ValueError):
        sk.count_sketch_merge(a, b)
    with pytest.raises(ValueError):
        sk.count_sketch_merge(a, c)


def test_stored_sketches_are_merged_only_if_equal_in_shape(spark):
    def stored(values, width=16, rows=ROWS[:3], p=8191):
        spec = sk.SketchSpec(width, rows, p)
        return sk.sketch_table(sk.count_sketch(_items(spark, values), spec), spec)

    merged = sk.merge_sketch_table(stored([1, 2, 2]).unionByName(stored([2, 9])))
    assert sorted(merged.collect()) == sorted(sk.count_sketch(_items(spark, [1, 2, 2, 2, 9]), sk.SketchSpec(16, ROWS[:3])).collect())
    moved = (HashRow(0, 5, 6, 7, 8), *ROWS[1:3])
    for other in (stored([9], width=32), stored([9], rows=ROWS[:2]), stored([9], rows=moved), stored([9], p=22091)):
        with pytest.raises(ValueError, match="cannot merge"):
            sk.merge_sketch_table(stored([1]).unionByName(other))


def test_sketch_equals_exact_f2_without_collisions(spark):
    # With a wide sketch and few items no two items share a cell in any row.
    spec = sk.SketchSpec(8191, ROWS)
    hist = _hist(spark, STREAM)
    cells = sk.count_sketch(hist, spec, weight="freq")
    approx = sk.sketch_f2(sk.sketch_item_squares(hist, cells, spec), histogram=hist).collect()[0].f2_approx
    assert approx == fq.exact_f2(hist).collect()[0].f2


def test_report_by_config_handles_empty_range_and_thresholds(spark):
    lines = _batched_lines(spark, [4, 4, 4])
    sizes = bt.batch_sizes(lines)
    counts = spark.createDataFrame([(0, 10, 4), (1, 11, 4), (2, 12, 4)], "batch_id bigint, item bigint, freq bigint")
    configs = [
        sr.StreamConfig(1, 3, 16, 5, 200, 5),
        sr.StreamConfig(2, 3, 16, 300, 100, None),
        sr.StreamConfig(3, 1, 4, 11, 12, None),
    ]
    got = {r.config_id: r for r in sr.stream_report_by_config(sizes, counts, configs, ROWS).collect()}
    assert (got[1].n_items, got[1].n_in_range, got[1].n_distinct, got[1].max_item, got[1].f2) == (8, 8, 2, 11, 32.0)
    assert (got[2].n_items, got[2].n_in_range, got[2].f2_norm, got[2].f2_approx_norm) == (12, 0, None, None)
    assert (got[3].n_in_range, got[3].f2) == (8, 32.0)


def test_running_f2_never_decreases(spark):
    rnd = random.Random(11)
    rows = [(b, i, rnd.choice([5, 6, 7, 7, 7])) for b in range(6) for i in range(rnd.randint(0, 6))]
    items = spark.createDataFrame(rows, "batch_id bigint, line_no int, item bigint")
    sizes = items.groupBy("batch_id").count().withColumnRenamed("count", "n_items")
    got = sorted(fq.running_f2_by_batch(sizes, fq.batch_item_counts(items)).collect())
    for r in got:
        counts: dict[int, int] = {}
        for b, _, x in rows:
            if b <= r.batch_id:
                counts[x] = counts.get(x, 0) + 1
        assert r.n_in_range == sum(counts.values())
        assert r.f2 == float(sum(c * c for c in counts.values()))


def test_top_k_with_a_collision_free_sketch_is_exact(spark):
    spec = sk.SketchSpec(8191, ROWS)
    values = [7] * 9 + [5] * 4 + [12] * 4 + [3] * 2 + [99]
    hist = _hist(spark, values)
    cells = sk.count_sketch(hist, spec, weight="freq")
    top = [(r.rank, r.item, r.freq_estimate, r.freq) for r in sk.top_k_item_frequencies(hist, cells, spec, 3).collect()]
    assert top == [(1, 7, 9.0, 9), (2, 5, 4.0, 4), (3, 12, 4.0, 4)]
    assert len(sk.top_k_item_frequencies(hist, cells, spec, 10).collect()) == 5
