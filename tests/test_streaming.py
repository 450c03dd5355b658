"""Streaming jobs: equality with batch results, restart from a checkpoint, and replayed deliveries."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from trisketch.functions.hashing import HashRow
from trisketch.operators import batches as bt
from trisketch.operators import frequency as fq
from trisketch.operators import sketch as sk
from trisketch.plans import stream_reports as sr
from trisketch.plans.stream_tables import line_tables
from trisketch.sources.item_stream import stream_items
from trisketch.streaming import jobs as sj

ROWS = (
    HashRow(0, 1237, 4001, 2741, 811),
    HashRow(1, 5651, 97, 6553, 3067),
    HashRow(2, 3319, 7703, 977, 5209),
)
SCHEMA = "batch_id bigint, line_no int, batch_time timestamp, landed_at timestamp, line string"
T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def _batch_rows(batch_id, values, landed_offset_s=0.0):
    bt_ = T0 + dt.timedelta(milliseconds=100 * batch_id)
    landed = bt_ + dt.timedelta(seconds=landed_offset_s)
    return [(batch_id, i, bt_, landed, v) for i, v in enumerate(values)]


# Made-up stream content for the test: integers with junk, padding and a replay.
BATCHES = {
    0: ["7", " 8", "7", "junk", "200"],
    1: ["5", "5", "+006", "", "1.5"],
    2: ["7", "7", "7", "201", None],
    3: ["9", "10", "11", "0x1F", "4"],
    4: ["7", "150", "150", "-3", "5"],
}


def _write(spark, folder, name, rows):
    path = os.path.join(folder, f"{name}.parquet")
    utc = pa.timestamp("us", tz="UTC")
    table = pa.table(
        {
            "batch_id": pa.array([r[0] for r in rows], pa.int64()),
            "line_no": pa.array([r[1] for r in rows], pa.int32()),
            "batch_time": pa.array([r[2].replace(tzinfo=dt.timezone.utc) for r in rows], utc),
            "landed_at": pa.array([r[3].replace(tzinfo=dt.timezone.utc) for r in rows], utc),
            "line": pa.array([r[4] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, path)
    # The file source orders new files by modification time.
    time.sleep(0.05)
    return path


def _all_rows():
    rows = []
    for b, vals in BATCHES.items():
        rows += _batch_rows(b, vals)
    return rows


def test_ingest_restart_and_replay_equal_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(src)
    # Batch 1 lands in two pieces, batch 3 lands late (after batch 4).
    _write(spark, src, "f0", _batch_rows(0, BATCHES[0]))
    _write(spark, src, "f1a", _batch_rows(1, BATCHES[1])[:2])
    sj.stream_ingest_job(spark, src, out, sj.Trigger(max_files_per_trigger=1))
    _write(spark, src, "f1b", _batch_rows(1, BATCHES[1])[2:])
    _write(spark, src, "f2", _batch_rows(2, BATCHES[2]))
    _write(spark, src, "f4", _batch_rows(4, BATCHES[4], 0.2))
    _write(spark, src, "f3", _batch_rows(3, BATCHES[3], 0.5))
    # A replayed delivery: batch 2 stored a second time, identical.
    _write(spark, src, "f2_again", _batch_rows(2, BATCHES[2]))
    sj.stream_ingest_job(spark, src, out, sj.Trigger(max_files_per_trigger=2))
    # Running again with nothing new changes nothing.
    sj.stream_ingest_job(spark, src, out)

    whole = spark.createDataFrame(_all_rows(), SCHEMA)
    expected_counts = sorted(fq.batch_item_counts(stream_items(whole)).collect())
    assert sorted(sj.read_batch_counts(spark, out).collect()) == expected_counts
    expected_sizes = sorted(bt.batch_sizes(whole).collect())
    assert sorted(sj.read_batch_sizes(spark, out).collect()) == expected_sizes
    quarantine = {(r.batch_id, r.line_no): r.reason for r in sj.read_quarantine(spark, out).collect()}
    assert quarantine == {(0, 3): "not_integer", (1, 3): "blank", (1, 4): "not_integer", (2, 4): "null", (3, 3): "not_integer"}


def test_histogram_and_sketch_upserts_equal_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(src)
    spec = sk.SketchSpec(8, ROWS)
    for b in (0, 1, 2):
        _write(spark, src, f"f{b}", _batch_rows(b, BATCHES[b]))
    sj.histogram_upsert_job(spark, src, out, 5, 200, sj.Trigger(max_files_per_trigger=1))
    sj.sketch_upsert_job(spark, src, out, spec, 5, 200, sj.Trigger(max_files_per_trigger=1))
    for b in (3, 4):
        _write(spark, src, f"f{b}", _batch_rows(b, BATCHES[b]))
    _write(spark, src, "f0_again", _batch_rows(0, BATCHES[0]))
    sj.histogram_upsert_job(spark, src, out, 5, 200, sj.Trigger(max_files_per_trigger=1))
    sj.sketch_upsert_job(spark, src, out, spec, 5, 200, sj.Trigger(max_files_per_trigger=1))

    whole = spark.createDataFrame(_all_rows(), SCHEMA)
    hist = fq.item_histogram(fq.range_filter(stream_items(whole), 5, 200))
    assert sorted(sj.read_histogram(spark, out).collect()) == sorted(hist.collect())
    cells = sk.count_sketch(hist, spec, weight="freq")
    assert sorted(sj.read_sketch(spark, out).collect()) == sorted(cells.collect())


def test_bounded_job_with_threshold_and_late_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(src)
    order = [0, 1, 2, 4, 3]  # batch 3 arrives after batch 4
    for b in order[:3]:
        _write(spark, src, f"f{b}", _batch_rows(b, BATCHES[b]))
    sj.stream_sketch_job(spark, src, out, ROWS, 3, 8, 5, 200, 12, sj.Trigger(max_files_per_trigger=1))
    for b in order[3:]:
        _write(spark, src, f"f{b}", _batch_rows(b, BATCHES[b]))
    got = sj.stream_sketch_job(spark, src, out, ROWS, 3, 8, 5, 200, 12, sj.Trigger(max_files_per_trigger=1))
    whole = spark.createDataFrame(_all_rows(), SCHEMA)
    sizes, counts = line_tables(whole)
    expected = sr.stream_report(sizes, counts, ROWS, 3, 8, 5, 200, 12)
    assert got.collect() == expected.collect()
    # Batches 0..2 hold 15 lines: batch 3 starts at 15 >= 12, so three batches are admitted.
    assert got.collect()[0].n_items == 15


def test_text_stream_batches_are_micro_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "text")
    out = os.path.join(scratch_dir, "out")
    os.makedirs(src)
    # Made-up stream files: one micro-batch each, 4 lines per file.
    for i, body in enumerate(["1\n2\n2\nx\n", "5\n5\n 7\n\n", "9\n9\n9\n9\n"]):
        with open(os.path.join(src, f"part-{i}.txt"), "w") as fh:
            fh.write(body)
        time.sleep(0.05)
    sj.text_stream_job(spark, out, "text", path=src, threshold=5, trigger=sj.Trigger(max_files_per_trigger=1))
    sizes = sorted((r.batch_id, r.n_items) for r in sj.read_batch_sizes(spark, out).collect())
    assert [n for _, n in sizes] == [4, 4, 4]
    counts = sj.read_batch_counts(spark, out)
    # Threshold 5: the first two micro-batches are admitted, the third is never counted.
    assert sorted((r.item, r.freq) for r in counts.collect()) == [(1, 1), (2, 2), (5, 2), (7, 1)]
    report = sr.stream_report(sj.read_batch_sizes(spark, out), counts, ROWS, 3, 8, 0, 100, 5).collect()[0]
    assert (report.n_items, report.n_in_range, report.f2) == (8, 6, 10.0)


def test_live_run_ends_at_its_threshold_and_then_reports(spark, scratch_dir):
    src = os.path.join(scratch_dir, "source")
    os.makedirs(src)
    for b in range(4):
        _write(spark, src, f"f{b}", _batch_rows(b, ["7", "8"]))
    live = sj.Trigger(available_now=False, max_files_per_trigger=1)
    got = sj.stream_sketch_job(spark, src, os.path.join(scratch_dir, "out"), ROWS, 3, 8, 5, 200, 3, live).collect()[0]
    assert (got.n_items, got.n_in_range, got.f2) == (4, 4, 8.0)


def test_unreadable_stored_table_is_an_error(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "items", "epoch=0"))
    with open(os.path.join(scratch_dir, "items", "epoch=0", "part-0.parquet"), "w") as fh:
        fh.write("deliberately not a Parquet file")
    with pytest.raises(Exception):
        sj.read_items(spark, scratch_dir).collect()
