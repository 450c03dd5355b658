"""Strict integer parsing of edge-list and stream lines."""

from __future__ import annotations
from trisketch.sources.item_stream import malformed_stream_lines, stream_items


def _edge_lines(spark, values):
    rows = [("graphs/demo/part-00000.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, line_no bigint, value string")


def test_stream_lines_items_and_reasons(spark):
    values = ["7", " 007\r\n", "+12", "-3", "1.5", "0x1F", "１２", "", " \t", None, "9223372036854775808", "-9223372036854775808", "12a"]
    rows = [(1, i, v) for i, v in enumerate(values)] + [(1, 0, "7")]  # a replayed copy of line 0
    lines = spark.createDataFrame(rows, "batch_id bigint, line_no int, line string")
    items = {(r.line_no, r.item) for r in stream_items(lines).collect()}
    assert items == {(0, 7), (1, 7), (2, 12), (3, -3), (11, -9223372036854775808)}
    bad = {r.line_no: r.reason for r in malformed_stream_lines(lines).collect()}
    assert bad == {
        4: "not_integer",
        5: "not_integer",
        6: "not_integer",
        7: "blank",
        8: "blank",
        9: "null",
        10: "out_of_range",
        12: "not_integer",
    }


def test_lines_are_dealt_out_before_copies_are_looked_for(spark):
    from trisketch.sources.item_stream import distinct_lines

    lines = spark.createDataFrame([(1, 1, "5"), (1, 1, "5"), (1, 2, "5"), (2, 1, "x")], "batch_id long, line_no int, line string")
    found = distinct_lines(lines)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "5"), (1, 2, "5"), (2, 1, "x")]
    read = distinct_lines(lines)._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in read  # no task that reads a file holds all its keys
