"""The two aggregate tables every stream report reads, built from stored rows.

``sizes (batch_id, n_items)`` counts lines per batch and ``counts (batch_id,
item, freq)`` counts items per batch. Both are computed with map-side partial
aggregation, so a batch (or an item) holding a large share of the stream is
combined within tasks before any shuffle.

The stored stream is a table of text lines keyed by ``(batch_id, line_no)``;
copies of a line count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trisketch.operators.batches import batch_sizes
from trisketch.operators.frequency import batch_item_counts
from trisketch.sources.item_stream import stream_items

def line_tables(stream_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(sizes, counts)`` of a stored text stream; lines that are not items count in sizes only."""
    return batch_sizes(stream_lines), batch_item_counts(stream_items(stream_lines))
