"""trisketch: triangle counting in large graphs and stream summaries on Spark.

The package is organised as:

* ``functions``  – column expressions (modular hashes, strict integer parsing).
* ``sources``    – readers that turn raw text tables into typed DataFrames.
* ``operators``  – DataFrame-to-DataFrame building blocks (graph preparation,
  triangle counting, exact frequencies, Count Sketch).
* ``plans``      – whole jobs composed from operators (reports, sweeps).
* ``streaming``  – Structured Streaming jobs with checkpointed, idempotent sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
