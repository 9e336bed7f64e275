"""marketlens: profiling, cleaning, marketplace analytics and tabular models on Spark.

Every public function takes and returns Spark DataFrames (or writes them), so the
same code runs on a laptop in local mode and on a cluster over the full order
history.  Sub-packages:

- ``sources``    declared schemas, file-order scans, catalog ingest, table writers
- ``functions``  column expressions (timestamp parsing, day counts, calendar parts)
- ``operators``  table-generic operators (dedup, profiling, statistics, cleaning)
- ``plans``      the marketplace jobs composed from the operators
- ``ml``         feature preparation, splits, estimators, metrics, model selection
- ``streaming``  change-feed jobs on Structured Streaming
"""

__version__ = "0.1.0"
