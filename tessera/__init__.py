"""tessera: channel value, post exploration and boosted-tree scoring jobs on Apache Spark.

Subpackages:

* ``functions``  – column expressions (lifetime value, per-mille ratios, timestamp parsing).
* ``sources``    – table, CSV and JSON-record readers and writers.
* ``operators``  – reusable DataFrame operators: constraints, distributed ranking and tiles,
  box statistics, profiles, duplicate detection.
* ``plans``      – the end-to-end jobs built from the operators.
* ``streaming``  – Structured Streaming variants of the jobs.
"""

__version__ = "0.1.0"
