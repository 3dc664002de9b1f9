"""nightjar: Spark-native jobs for telescope observation archives and cluster
usage monitoring.

The package is a set of plain functions over DataFrames:

* ``nightjar.functions``  -- column expressions (lenient number parsing, exact
  integer arithmetic, usage percentages, severity bands, status-line text).
* ``nightjar.operators``  -- DataFrame transforms and aggregations built from
  those expressions (row ids, de-duplication, summaries, tick snapshots).
* ``nightjar.sources``    -- CSV / Parquet readers and writers, object-store
  settings and raw CSV line validation.
* ``nightjar.plans``      -- end-to-end batch jobs that read a folder of tables.
* ``nightjar.streaming``  -- Structured Streaming jobs with checkpointed,
  exactly-once sinks.

Everything runs as Spark SQL plans; no rows pass through Python on the hot path.
"""

__version__ = "0.1.0"
