"""Tables that a job writes on its way, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightjar.sources.tables import scratch_path


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame``, computed once and read back from a Parquet table.

    Later stages start from the table, so a lost executor costs only its own
    tasks, and the planner knows the table's true size. The table stays until
    the shared folder is cleaned, because the result is read lazily.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
