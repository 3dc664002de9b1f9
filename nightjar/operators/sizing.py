"""Broadcast only what is proven small.

A broadcast side is copied to every executor, so its size must be bounded.
``broadcast_if_small`` counts the rows of a candidate (a cheap aggregate over a
small dimension table) and hints a broadcast only under the limit; above it the
DataFrame is returned unchanged and Spark plans a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension table (such as a host roster) that may be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df

