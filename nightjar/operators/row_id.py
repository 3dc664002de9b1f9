"""Unique 64-bit row ids.

``monotonically_increasing_id`` puts the partition index in the upper bits and
a counter in the lower 33 bits, so ids are unique and non-negative without any
shuffle or coordination, but are not consecutive and depend on the layout.  A
job that needs the same id for a row in several outputs must write the table
with its ids once and read it back (see the observation ingest plan).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.schemas import ROW_ID_COLUMN


def add_row_id(df: DataFrame, name: str = ROW_ID_COLUMN) -> DataFrame:
    """Append a unique, non-negative bigint id column."""
    return df.withColumn(name, F.monotonically_increasing_id())
