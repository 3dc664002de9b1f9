"""Global aggregates: row counts and exact integer sums.

Each is a single ``agg``: Spark computes a partial result per task and merges
the partials after a one-row exchange, so no data is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.exact import exact_square, exact_sum_of


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows of ``df``, NULL-only and repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def exact_sum(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row: the exact decimal(38,0) sum of an integer column (NULLs skipped)."""
    return df.agg(exact_sum_of(column).alias(name or f"sum_{column}"))


def square(df: DataFrame, column: str, name: str | None = None, keep=()) -> DataFrame:
    """One row per input row: ``keep`` columns, ``column`` and its exact square."""
    return df.select(*keep, column, exact_square(column).alias(name or f"{column}_sq"))


def sum_of_squares(df: DataFrame, column: str, name: str = "sum_of_squares") -> DataFrame:
    """One row: the exact sum of the squares of an integer column."""
    return df.agg(exact_sum_of(exact_square(column)).alias(name))


def range_source(spark, start: int, stop: int, partitions: int = 4, name: str = "id") -> DataFrame:
    """The integers of ``[start, stop)`` spread over ``partitions`` partitions."""
    df = spark.range(start, stop, 1, partitions)
    return df if name == "id" else df.withColumnRenamed("id", name)
