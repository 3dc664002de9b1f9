"""CSV and Parquet readers and writers.

The CSV reader binds headerless fields by position against a declared schema
and never infers types.  It keeps Spark's lenient defaults: short rows are
padded with NULL, fields past the schema are dropped, empty and ``""`` fields
are NULL, surrounding spaces are kept and a backslash escapes the next
character inside quotes.  Lines that are empty or only white space give no row;
header and ``#`` lines are data.

Writers replace their target.  Outputs are left unpartitioned and are never
coalesced to one file, so writing scales with the number of tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from nightjar.schemas import OBSERVATION_SCHEMA


def scan_csv(spark: SparkSession, path, schema=OBSERVATION_SCHEMA, **options) -> DataFrame:
    """Read headerless CSV at ``path`` (a file, folder or list) against ``schema``."""
    reader = spark.read.schema(schema).option("header", "false")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def scan_csv_files(spark: SparkSession, path, schema=OBSERVATION_SCHEMA,
                   file_column: str = "file_name", **options) -> DataFrame:
    """Like :func:`scan_csv`, plus the name of the file each row came from."""
    df = scan_csv(spark, path, schema, **options)
    return df.select(*schema.fieldNames(), df["_metadata.file_name"].alias(file_column))


def scan_parquet(spark: SparkSession, path) -> DataFrame:
    """Read a Parquet folder with the schema stored in its files."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there."""
    writer = df.write.mode("overwrite")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` as headerless CSV at ``path``, replacing whatever was there.

    Spark's writer trims surrounding white space, writes NULL as nothing and the
    empty string as ``""``, quotes fields holding a comma or quote and escapes
    inner quotes with a backslash.  Floats are written as Java prints them
    (``60000.125``, ``1.0E7``).
    """
    writer = df.write.mode("overwrite").option("header", "false")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)
