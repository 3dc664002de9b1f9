"""Loading the CSV files that a manifest lists into one table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.operators.sizing import broadcast_if_small
from nightjar.schemas import OBSERVATION_COLUMNS
from nightjar.sources.files import scan_csv
from nightjar.sources.object_store import access_options, read_table_at, write_table_at


def _one_form(path: Column) -> Column:
    """A path with one way to write local ones."""
    return F.regexp_replace(path, "^(file:)?/+", "file:/")


def load_listed_files(spark: SparkSession, manifest: DataFrame, target: str, env: Mapping[str, str],
                      location: str = "source_uri") -> DataFrame:
    """Read every file of ``manifest`` (``file_name, source_uri``), write all rows
    to a Parquet table at ``target``, replacing what it held, and read that back.

    Files are read from the URI in the column ``location``, which can name a copy
    in another store.  Two rows of the manifest that share a location give its
    rows twice.  The result has the 32 columns, ``file_name`` and ``source_uri``.

    If any file or the target is at an ``s3a://`` URI, credentials are taken from
    ``env``, and without them the job fails before it writes anything.
    """
    listed = manifest.select("file_name", "source_uri", F.col(location).alias("_at"))
    # Spark's reader takes its list of files from the driver, too.
    files = sorted({r["_at"] for r in listed.select("_at").distinct().collect()})
    options = {k: v for uri in [target, *files] for k, v in access_options(uri, env).items()}
    if files:
        # Spark escapes the paths of files that it reads; those in the manifest are plain.
        plain = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        rows = scan_csv(spark, files, **options)
        placed = rows.select(*OBSERVATION_COLUMNS, _one_form(plain).alias("_at"))
        loaded = placed.join(broadcast_if_small(listed.withColumn("_at", _one_form(F.col("_at")))), "_at").drop("_at")
    else:
        loaded = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*OBSERVATION_COLUMNS, "file_name", "source_uri"]))
    write_table_at(loaded, target, env)
    return read_table_at(spark, target, env)
