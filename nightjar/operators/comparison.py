"""Comparison of an archive with what was delivered to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.schemas import OBSERVATION_COLUMNS


def _comparable(df: DataFrame) -> DataFrame:
    """Records with a dataset id, with empty text as NULL: CSV files can't tell them apart."""
    rows = df.where(F.col("dataset_id") != "")
    return rows.select("dataset_id", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in OBSERVATION_COLUMNS if c != "dataset_id"])


def archive_check(archive: DataFrame, delivered: DataFrame) -> DataFrame:
    """Datasets on which the archive and the delivered records disagree.

    ``delivered`` has one record per dataset; the archive may hold several rows.
    ``status`` is ``not_loaded`` (only delivered), ``no_file`` (only in the
    archive) or ``different`` (no row equals the delivered record).  For the
    last, ``differing_columns`` names the columns whose delivered value no row
    of the dataset has.
    """
    others = [c for c in OBSERVATION_COLUMNS if c != "dataset_id"]
    held = _comparable(archive)
    wanted = _comparable(delivered).select("dataset_id", F.struct(*others).alias("wanted"))
    equal = {c: F.col(c).eqNullSafe(F.col(f"wanted.{c}")) for c in others}
    whole = F.struct(*others).eqNullSafe(F.col("wanted"))
    joined = held.join(wanted, "dataset_id", "left").select("dataset_id", F.col("wanted").isNotNull().alias("has_file"), whole.alias("whole"), *[e.alias(c) for c, e in equal.items()])
    found = joined.groupBy("dataset_id").agg(F.max("has_file").alias("has_file"), F.max("whole").alias("whole"), *[F.max(c).alias(c) for c in others])
    differing = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in others]))
    status = F.when(F.col("has_file"), "different").otherwise("no_file")
    disagreeing = found.where("not has_file or not whole").select("dataset_id", status.alias("status"), F.when(F.col("has_file"), differing).alias("differing_columns"))
    missing = wanted.join(held.select("dataset_id"), "dataset_id", "left_anti")
    return disagreeing.unionByName(
        missing.select("dataset_id", F.lit("not_loaded").alias("status"), F.lit(None).cast("array<string>").alias("differing_columns")))
