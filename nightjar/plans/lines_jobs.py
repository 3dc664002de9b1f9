"""Jobs over raw observation CSV lines kept as a table.

``observation_lines`` holds one row per physical line of each landed file
(``file_name``, ``line_no``, ``line``); ``observation_files`` records when each
file landed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.archive_text import (
    declination_degrees, iso_date, iso_timestamp, right_ascension_degrees,
)
from nightjar.operators.comparison import archive_check
from nightjar.operators.observations import parse_floats
from nightjar.operators.row_id import add_row_id
from nightjar.operators.sizing import broadcast_if_small
from nightjar.schemas import OBSERVATION_COLUMNS
from nightjar.sources.files import scan_parquet, write_parquet
from nightjar.sources.lines import line_reason, parse_csv_lines
from nightjar.sources.tables import read_table, scratch_path

# Landing-file manifests have one row per file; up to this many are broadcast.
MANIFEST_BROADCAST_ROWS = 1_000_000


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one clean 32-field record, with the first failing reason."""
    reasoned = lines.select("file_name", "line_no", line_reason("line").alias("reason"), "line")
    return reasoned.where(F.col("reason").isNotNull())


def clean_records(lines: DataFrame) -> DataFrame:
    """Clean lines split into the 32 string columns, with file name and line number."""
    clean = lines.where(line_reason("line").isNull())
    return parse_csv_lines(clean, "line", keep=["file_name", "line_no"])


def split_lines(lines: DataFrame, quarantine_path: str, staged_path: str) -> None:
    """Write quarantined lines to ``quarantine_path``, and the clean records with
    row ids to ``staged_path``, the staged table that parsing goes on from."""
    write_parquet(quarantine_lines(lines), quarantine_path)
    write_parquet(add_row_id(clean_records(lines)), staged_path)


def merge_observations(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current``, keyed by ``dataset_id``.

    Both carry the 32 columns plus ``landed_at``, ``file_name`` and ``line_no``;
    the record with the greatest (landed_at, file_name, line_no) wins its key.
    The merge is a single ``max_by`` aggregate, so it is associative and
    idempotent: applying files one by one in landing order, all at once, or the
    same files again gives the same table.  Records with a NULL key are dropped.
    """
    rows = updates if current is None else current.unionByName(updates)
    value_cols = OBSERVATION_COLUMNS + ["landed_at", "file_name", "line_no"]
    version = F.struct("landed_at", "file_name", "line_no")
    latest = (
        rows.where(F.col("dataset_id").isNotNull())
        .groupBy("dataset_id")
        .agg(F.max_by(F.struct(*value_cols), version).alias("r"))
    )
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in value_cols])


def landed_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Clean records of landed files, with each file's landing time."""
    manifest = broadcast_if_small(files.select("file_name", "landed_at"), MANIFEST_BROADCAST_ROWS)
    return clean_records(lines).join(manifest, "file_name")


def observation_line_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None,
                                staged: str | None = None) -> DataFrame:
    """Raw observation lines set aside, with the reason, written to ``target``
    and read back.  The clean records are staged for ingest at ``staged``.  Both
    folders are replaced."""
    target = target or scratch_path(spark, "observation_line_quarantine")
    staged = staged or scratch_path(spark, "observation_clean_lines")
    split_lines(read_table(spark, tables_dir, "observation_lines"), target, staged)
    return scan_parquet(spark, target)


def observation_dataset_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The observation table keyed by dataset_id after applying every landed
    file in landing order (latest record wins), with the winning line.

    The table is kept as versions under ``root`` (see :mod:`nightjar.plans.upsert`);
    files already applied there are skipped, so a rerun changes nothing.
    """
    from nightjar.plans.upsert import keyed_observations, upsert_landed

    lines = read_table(spark, tables_dir, "observation_lines")
    files = read_table(spark, tables_dir, "observation_files")
    root = root or scratch_path(spark, "observation_dataset_upsert")
    return keyed_observations(upsert_landed(spark, lines, files, root))


def typed_observations(table: DataFrame) -> DataFrame:
    """The 32 columns in order, with times, dates, coordinates and measures typed.

    A value that does not read as its type is NULL; its row stays.
    """
    typed = {
        "obs_timestamp": iso_timestamp("obs_timestamp"),
        "template_start": iso_timestamp("template_start"),
        "release_date": iso_date("release_date"),
        "right_ascension": right_ascension_degrees("right_ascension"),
        "declination": declination_degrees("declination"),
    }
    return parse_floats(table.select(*OBSERVATION_COLUMNS)).withColumns(typed)


def observation_catalog(spark: SparkSession, tables_dir: str, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """The archive's typed catalogue: the current version of every dataset.

    Writes the catalogue to ``target`` and the lines set aside, with their
    reason, to ``quarantine``.  Both folders are replaced.
    """
    target = target or scratch_path(spark, "observation_catalog")
    quarantine = quarantine or scratch_path(spark, "observation_catalog_quarantine")
    write_parquet(quarantine_lines(read_table(spark, tables_dir, "observation_lines")), quarantine)
    write_parquet(typed_observations(observation_dataset_upsert(spark, tables_dir)), target)
    return scan_parquet(spark, target)


def observation_dataset_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each dataset with the time it was valid, to read the archive as of any date.

    The history is kept under ``root`` (see :mod:`nightjar.plans.history`); files
    already applied there are skipped, so a rerun changes nothing.
    """
    from nightjar.plans.history import history_of_landed

    lines = read_table(spark, tables_dir, "observation_lines")
    files = read_table(spark, tables_dir, "observation_files")
    return history_of_landed(spark, lines, files, root or scratch_path(spark, "observation_dataset_history"))


def observation_archive_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets that were never loaded, that no file holds, or whose values differ from the files'."""
    return archive_check(read_table(spark, tables_dir, "observations"), observation_dataset_upsert(spark, tables_dir))


def file_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: its landing time, lines, lines per quarantine reason and
    clean records.  Files without any line count zero, and files that only the
    lines name have no landing time."""
    from nightjar.sources.lines import QUARANTINE_REASONS

    reason = line_reason("line")
    counts = lines.select("file_name", reason.alias("reason")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in QUARANTINE_REASONS],
        F.count_if(F.col("reason").isNull()).alias("clean"),
    )
    numbers = ["lines", *QUARANTINE_REASONS, "clean"]
    return files.select("file_name", "landed_at").join(counts, "file_name", "full").select(
        "file_name", "landed_at", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in numbers])


def observation_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest quality per landing file: how its lines split into clean records
    and each reason for setting a line aside."""
    return file_report(read_table(spark, tables_dir, "observation_lines"),
                       read_table(spark, tables_dir, "observation_files"))
