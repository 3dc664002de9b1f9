"""A table of observations keyed by dataset_id, kept up to date as files land.

The table is a :class:`nightjar.plans.monthly.MonthlyTable` with the 32 columns
and the landing time, file name and line number of each winning record.  Each
version also keeps, in ``new``, the winning records of the files it applied.
Running again with no new files writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from nightjar.plans.lines_jobs import landed_records, merge_observations
from nightjar.plans.monthly import MonthlyTable, months_of
from nightjar.schemas import OBSERVATION_COLUMNS
from nightjar.sources.files import scan_parquet, write_parquet


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, oldest first."""
    return MonthlyTable(spark, root).versions


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of the keyed table, or None."""
    return MonthlyTable(spark, root).read()


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """Partition folders that older versions need and the newest does not.

    Once nobody reads an older version any more, these can be deleted.
    """
    table = MonthlyTable(spark, root)
    each = [set(table.folders(table.held_by(v))) for v in table.versions]
    return sorted(set().union(*each[:-1]) - each[-1]) if each else []


def upsert_landed(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Apply the landed ``files`` that the table lacks; return the newest table.

    The record with the greatest landing time, file name and line number wins
    its key, so files may be applied one by one, together or late.
    """
    table = MonthlyTable(spark, root)
    pending = table.pending(files.select("file_name", "landed_at"))
    if not pending.isEmpty():
        new_lines = lines.join(pending.select("file_name"), "file_name", "left_semi")
        folder = f"{table.next_folder()}/new"
        write_parquet(merge_observations(None, landed_records(new_lines, pending)), folder)
        new = scan_parquet(spark, folder)
        months = months_of(new)
        held = table.read(months)
        table = table.add(new if held is None else merge_observations(held, new), months, pending)
    rows = table.read()
    return merge_observations(None, landed_records(lines.limit(0), files)) if rows is None else rows


def keyed_observations(table: DataFrame) -> DataFrame:
    """The table's 32 columns with the file name and line number of each row."""
    return table.select(*OBSERVATION_COLUMNS, "file_name", "line_no")
