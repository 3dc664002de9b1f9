"""All versions of each dataset, with the time at which each was valid.

The history is a :class:`nightjar.plans.monthly.MonthlyTable` of all deliveries.
Those that changed nothing stay in it, without a version, because a file that
lands late can still come between them and make them count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.plans.lines_jobs import landed_records
from nightjar.plans.monthly import MonthlyTable, months_of
from nightjar.schemas import OBSERVATION_COLUMNS
from nightjar.sources.files import scan_parquet, write_parquet

_DELIVERY = ["landed_at", "file_name", "line_no"]
HISTORY_COLUMNS = [*OBSERVATION_COLUMNS, "version", "valid_from", "valid_to", "changed_columns", "file_name", "line_no"]


def with_versions(deliveries: DataFrame) -> DataFrame:
    """Number the deliveries that differ from the one before of their dataset.

    Adds ``version`` (from 1), ``valid_to`` (when the next version landed) and
    ``changed_columns``; all are NULL for a delivery without a change.  Records
    are compared within days of landing, and each day goes on from the last
    record of the day before, so that a dataset that is delivered again and
    again does not end up in one task.
    """
    record = F.struct(*_DELIVERY, *OBSERVATION_COLUMNS)
    dayed = deliveries.withColumn("_day", F.to_date("landed_at")).withColumn("_record", record)
    ends = dayed.groupBy("dataset_id", "_day").agg(F.max("_record").alias("_end"))
    carried = ends.select("dataset_id", "_day", F.lag("_end").over(Window.partitionBy("dataset_id").orderBy("_day")).alias("_carried"))
    inside = F.lag("_record").over(Window.partitionBy("dataset_id", "_day").orderBy(*_DELIVERY))
    paired = dayed.withColumn("_inside", inside).drop("_record").join(carried, ["dataset_id", "_day"])
    before = paired.withColumn("_before", F.coalesce("_inside", "_carried"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in OBSERVATION_COLUMNS]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    marked = before.withColumn("changed_columns", changed).withColumn("_begins", F.col("_before").isNull() | (F.size("changed_columns") > 0))
    # Deliveries without a change get no number, and are spread by their place.
    spread = F.when(~F.col("_begins"), F.xxhash64("file_name", "line_no"))
    of_dataset = Window.partitionBy("dataset_id", spread).orderBy(*_DELIVERY)
    only = lambda value: F.when(F.col("_begins"), value)
    return marked.withColumns({
        "version": only(F.row_number().over(of_dataset).cast("long")),
        "valid_to": only(F.lead("landed_at").over(of_dataset)),
        "changed_columns": only(F.col("changed_columns")),
    }).select(*OBSERVATION_COLUMNS, *_DELIVERY, "version", "valid_to", "changed_columns")


def history_of_landed(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Apply the landed ``files`` that the history under ``root`` lacks; return all versions.

    Only the months that these files touch are written anew.  With no new files,
    nothing is written.
    """
    table = MonthlyTable(spark, root)
    pending = table.pending(files.select("file_name", "landed_at"))
    if not pending.isEmpty():
        new_lines = lines.join(pending.select("file_name"), "file_name", "left_semi")
        folder = f"{table.next_folder()}/new"
        write_parquet(landed_records(new_lines, pending).where("dataset_id is not null").select(*OBSERVATION_COLUMNS, *_DELIVERY), folder)
        new = scan_parquet(spark, folder)
        months = months_of(new)
        held = table.read(months)
        table = table.add(with_versions(new if held is None else held.select(new.columns).unionByName(new)), months, pending)
    rows = table.read()
    if rows is None:
        rows = with_versions(landed_records(lines.limit(0), files))
    return rows.where("version is not null").withColumn("valid_from", F.col("landed_at")).select(*HISTORY_COLUMNS)


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The archive as it stood at ``moment``, a timestamp without a zone."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*OBSERVATION_COLUMNS)
