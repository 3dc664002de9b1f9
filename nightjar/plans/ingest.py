"""The observation job: headerless CSV files to staged and parsed tables.

Steps, each replacing its output:

1. Read the CSV files against the declared 32-column string schema.
2. Append a unique ``oid`` and write ``<name>.parquet`` (staged).  The number of
   rows read from CSV is observed while this write runs, so the files are
   scanned once, not once more for a count.
3. Read the staged table back.  Its ids are now fixed in storage, so every
   later output carries the same ``oid`` for a row.  Count it (from Parquet
   footers).
4. Parse the six measures leniently and write ``<name>.parsed.parquet`` and
   headerless ``<name>.parsed.csv``.

The three outputs are independent folders; a rerun rewrites all of them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightjar.operators.observations import parse_floats
from nightjar.operators.row_id import add_row_id
from nightjar.sources.files import scan_csv, scan_parquet, write_csv, write_parquet


@dataclass
class IngestResult:
    """What one run of the observation job produced."""

    parsed: DataFrame
    csv_rows: int
    staged_rows: int
    staged_path: str
    parsed_csv_path: str
    parsed_parquet_path: str

    def counts(self, spark: SparkSession) -> DataFrame:
        """The two row counts as a one-row DataFrame."""
        return spark.createDataFrame(
            [(self.csv_rows, self.staged_rows)], "csv_rows bigint, staged_rows bigint"
        )


def output_paths(output_root: str, name: str) -> tuple[str, str, str]:
    """Staged Parquet, parsed CSV and parsed Parquet folders for ``name``."""
    root = output_root.rstrip("/")
    return f"{root}/{name}.parquet", f"{root}/{name}.parsed.csv", f"{root}/{name}.parsed.parquet"


def stage_observations(spark: SparkSession, source, output_root: str, name: str):
    """Steps 1-3: return (staged table read back, rows read from CSV)."""
    staged_path, _, _ = output_paths(output_root, name)
    observed = Observation(f"csv_rows_{name}")
    raw = scan_csv(spark, source).observe(observed, F.count(F.lit(1)).alias("rows"))
    write_parquet(add_row_id(raw), staged_path)
    csv_rows = int(observed.get["rows"])
    return scan_parquet(spark, staged_path), csv_rows


def run_observation_ingest(spark: SparkSession, source, output_root: str, name: str) -> IngestResult:
    """The whole job: CSV files at ``source`` to three outputs under ``output_root``."""
    staged_path, csv_path, parquet_path = output_paths(output_root, name)
    staged, csv_rows = stage_observations(spark, source, output_root, name)
    staged_rows = staged.count()
    write_parquet(parse_floats(staged), parquet_path)
    parsed = scan_parquet(spark, parquet_path)
    write_csv(parsed, csv_path)
    return IngestResult(parsed, csv_rows, staged_rows, staged_path, csv_path, parquet_path)
