"""A table that grows as files land, kept in versions and partitioned by month.

A dataset's partition follows from its id alone: the month named in it, or
``other``.  New files mostly hold recent nights, so a run rewrites the few
months they touch and leaves every other month's files as they are.

Under the table's root, version ``k`` has a folder ``v=<k>`` with

``table``       the months that it rewrote;
``partitions``  for every month of the table, the version that holds it;
``files``       all files applied so far, written last: a version counts once
                this folder is complete.

A run stopped part way leaves the version before it current, and the next run
starts a new version.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.sources.files import scan_parquet, write_parquet

_MONTH = r"\.((?:19|20)\d{2}-(?:0[1-9]|1[0-2]))-"


def partition_of(dataset_id: str = "dataset_id") -> Column:
    """The partition of a dataset: the month in its id, or ``other``."""
    month = F.regexp_extract(dataset_id, _MONTH, 1)
    return F.when(month == "", F.lit("other")).otherwise(month)


class MonthlyTable:
    """The versions under one root folder, as they are when this is made."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path(self.root))] if fs.exists(path(self.root)) else []
        self.started = sorted(int(name[2:]) for name in names if name.startswith("v="))
        self.versions = [v for v in self.started if fs.exists(path(f"{self.root}/v={v}/files/_SUCCESS"))]

    def held_by(self, version: int) -> dict[str, int]:
        """Each partition of a version, one per month of observing, and the version that wrote it."""
        return {r["part"]: r["version"] for r in scan_parquet(self.spark, f"{self.root}/v={version}/partitions").collect()}

    def held(self) -> dict[str, int]:
        """The partitions of the newest version."""
        return self.held_by(self.versions[-1]) if self.versions else {}

    def folders(self, held: dict[str, int]) -> list[str]:
        return [f"{self.root}/v={version}/table/part={part}" for part, version in held.items()]

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """The newest version, or only its partitions ``parts``; None where it has none of them."""
        held = {p: v for p, v in self.held().items() if parts is None or p in parts}
        return self.spark.read.parquet(*self.folders(held)) if held else None

    def next_folder(self) -> str:
        """Where the next version goes; its writer may keep other tables there."""
        return f"{self.root}/v={self.started[-1] + 1 if self.started else 1}"

    def applied(self) -> DataFrame | None:
        """``file_name`` of all files applied so far."""
        return scan_parquet(self.spark, f"{self.root}/v={self.versions[-1]}/files") if self.versions else None

    def pending(self, manifest: DataFrame) -> DataFrame:
        """The rows of ``manifest`` whose ``file_name`` was not applied yet."""
        applied = self.applied()
        return manifest if applied is None else manifest.join(applied, "file_name", "left_anti")

    def add(self, rows: DataFrame, parts: list[str], files: DataFrame) -> "MonthlyTable":
        """Write the next version: ``rows`` are the new contents of all ``parts``,
        with ``files`` applied.  Returns the table with it."""
        folder = self.next_folder()
        version = int(folder.rsplit("=", 1)[1])
        dealt = rows.withColumn("part", partition_of()).hint("rebalance", F.col("part"))
        dealt.write.partitionBy("part").parquet(f"{folder}/table")
        held = self.held() | dict.fromkeys(parts, version)
        write_parquet(self.spark.createDataFrame(list(held.items()), "part string, version int").coalesce(1), f"{folder}/partitions")
        applied, taken = self.applied(), files.select("file_name")
        write_parquet(taken if applied is None else applied.unionByName(taken), f"{folder}/files")
        return MonthlyTable(self.spark, self.root)


def months_of(records: DataFrame) -> list[str]:
    """The partitions that records fall in."""
    return [r["part"] for r in records.select(partition_of().alias("part")).distinct().collect()]
