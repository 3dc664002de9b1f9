"""Locating input tables and shared scratch storage."""

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the schema stored in the files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (staged data, stream checkpoints,
    outputs of write jobs run without an explicit target) put them here, so
    every executor sees them and they survive the loss of any one machine.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at shared storage "
            "(HDFS, S3A, ...) before running jobs that write scratch data"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/nightjar/{label}/{uuid.uuid4().hex}"
