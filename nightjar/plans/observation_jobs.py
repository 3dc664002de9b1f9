"""Batch jobs over the ``observations`` table (32 raw string columns)."""

import os

from pyspark.sql import DataFrame, SparkSession

from nightjar.operators import exposures, sky
from nightjar.operators import observations as obs
from nightjar.operators.aggregates import count_rows
from nightjar.operators.row_id import add_row_id
from nightjar.schemas import OBSERVATION_COLUMNS
from nightjar.sources.files import scan_parquet, write_csv, write_parquet
from nightjar.sources.object_store import read_table_at, write_table_at
from nightjar.sources.tables import read_table, scratch_path


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def observation_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of observation rows; NULL-only, bad and repeated rows all count."""
    return count_rows(_observations(spark, tables_dir))


def observation_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored observations with the schema kept in the Parquet files."""
    return scan_parquet(spark, f"{tables_dir.rstrip('/')}/observations.parquet")


def observation_parquet_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write observations to ``target`` (replacing it) and read the folder back."""
    target = target or scratch_path(spark, "observation_parquet_write")
    write_parquet(_observations(spark, tables_dir), target)
    return scan_parquet(spark, target)


def observation_float_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with the six measures parsed leniently to 32-bit floats."""
    return obs.parse_floats(_observations(spark, tables_dir), dtype="float")


def observation_float_parse_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with the six measures parsed leniently to 64-bit doubles."""
    return obs.parse_floats(_observations(spark, tables_dir), dtype="double")


def observation_csv_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the float-parsed observations as headerless CSV at ``target``
    (replacing it); return each written record as one ``line``."""
    target = target or scratch_path(spark, "observation_csv_write")
    write_csv(obs.parse_floats(_observations(spark, tables_dir)), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def observation_row_id(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Observations with a unique bigint ``oid``, stored at ``target`` and read
    back so that every later read sees the same id for each row."""
    target = target or scratch_path(spark, "observation_row_id")
    write_parquet(add_row_id(_observations(spark, tables_dir)), target)
    return scan_parquet(spark, target)


def observation_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations without exact repeats (all 32 columns equal)."""
    return obs.dedupe_rows(_observations(spark, tables_dir).select(*OBSERVATION_COLUMNS))


def observation_parse_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the float-parsed observations to ``target`` (replacing it) and report
    on them: per measure column, rows, NULL text, parsed and rejected values."""
    target = target or scratch_path(spark, "observation_parse_report")
    raw = _observations(spark, tables_dir)
    write_parquet(obs.parse_floats(raw), target)
    return obs.parse_report(raw)


def observation_exposure_by_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument (case and padding ignored): rows and total exposure."""
    return obs.exposure_by_instrument(_observations(spark, tables_dir))


def observation_top_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most observed targets, ranked."""
    return obs.top_objects(_observations(spark, tables_dir), 10)


def observation_distinct_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per science category: exact count of distinct targets."""
    return obs.distinct_objects(_observations(spark, tables_dir))


def observation_distinct_objects_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per science category: sketch estimate of distinct targets."""
    return obs.distinct_objects_approx(_observations(spark, tables_dir))


def observation_seeing_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument: approximate median and 90th percentile of seeing."""
    return obs.seeing_quantiles_approx(_observations(spark, tables_dir))


def observation_program_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per program: observations, datasets, targets, exposure, first and last time."""
    return obs.program_summary(_observations(spark, tables_dir))


def observation_program_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per program and instrument: observations, exposure and the program's share of all exposure."""
    return obs.program_instruments(_observations(spark, tables_dir))


def observation_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who has shared observing programs with whom, to check for conflicts of interest."""
    return obs.collaborations(_observations(spark, tables_dir))


def observation_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset ids that arrived in more than one version, for re-delivery review."""
    return obs.redeliveries(_observations(spark, tables_dir))


def observation_nightly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observing night and instrument: observations, datasets and exposure."""
    return obs.nightly_summary(_observations(spark, tables_dir))


def observation_instrument_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and observing mode: rows, programs, spectral share."""
    return obs.instrument_modes(_observations(spark, tables_dir))


def observation_release_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per program: days from observation to release (least, greatest, mean)."""
    return obs.release_lag(_observations(spark, tables_dir))


def observation_target_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: nights observed and the longest gap between them."""
    return obs.target_revisits(_observations(spark, tables_dir))


def observation_target_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target names that stand for the same place on the sky, within 2 arcseconds."""
    return sky.target_aliases(_observations(spark, tables_dir))


def observation_calibration_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest calibration of each kind for every science exposure, for data reduction."""
    return exposures.calibration_match(_observations(spark, tables_dir))


def observation_shutter_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instrument and night: time with an open shutter and the longest pause."""
    return exposures.shutter_time(_observations(spark, tables_dir))


def observation_public_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets observed although another program's data was public, to check proposals."""
    return exposures.public_duplicates(_observations(spark, tables_dir), observation_target_aliases(spark, tables_dir))


def object_store_io(spark: SparkSession, tables_dir: str, target: str | None = None, env=None) -> DataFrame:
    """Copy the landing manifest to the URI ``target`` (replacing it) and read it
    back from there.

    For an ``s3a://`` target, credentials come from ``env``, by default the
    process environment; without them nothing is written and the job fails.
    """
    target = target or scratch_path(spark, "object_store_io")
    env = os.environ if env is None else env
    write_table_at(read_table(spark, tables_dir, "observation_files"), target, env)
    return read_table_at(spark, target, env)
