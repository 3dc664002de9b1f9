"""Batch jobs over ``usage_samples``, ``usage_reports`` and ``host_roster``."""

from pyspark.sql import DataFrame, SparkSession

from nightjar.operators import correlation
from nightjar.operators import ticks
from nightjar.operators import usage
from nightjar.operators.aggregates import exact_sum, square, sum_of_squares
from nightjar.sources.files import scan_parquet, write_parquet
from nightjar.sources.tables import read_table, scratch_path

# The monitor polls every 5 seconds.
INTERVAL_S = 5


def _samples(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "usage_samples")


def _reports(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "usage_reports")


def _roster(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "host_roster")


def integer_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: memory used and its exact square."""
    return square(_samples(spark, tables_dir), "mem_used_mb", "mem_used_sq", keep=["sample_id"])


def exact_sum_mem_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total of memory used over all samples."""
    return exact_sum(_samples(spark, tables_dir), "mem_used_mb", "total_mem_used_mb")


def sum_of_squares_mem_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of squared memory used over all samples."""
    return sum_of_squares(_samples(spark, tables_dir), "mem_used_mb")


def usage_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: whole-number CPU and memory percentages."""
    return usage.usage_percent(_samples(spark, tables_dir))


def usage_line_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: the fixed-width status line."""
    return usage.usage_line_format(_samples(spark, tables_dir))


def usage_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per printed report: the percentages read back from its line."""
    return usage.usage_line_parse(_reports(spark, tables_dir))


def usage_report_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Printed reports that do not give both percentages, with the reason,
    written to ``target`` (replacing it) and read back."""
    target = target or scratch_path(spark, "usage_report_quarantine")
    write_parquet(usage.report_quarantine(_reports(spark, tables_dir)), target)
    return scan_parquet(spark, target)


def usage_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: percentages and severity bands."""
    return usage.usage_bands(_samples(spark, tables_dir))


def usage_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples per measure and band."""
    return usage.band_counts(_samples(spark, tables_dir))


def usage_sample_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample id."""
    return usage.dedupe_samples(_samples(spark, tables_dir))


def usage_daily_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and day: samples and peak percentages."""
    return usage.daily_peaks(_samples(spark, tables_dir))


def usage_cpu_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: approximate median and 95th percentile of CPU."""
    return usage.cpu_quantiles_approx(_samples(spark, tables_dir))


def usage_late_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples that missed their window's deadline."""
    return usage.late_samples(_samples(spark, tables_dir), INTERVAL_S)


def usage_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick and roster host: the graded reading, or NULLs when silent."""
    return ticks.usage_snapshot(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick: the monitor's board line."""
    return ticks.usage_board(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_report_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick and roster host: the latest printed report, parsed and graded."""
    return ticks.report_snapshot(_reports(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_report_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick: the board rebuilt from printed reports."""
    return ticks.report_board(_reports(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def host_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster host: share of ticks with a reading."""
    return ticks.host_availability(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_host_load_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of roster hosts whose CPU rises and falls together, to find jobs that span hosts."""
    return correlation.host_load_correlation(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_high_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster host: runs of consecutive high-CPU ticks."""
    return ticks.high_episodes(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour of day: mean and peak CPU and memory percentages."""
    return usage.hourly_profile(_samples(spark, tables_dir))


def usage_host_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster host: runs of ticks without a reading."""
    return ticks.host_gaps(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_band_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster host: CPU band changes between consecutive readings."""
    return ticks.band_transitions(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_memory_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster host and day: high-memory ticks and their longest run."""
    return ticks.memory_pressure(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_fleet_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick: roster hosts reporting and their mean and peak CPU."""
    return ticks.fleet_load(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)


def usage_host_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster host and day: samples past their deadline and their share."""
    return usage.host_drift(_samples(spark, tables_dir), _roster(spark, tables_dir), INTERVAL_S)
