"""Runs, gaps and changes of single hosts over the edges of days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightjar.operators import ticks

MIDNIGHT = dt.datetime(2024, 3, 2)


def _at(seconds):
    return MIDNIGHT + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def usage(spark):
    """Made-up samples of two hosts: (host, seconds from midnight, idle CPU)."""
    rows = [("a", -10, 5.0), ("a", -5, 4.0), ("a", 0, 3.0), ("a", 5, 50.0), ("a", 100, 2.0), ("a", 2 * 86_400 + 20, 1.0), ("b", -5, 90.0)]
    samples = spark.createDataFrame(
        [(n, host, _at(s), idle) for n, (host, s, idle) in enumerate(rows)],
        "sample_id long, host string, ts timestamp_ntz, cpu_idle_pct double")
    return samples, spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "host string, position int")


def test_high_run_over_midnight_is_one(usage):
    found = sorted((r.host, r.start_tick, r.end_tick, r.ticks, r.peak_cpu_pct) for r in ticks.high_episodes(*usage).collect())
    late = 2 * 86_400 + 20
    assert found == [("a", _at(-10), _at(5), 3, 97), ("a", _at(100), _at(105), 1, 98), ("a", _at(late), _at(late + 5), 1, 99)]


def test_gaps_over_midnight_are_one(usage):
    found = sorted((r.host, r.gap_start, r.gap_end, r.ticks) for r in ticks.host_gaps(*usage).collect())
    end = 2 * 86_400 + 25
    assert found == [
        ("a", _at(10), _at(100), 18), ("a", _at(105), _at(end - 5), (end - 110) // 5),
        ("b", _at(-10), _at(-5), 1), ("b", _at(0), _at(end), end // 5), ("c", _at(-10), _at(end), (end + 10) // 5)]


def test_band_changes_over_midnight(usage):
    found = sorted((r.host, r.from_band, r.to_band, r.transitions) for r in ticks.band_transitions(*usage).collect())
    middle = usage[0].select(ticks.band(F.lit(50), ticks.CPU_THRESHOLDS)).first()[0]
    assert found == sorted([("a", "high", middle, 1), ("a", middle, "high", 1)])


def test_runs_over_whole_days(spark):
    rows = spark.range(17_280 * 3 + 7).select(F.lit("a").alias("host"), (F.col("id") + 100).alias("tick"))
    runs = ticks.unbroken_runs(rows.where("tick <> 17279"), "host", 5).collect()
    assert sorted((r["first"], r["last"], r["ticks"]) for r in runs) == [(100, 17_278, 17_179), (17_280, 51_946, 34_667)]
