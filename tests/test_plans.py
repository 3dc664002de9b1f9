"""Physical plan properties: no Python in the hot path, pruned scans, and the
dense tick grid expanded after its only shuffle."""

import pytest

from nightjar.plans import observation_jobs, usage_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    observation_jobs.observation_float_parse, observation_jobs.observation_exposure_by_instrument,
    observation_jobs.observation_program_summary, usage_jobs.usage_bands, usage_jobs.usage_snapshot,
    usage_jobs.usage_board, usage_jobs.usage_high_episodes, usage_jobs.usage_line_parse,
    usage_jobs.usage_host_gaps, usage_jobs.usage_band_transitions, usage_jobs.usage_memory_pressure,
    observation_jobs.observation_nightly_summary, observation_jobs.observation_release_lag,
    observation_jobs.observation_instrument_modes, observation_jobs.observation_redeliveries,
    usage_jobs.usage_fleet_load, observation_jobs.observation_target_revisits,
])
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_summary_reads_only_needed_columns(spark, sf001):
    plan = _plan(observation_jobs.observation_exposure_by_instrument(spark, sf001))
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "instrument" in read_schema and "exposition_time" in read_schema
    assert "title" not in read_schema and "object" not in read_schema


def test_grid_is_expanded_after_the_shuffle(spark, sf001):
    df = usage_jobs.usage_snapshot(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    generate_at = plan.find("Generate")
    assert generate_at >= 0
    # Nothing below the expansion shuffles the (tick x host) rows: the exchange
    # nearest above it in the tree text belongs to the joined ticks.
    above = plan[:generate_at]
    assert "Exchange" not in above.split("Generate")[0].split("BroadcastHashJoin")[-1]


def test_grid_keeps_roster_order_for_large_rosters(spark):
    import datetime as dt

    from nightjar.operators.ticks import usage_board, usage_snapshot

    # A made-up roster of 300 hosts listed out of position order; three report.
    hosts = [(f"h{i:03d}", 299 - i, "worker") for i in range(300)]
    roster = spark.createDataFrame(hosts, "host string, position int, role string")
    t0 = dt.datetime(2024, 1, 1)
    samples = spark.createDataFrame(
        [(1, "h299", t0, t0, 50.0, 1, 2), (2, "h000", t0 + dt.timedelta(seconds=7), t0, 0.0, 3, 4),
         (3, "h150", t0 + dt.timedelta(seconds=1), t0, 99.5, 0, 1)],
        "sample_id bigint, host string, ts timestamp_ntz, received_at timestamp_ntz, "
        "cpu_idle_pct double, mem_used_mb bigint, mem_total_mb bigint")
    snap = usage_snapshot(samples, roster, 5).collect()
    assert len(snap) == 2 * 300
    by_key = {(r.tick_start, r.host): r for r in snap}
    assert by_key[(t0, "h299")].sample_id == 1 and by_key[(t0, "h150")].cpu_pct == 0
    assert by_key[(t0 + dt.timedelta(seconds=5), "h000")].mem_pct == 75
    assert sum(r.sample_id is not None for r in snap) == 3
    boards = {r.tick_start: r.board for r in usage_board(samples, roster, 5).collect()}
    cells = boards[t0][2:-2].split(" | ")
    assert len(cells) == 300
    assert cells[0] == "CPU  50% MEM  50%" and cells[149] == "CPU   0% MEM   0%"
    assert cells[299] == " " * 17
    assert boards[t0 + dt.timedelta(seconds=5)][2:-2].split(" | ")[299] == "CPU 100% MEM  75%"


def test_large_roster_grid_matches_map_grid(spark, monkeypatch):
    import datetime as dt

    from nightjar.operators import ticks

    # Made-up roster and samples; the same snapshot must come out of both plans.
    hosts = [(f"h{i:02d}", i, "worker") for i in range(12)]
    roster = spark.createDataFrame(hosts, "host string, position int, role string")
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, f"h{i % 14:02d}", t0 + dt.timedelta(seconds=3 * i), t0, float(i % 100), i, 100)
            for i in range(60)]
    samples = spark.createDataFrame(
        rows, "sample_id bigint, host string, ts timestamp_ntz, received_at timestamp_ntz, "
              "cpu_idle_pct double, mem_used_mb bigint, mem_total_mb bigint")
    by_map = ticks.usage_snapshot(samples, roster, 5)
    monkeypatch.setattr(ticks, "MAP_SLOTS_LIMIT", 4)
    by_join = ticks.usage_snapshot(samples, roster, 5)
    assert "map_zip_with" in _plan(by_map) and "map_zip_with" not in _plan(by_join)
    assert by_map.count() == by_join.count() == 12 * 36
    assert by_map.exceptAll(by_join).count() == 0 and by_join.exceptAll(by_map).count() == 0
