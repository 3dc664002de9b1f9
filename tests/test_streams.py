"""Streaming jobs on small made-up inputs, checked against brute force, with
stops and restarts."""

import datetime as dt
import os
import shutil

from nightjar.schemas import USAGE_SAMPLE_SCHEMA
from nightjar.streaming.usage import read_monitor_output, run_monitor, usage_stream

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _s(seconds):
    return T0 + dt.timedelta(seconds=seconds)


# Made-up samples: (sample_id, host, ts s, received_at s, idle, used, total).
SAMPLES = [
    (1, "node-m0", 0.5, 0.9, 89.5, 29, 100),
    (2, "node-m0", 3.0, 3.2, 10.0, 80, 100),     # later in the same window: wins
    (3, "node-w01", 4.0, 4.1, 95.0, 10, 100),
    (4, "node-w01", 6.0, 16.0, 50.0, 50, 100),   # arrives 6 s after window end: late
    (5, "node-x9", 7.0, 7.5, 20.0, 1, 0),        # host off the roster, total 0
    (3, "node-w01", 4.0, 4.1, 95.0, 10, 100),    # repeated delivery
    (6, "node-w01", 21.0, 21.5, 1.0, 90, 100),
    (7, "node-m0", 40.0, 40.2, 60.0, 60, 100),
]
ROSTER = [("node-m0", 0, "master"), ("node-w01", 1, "worker"), ("node-w02", 2, "worker")]


def _land_samples(spark, source, rows, index):
    df = spark.createDataFrame(
        [(i, h, _s(t), _s(r), idle, u, tot) for i, h, t, r, idle, u, tot in rows], USAGE_SAMPLE_SCHEMA)
    tmp = source + f"-tmp{index}"
    df.coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.startswith("part-")][0]
    os.makedirs(source, exist_ok=True)
    target = os.path.join(source, f"arrival-{index:03d}.parquet")
    shutil.move(os.path.join(tmp, part), target)
    os.utime(target, (1_700_000_000 + index, 1_700_000_000 + index))


def _waves():
    ordered = sorted(SAMPLES, key=lambda s: (s[3], s[0]))
    return [ordered[:3], ordered[3:6], ordered[6:]]


def _expected_readings(interval=5, deadline=4):
    latest = max(s[3] for s in SAMPLES)
    best = {}
    for sid, host, ts, recv, idle, used, total in SAMPLES:
        tick = int(ts // interval)
        if recv > (tick + 1) * interval + deadline:
            continue
        if (tick + 1) * interval + deadline > latest:
            continue
        key = (tick, host)
        if key not in best or (ts, sid) > best[key][0]:
            cpu = round(100 - idle)  # Python rounds half to even
            mem = None if total == 0 else (100 * used) // total
            best[key] = ((ts, sid), (sid, cpu, mem))
    return {k: v[1] for k, v in best.items()}


def test_usage_stream_closed_windows(spark, workdir):
    source, sink, ckpt = (os.path.join(workdir, n) for n in ("src", "sink", "ckpt"))
    for i, wave in enumerate(_waves()):
        _land_samples(spark, source, wave, i)
        out = usage_stream(spark, source, sink, ckpt, 5, max_files_per_trigger=1)
    got = {(int((r.window_start - T0).total_seconds() // 5), r.host): (r.sample_id, r.cpu_pct, r.mem_pct)
           for r in out.collect()}
    assert out.count() == len(got)
    assert got == _expected_readings()


def test_monitor_snapshot_and_board(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, n) for n in ("src", "out", "ckpt"))
    roster = spark.createDataFrame(ROSTER, "host string, position int, role string")
    for i, wave in enumerate(_waves()):
        _land_samples(spark, source, wave, i)
        run_monitor(spark, source, roster, out, ckpt, 5, max_files_per_trigger=1)
    want = _expected_readings()
    latest = max(s[3] for s in SAMPLES)
    last_tick = int((latest - 4) // 5) - 1
    snap = read_monitor_output(spark, out, "snapshot").collect()
    keys = sorted((int((r.tick_start - T0).total_seconds() // 5), r.host) for r in snap)
    assert keys == sorted((t, h) for t in range(0, last_tick + 1) for h, _, _ in ROSTER)
    for r in snap:
        k = (int((r.tick_start - T0).total_seconds() // 5), r.host)
        assert (r.sample_id, r.cpu_pct, r.mem_pct) == want.get(k, (None, None, None))
    board = {int((r.tick_start - T0).total_seconds() // 5): r.board
             for r in read_monitor_output(spark, out, "board").collect()}
    assert sorted(board) == list(range(0, last_tick + 1))
    blank = " " * 17
    assert board[0] == f"| CPU  90% MEM  80% | CPU   5% MEM  10% | {blank} |"
    assert board[2] == f"| {blank} | {blank} | {blank} |"
    readings = read_monitor_output(spark, out, "readings")
    assert {(int((r.window_start - T0).total_seconds() // 5), r.host) for r in readings.collect()} == set(want)
    late = read_monitor_output(spark, out, "late").collect()
    assert [(r.sample_id, r.delay_s) for r in late] == [(4, 6.0)]


def _write_csv(landing, name, lines, mtime):
    os.makedirs(landing, exist_ok=True)
    path = os.path.join(landing, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def _record(i):
    return ",".join([f"obj{i}"] + [f"c{i}_{k}" for k in range(1, 20)] + ["1.5"] + [f"m{k}" for k in range(21, 32)])


def _samples_at(spark, source, rows, index):
    """Made-up samples: (id, host, measured, received), in seconds after T0."""
    _land_samples(spark, source, [(i, h, t, r, 50.0, 1, 2) for i, h, t, r in rows], index)


def test_windows_before_a_short_first_batch_are_written_once(spark, workdir):
    source, out, ckpt = (os.path.join(workdir, n) for n in ("src", "out", "ckpt"))
    roster = spark.createDataFrame(ROSTER, "host string, position int, role string")
    for i, rows in enumerate([[(1, "m0", 500.1, 500.2)], [(2, "m0", 470.0, 501.0), (3, "m0", 520.0, 520.1)]]):
        _samples_at(spark, source, rows, i)
        run_monitor(spark, source, roster, out, ckpt, 5, max_files_per_trigger=1, outputs=("board",))
    ticks = sorted(int((r.tick_start - T0).total_seconds()) for r in read_monitor_output(spark, out, "board").collect())
    assert ticks == list(range(470, 515, 5))


def test_fast_clock_leaves_other_hosts_alone(spark, workdir):
    source, sink, ckpt = (os.path.join(workdir, n) for n in ("src", "sink", "ckpt"))
    waves = [[(1, "fast", 161.0, 101.0)], [(2, "slow", 102.0, 102.1)], [(3, "slow", 119.0, 119.1)]]
    for i, rows in enumerate(waves):
        _samples_at(spark, source, rows, i)
        got = usage_stream(spark, source, sink, ckpt, 5, max_files_per_trigger=1)
    assert [(r.host, r.sample_id) for r in got.collect()] == [("slow", 2)]
