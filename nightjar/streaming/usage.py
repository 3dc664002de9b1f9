"""Usage samples as a stream: per-window readings, snapshots and boards.

Samples arrive in ``received_at`` order.  Windows are epoch-aligned intervals
of ``ts``; a sample counts only if it arrives at most ``deadline`` seconds
after its window ends (the monitor's straggler deadline, interval - 1 s), and a
window is final once a sample has arrived ``deadline`` seconds after its end.

Only arrival times close windows.  A host whose clock runs ahead puts its own
samples into later windows and leaves the readings of other hosts alone.

Snapshots and boards need a row for every closed window, including windows no
sample fell into, which no aggregate can emit, and no watermark follows arrival.  ``MonitorBatchWriter`` runs in
``foreachBatch`` and keeps a small state per batch (latest arrival, grid start,
last closed window, readings of windows still open) in folders keyed by batch
id.  A replayed batch reads the state of the batch before it and overwrites its
own folders, so every closed window is written once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.functions.exact import floor_div
from nightjar.functions.time import epoch_micros, tick_start
from nightjar.functions.usage import (
    CPU_THRESHOLDS, MEM_THRESHOLDS, band, cpu_percent, format_status_line, mem_percent,
)
from nightjar.operators import ticks as grid
from nightjar.operators.usage import deadline_s
from nightjar.schemas import USAGE_SAMPLE_SCHEMA
from nightjar.sources.files import scan_parquet, write_parquet
from nightjar.streaming.runner import MAX_FILE_AGE, run_available

READING_FIELDS = ["sample_id", "cpu_pct", "mem_pct", "cpu_band", "mem_band"]


def read_samples(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                 max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Stream of usage samples from Parquet files landing at ``source``.

    A file that is ``max_file_age`` older than the newest one seen is not taken.
    """
    reader = spark.readStream.schema(USAGE_SAMPLE_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _with_window(samples: DataFrame, interval_s: int) -> DataFrame:
    step = F.lit(interval_s * 1_000_000)
    ts_us = epoch_micros("ts")
    tick = floor_div(ts_us, step)
    recv_us = epoch_micros("received_at")
    due_us = (tick + 1) * step + F.lit(deadline_s(interval_s) * 1_000_000)
    return samples.withColumns({
        "tick": tick, "ts_us": ts_us, "recv_us": recv_us, "counted": recv_us <= due_us,
    })


def _reading(cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS):
    cpu_pct = cpu_percent("cpu_idle_pct")
    mem_pct = mem_percent("mem_used_mb", "mem_total_mb")
    return F.struct(
        F.col("sample_id"), cpu_pct.alias("cpu_pct"), mem_pct.alias("mem_pct"),
        band(cpu_pct, cpu).alias("cpu_band"), band(mem_pct, mem).alias("mem_band"),
    )


def usage_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, interval_s: int = 5,
                 max_files_per_trigger: int | None = None, kind: str = "readings",
                 max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Stream samples into closed-window readings, with the late samples as a
    side output of the same stream; return the output ``kind``, ``readings`` or
    ``late``."""
    run_monitor(spark, source, None, sink, checkpoint, interval_s, max_files_per_trigger, ("readings", "late"),
                max_file_age=max_file_age)
    return read_monitor_output(spark, sink, kind)


class MonitorBatchWriter:
    """``foreachBatch`` writer for closed-window snapshots and boards.

    Folders under ``out``, one sub-folder per batch id (``batch_id=<k>``):

    ``readings``  closed-window readings of every reporting host (sparse)
    ``snapshot``  one row per closed window and roster host
    ``board``     one board line per closed window
    ``late``      samples that missed their deadline
    ``open``      best readings of windows not closed yet (state)
    ``progress``  latest arrival, grid start and last closed window (state);
                  written last, it marks the batch complete
    """

    OUTPUTS = ("readings", "snapshot", "board", "late")

    def __init__(self, roster: DataFrame | None, out: str, interval_s: int = 5, outputs=OUTPUTS):
        unknown = set(outputs) - set(self.OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {self.OUTPUTS}")
        if roster is None and {"snapshot", "board"} & set(outputs):
            raise ValueError("snapshots and boards need a roster")
        self.roster = roster
        self.out = out.rstrip("/")
        self.interval_s = interval_s
        self.outputs = tuple(outputs)
        self._slots = None
        self._own_state: set[int] = set()

    def _roster_slots(self):
        """Roster slots and their count, computed once for the life of the stream."""
        if self._slots is None:
            slots = grid.roster_slots(self.roster)
            n = slots.count()
            self._slots = (F.broadcast(slots) if n <= grid.BROADCAST_ROW_LIMIT else slots, n)
        return self._slots

    # -- state -------------------------------------------------------------
    def _previous(self, spark, batch_id: int):
        """Progress and open readings left by the batch before, if any sample came yet."""
        if batch_id == 0:
            return None, None
        row = scan_parquet(spark, f"{self.out}/progress/batch_id={batch_id - 1}").first()
        if row["max_recv_us"] is None:
            return None, None
        return row, scan_parquet(spark, f"{self.out}/open/batch_id={batch_id - 1}")

    def _write_progress(self, spark, batch_id: int, *values) -> None:
        """Complete a batch, and drop the state that this writer left two batches
        ago: a replay needs only the batch before."""
        progress = spark.createDataFrame(
            [(batch_id, *values)],
            "batch_id bigint, max_recv_us bigint, first_tick bigint, last_final_tick bigint")
        write_parquet(progress.coalesce(1), f"{self.out}/progress/batch_id={batch_id}")
        if batch_id - 2 in self._own_state:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.out}/open/batch_id={batch_id - 2}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._own_state.remove(batch_id - 2)

    # -- one batch ---------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        step = self.interval_s * 1_000_000
        d_us = deadline_s(self.interval_s) * 1_000_000
        rows = _with_window(batch, self.interval_s).persist()
        try:
            stats = rows.agg(F.max("recv_us").alias("recv"), F.min("tick").alias("first")).first()
            prev, prev_open = self._previous(spark, batch_id)
            if stats["recv"] is None:
                max_recv = prev["max_recv_us"] if prev else None
                first = prev["first_tick"] if prev else None
            else:
                max_recv = max(stats["recv"], prev["max_recv_us"]) if prev else stats["recv"]
                first = min(stats["first"], prev["first_tick"]) if prev else stats["first"]
            if max_recv is None:
                self._write_progress(spark, batch_id, None, None, None)
                return
            last = (max_recv - d_us) // step - 1
            prev_first = prev["first_tick"] if prev else None
            prev_last = prev["last_final_tick"] if prev else None

            fresh = rows.where("counted").select(
                "tick", "host", _reading().alias("p"), F.struct("ts_us", "sample_id").alias("o"))
            candidates = fresh if prev_open is None else fresh.unionByName(prev_open)
            best = candidates.groupBy("tick", "host").agg(
                F.max_by("p", "o").alias("p"), F.max("o").alias("o")).persist()
            newly = [(first, last)] if prev is None else [
                (first, min(prev_first - 1, last)), (max(prev_last + 1, prev_first), last)]
            newly = [(a, b) for a, b in newly if a <= b]
            in_new = F.lit(False)
            for a, b in newly:
                in_new = in_new | F.col("tick").between(a, b)
            closed = best.where(in_new)

            self._write_outputs(spark, batch_id, rows, closed, newly)
            write_parquet(best.where(F.col("tick") > last), f"{self.out}/open/batch_id={batch_id}")
            self._own_state.add(batch_id)
            self._write_progress(spark, batch_id, int(max_recv), int(first), int(last))
            best.unpersist()
        finally:
            rows.unpersist()

    def _write_outputs(self, spark, batch_id, rows, closed, ranges) -> None:
        i = self.interval_s
        if "readings" in self.outputs:
            write_parquet(
                closed.select(tick_start("tick", i).alias("window_start"), "host",
                              *[F.col(f"p.{f}").alias(f) for f in READING_FIELDS]),
                f"{self.out}/readings/batch_id={batch_id}")
        if "late" in self.outputs:
            late = rows.where(~F.col("counted")).select(
                "sample_id", "host", "ts", "received_at",
                tick_start("tick", i).alias("window_start"),
                ((F.col("recv_us") - (F.col("tick") + 1) * F.lit(i * 1_000_000)) / F.lit(1e6))
                .alias("delay_s"),
            ).dropDuplicates(["sample_id"])
            write_parquet(late, f"{self.out}/late/batch_id={batch_id}")
        if "snapshot" not in self.outputs and "board" not in self.outputs:
            return

        slots, n = self._roster_slots()
        on_roster = closed.join(slots.select("host", "slot"), "host").select("tick", "slot", "p")
        cell = format_status_line(F.col("p.cpu_pct"), F.col("p.mem_pct"))
        board_maps = on_roster.groupBy("tick").agg(
            F.map_from_entries(F.collect_list(F.struct(F.col("slot"), cell))).alias("by_slot"))
        snaps, boards = [], []
        for a, b in ranges:
            snaps.append(grid.grid_from_readings(spark, on_roster, slots, n, a, b, i, READING_FIELDS))
            boards.append(grid.board_lines(spark, board_maps, n, a, b, i))
        empty_snap = grid.empty_snapshot(spark, READING_FIELDS)
        empty_board = spark.createDataFrame([], "tick_start timestamp_ntz, board string")
        if "snapshot" in self.outputs:
            write_parquet(_union(snaps, empty_snap), f"{self.out}/snapshot/batch_id={batch_id}")
        if "board" in self.outputs:
            write_parquet(_union(boards, empty_board), f"{self.out}/board/batch_id={batch_id}")


def _union(frames, empty):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return empty if out is None else out


def completed_batches(spark, folder: str) -> list[int]:
    """Batch ids with a ``batch_id=<k>`` sub-folder holding a commit marker."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_monitor_output(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """One output of :class:`MonitorBatchWriter`, from completed batches only.

    A sample delivered twice may miss its deadline in two batches; its copies
    are identical, so the late output is read back once per sample id.
    """
    out = out.rstrip("/")
    done = set(completed_batches(spark, f"{out}/progress"))
    paths = [f"{out}/{kind}/batch_id={b}" for b in completed_batches(spark, f"{out}/{kind}") if b in done]
    if not paths:
        return None
    df = spark.read.parquet(*paths)
    return df.dropDuplicates(["sample_id"]) if kind == "late" else df


def run_monitor(spark: SparkSession, source: str, roster: DataFrame | None, out: str, checkpoint: str,
                interval_s: int = 5, max_files_per_trigger: int | None = None,
                outputs=MonitorBatchWriter.OUTPUTS,
                max_file_age: str = MAX_FILE_AGE) -> str:
    """Run the snapshot and board stream over samples landing at ``source``.

    ``outputs`` chooses which of readings, snapshot, board and late samples to
    write; a deployment keeps the set fixed for the life of its checkpoint.
    """
    samples = read_samples(spark, source, max_files_per_trigger, max_file_age)
    writer = (
        samples.writeStream.foreachBatch(MonitorBatchWriter(roster, out, interval_s, outputs))
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
    return out
