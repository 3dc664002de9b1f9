"""Per-tick views of host usage: snapshots, boards, availability and episodes.

A tick is an epoch-aligned interval (5 s by default).  Views cover every tick
from the one holding the earliest timestamp to the one holding the latest, with
one entry per roster host, so silent hosts and silent ticks stay visible.

Plan shape, chosen so the dense grid never goes through a shuffle:

1. Events of roster hosts are reduced to the latest one per (tick, host) with
   ``max_by`` (partial aggregation first, so a chatty host costs nothing extra).
2. Readings are gathered per tick into a map ``slot -> reading``; a map holds at
   most one entry per roster host, whatever the data volume.
3. A ``spark.range`` of tick numbers is left-joined to those maps.  This join
   shuffles one row per tick, not one per (tick, host).
4. Only then is each tick expanded to one row per roster host (or rendered
   as one board line), a narrow step that needs no exchange.

The roster is a small dimension table; it is broadcast after its size is
checked.  Tick bounds are two scalars from one aggregate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.exact import floor_div
from nightjar.functions.time import tick_of, tick_start
from nightjar.functions.usage import (
    CPU_THRESHOLDS,
    MEM_THRESHOLDS,
    SILENT_CELL,
    band,
    cpu_percent,
    format_status_line,
    mem_percent,
    parse_cpu,
    parse_mem,
    strip_line_breaks,
)
from nightjar.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small

# Ticks per partition of the generated tick range.
TICKS_PER_PARTITION = 65_536
# Rosters up to this size are gathered per tick into one map; larger rosters
# build the (tick, slot) grid first and join the readings to it.
MAP_SLOTS_LIMIT = 10_000
# Output rows (tick x host) per partition of an expanded grid, and bytes per
# partition of rendered boards.
GRID_ROWS_PER_PARTITION = 4_000_000
BOARD_BYTES_PER_PARTITION = 128 * 1024 * 1024


def roster_slots(roster: DataFrame) -> DataFrame:
    """Roster hosts with ``slot``: 0-based display order by (position, host)."""
    order = Window.orderBy("position", "host")
    return roster.select(
        "host", "position", (F.row_number().over(order) - 1).cast("int").alias("slot")
    )


def tick_bounds(events: DataFrame, interval_s: int, ts: str = "ts"):
    """(first tick, last tick) over ``events``, or None when there are none."""
    row = (
        events.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
        .select(tick_of("lo", interval_s).alias("lo"), tick_of("hi", interval_s).alias("hi"))
        .first()
    )
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def tick_range(spark, first: int, last: int) -> DataFrame:
    """One row per tick number in ``[first, last]``, spread over partitions."""
    count = last - first + 1
    parts = max(spark.sparkContext.defaultParallelism, -(-count // TICKS_PER_PARTITION))
    return spark.range(first, last + 1, 1, parts).withColumnRenamed("id", "tick")


def latest_per_tick(events: DataFrame, slots: DataFrame, interval_s: int,
                    payload: dict, ts: str = "ts", id_col: str = "sample_id") -> DataFrame:
    """Per (tick, roster slot): ``payload`` of the event with greatest (ts, id).

    ``slots`` is the (broadcast) output of :func:`roster_slots`; hosts match it
    exactly and others are dropped.
    """
    keyed = events.join(slots, "host").select(
        tick_of(ts, interval_s).alias("tick"),
        "slot",
        F.struct(*[v.alias(k) for k, v in payload.items()]).alias("p"),
        F.struct(F.col(ts), F.col(id_col)).alias("o"),
    )
    return keyed.groupBy("tick", "slot").agg(F.max_by("p", "o").alias("p"))


def _per_tick_map(latest: DataFrame, value: Column) -> DataFrame:
    return latest.groupBy("tick").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("slot"), value))).alias("by_slot")
    )


def _slot_values(n: int, value_type: str) -> Column:
    """Per tick, the array of length ``n`` holding each slot's value or NULL.

    ``map_zip_with`` indexes the keys of both maps with a hash table, and its
    result lists the keys of the first map first, in order.  Zipping a map of
    all slots (in slot order, all NULL) with the tick's readings therefore
    gives the dense array in one linear pass, where a lookup per slot would
    scan the map each time.
    """
    if n <= 0:
        return F.array().cast(f"array<{value_type}>")
    slots = F.sequence(F.lit(0), F.lit(n - 1))
    nulls = F.array_repeat(F.lit(None).cast(value_type), n)
    empty = F.map_from_arrays(slots, nulls)
    zipped = F.map_zip_with(empty, F.col("by_slot"), lambda _, none, value: F.coalesce(value, none))
    # Ticks without any reading (no map) take the constant all-NULL array.
    return F.when(F.col("by_slot").isNull(), nulls).otherwise(F.map_values(zipped))


def _grid_partitions(spark, ticks: int, per_tick_units: int, units_per_partition: int) -> int:
    wanted = -(-ticks * max(per_tick_units, 1) // units_per_partition)
    return max(spark.sparkContext.defaultParallelism, wanted)


def _ticks_with(spark, per_tick: DataFrame, first: int, last: int, partitions: int) -> DataFrame:
    """All ticks in ``[first, last]`` left-joined to ``per_tick``.

    The joined rows are spread over ``partitions`` chosen from the size of the
    expanded output.  The join itself moves one small row per tick, so adaptive
    execution would shrink it to very few partitions and leave the expansion
    that follows (one row per host, or a long board line) to a few tasks.
    """
    joined = tick_range(spark, first, last).join(per_tick, "tick", "left")
    return joined.repartition(partitions)


def grid_from_readings(spark, latest: DataFrame, slots: DataFrame, n: int, first: int, last: int,
                       interval_s: int, fields) -> DataFrame:
    """One row per (tick, roster host) from per-(tick, slot) readings.

    Rosters up to ``MAP_SLOTS_LIMIT`` hosts go through per-tick maps (the join
    moves one row per tick).  Beyond that a tick's map would grow with the
    roster, so the grid of (tick, slot) rows is generated first and the
    readings are joined to it on both keys.
    """
    if n <= MAP_SLOTS_LIMIT:
        per_tick = _per_tick_map(latest, F.col("p"))
        return dense_grid(spark, per_tick, slots, n, first, last, interval_s, fields)
    parts = _grid_partitions(spark, last - first + 1, n, GRID_ROWS_PER_PARTITION)
    cells = tick_range(spark, first, last).select(
        "tick", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("slot")
    ).repartition(parts, "tick", "slot")
    joined = cells.join(latest, ["tick", "slot"], "left").join(slots, "slot")
    return joined.select(
        tick_start("tick", interval_s).alias("tick_start"),
        "host", "position", *[F.col(f"p.{f}").alias(f) for f in fields],
    )


def dense_grid(spark, per_tick: DataFrame, slots: DataFrame, n: int, first: int, last: int,
               interval_s: int, fields) -> DataFrame:
    """Expand per-tick maps to one row per (tick, roster host)."""
    parts = _grid_partitions(spark, last - first + 1, n, GRID_ROWS_PER_PARTITION)
    joined = _ticks_with(spark, per_tick, first, last, parts)
    value_type = per_tick.schema["by_slot"].dataType.valueType.simpleString()
    exploded = joined.select("tick", F.posexplode(_slot_values(n, value_type)).alias("slot", "p"))
    return exploded.join(slots, "slot").select(
        tick_start("tick", interval_s).alias("tick_start"),
        "host", "position", *[F.col(f"p.{f}").alias(f) for f in fields],
    )


def board_lines(spark, per_tick: DataFrame, n: int, first: int, last: int,
                interval_s: int) -> DataFrame:
    """One board line per tick: ``| cell | cell |``, silent cells blank."""
    cells = F.transform(_slot_values(n, "string"), lambda c: F.coalesce(c, F.lit(SILENT_CELL)))
    board = F.concat(F.lit("| "), F.array_join(cells, " | "), F.lit(" |"))
    line_bytes = 4 + 20 * max(n, 1)
    parts = _grid_partitions(spark, last - first + 1, line_bytes, BOARD_BYTES_PER_PARTITION)
    joined = _ticks_with(spark, per_tick, first, last, parts)
    return joined.select(tick_start("tick", interval_s).alias("tick_start"), board.alias("board"))


def _sample_payload(cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS) -> dict:
    cpu_pct = cpu_percent("cpu_idle_pct")
    mem_pct = mem_percent("mem_used_mb", "mem_total_mb")
    return {
        "sample_id": F.col("sample_id"),
        "cpu_pct": cpu_pct,
        "mem_pct": mem_pct,
        "cpu_band": band(cpu_pct, cpu),
        "mem_band": band(mem_pct, mem),
    }


def _prepare(samples: DataFrame, roster: DataFrame, interval_s: int, ts: str = "ts"):
    slots = roster_slots(roster)
    n = slots.count()
    if n <= BROADCAST_ROW_LIMIT:
        slots = F.broadcast(slots)
    bounds = tick_bounds(samples, interval_s, ts)
    return slots, n, bounds


def usage_snapshot(samples: DataFrame, roster: DataFrame, interval_s: int = 5,
                   cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS) -> DataFrame:
    """One graded reading per tick and roster host; silent hosts have NULLs."""
    spark = samples.sparkSession
    slots, n, bounds = _prepare(samples, roster, interval_s)
    fields = ["sample_id", "cpu_pct", "mem_pct", "cpu_band", "mem_band"]
    if bounds is None:
        return empty_snapshot(spark, fields)
    latest = latest_per_tick(samples, slots, interval_s, _sample_payload(cpu, mem))
    return grid_from_readings(spark, latest, slots, n, *bounds, interval_s, fields)


def usage_board(samples: DataFrame, roster: DataFrame, interval_s: int = 5,
                cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS) -> DataFrame:
    """One text line per tick with every roster host's status, in roster order.

    The monitor's steps: percentages and bands per sample, the latest graded
    reading per tick and roster host, then the board text.  Bands carry no
    colour in text, so only the percentages reach the cells.
    """
    spark = samples.sparkSession
    slots, n, bounds = _prepare(samples, roster, interval_s)
    if bounds is None:
        return spark.createDataFrame([], "tick_start timestamp_ntz, board string")
    latest = latest_per_tick(samples, slots, interval_s, _sample_payload(cpu, mem))
    per_tick = _per_tick_map(latest, format_status_line(F.col("p.cpu_pct"), F.col("p.mem_pct")))
    return board_lines(spark, per_tick, n, *bounds, interval_s)


def _report_payload(cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS) -> dict:
    cpu_pct, mem_pct = parse_cpu("line"), parse_mem("line")
    return {
        "report_id": F.col("report_id"),
        "cpu_pct": cpu_pct,
        "mem_pct": mem_pct,
        "cpu_band": band(cpu_pct, cpu),
        "mem_band": band(mem_pct, mem),
        "cell": F.when(cpu_pct.isNotNull() & mem_pct.isNotNull(), strip_line_breaks("line")),
    }


def report_snapshot(reports: DataFrame, roster: DataFrame, interval_s: int = 5,
                    cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS) -> DataFrame:
    """Per tick and roster host: the latest printed report, parsed and graded."""
    spark = reports.sparkSession
    slots, n, bounds = _prepare(reports, roster, interval_s)
    fields = ["report_id", "cpu_pct", "mem_pct", "cpu_band", "mem_band"]
    if bounds is None:
        return empty_snapshot(spark, fields, id_col="report_id")
    latest = latest_per_tick(reports, slots, interval_s, _report_payload(cpu, mem), id_col="report_id")
    payload = F.struct(*[F.col(f"p.{f}").alias(f) for f in fields])
    return grid_from_readings(spark, latest.select("tick", "slot", payload.alias("p")), slots, n,
                              *bounds, interval_s, fields)


def report_board(reports: DataFrame, roster: DataFrame, interval_s: int = 5) -> DataFrame:
    """One text line per tick from the printed reports; unparseable ones blank."""
    spark = reports.sparkSession
    slots, n, bounds = _prepare(reports, roster, interval_s)
    if bounds is None:
        return spark.createDataFrame([], "tick_start timestamp_ntz, board string")
    latest = latest_per_tick(reports, slots, interval_s, _report_payload(), id_col="report_id")
    per_tick = _per_tick_map(latest, F.col("p.cell"))
    return board_lines(spark, per_tick, n, *bounds, interval_s)


def host_availability(samples: DataFrame, roster: DataFrame, interval_s: int = 5) -> DataFrame:
    """Per roster host: ticks in the span, ticks with a sample, and their share.

    Needs no grid: the span is two scalars, and ticks with a reading are a
    distinct count per host.
    """
    slots = broadcast_if_small(roster.select("host", "position"))
    bounds = tick_bounds(samples, interval_s)
    ticks = 0 if bounds is None else bounds[1] - bounds[0] + 1
    seen = (
        samples.join(slots.select("host"), "host")
        .groupBy("host")
        .agg(F.count_distinct(tick_of("ts", interval_s)).alias("ticks_with_reading"))
    )
    twr = F.coalesce(F.col("ticks_with_reading"), F.lit(0)).cast("long")
    return roster.select("host", "position").join(seen, "host", "left").select(
        "host", "position", F.lit(ticks).cast("long").alias("ticks"),
        twr.alias("ticks_with_reading"),
        F.try_divide(twr.cast("double"), F.lit(float(ticks))).alias("availability"),
    )


def _day(tick, interval_s: int) -> Column:
    """Number of the day holding the start of a tick."""
    return floor_div(tick * F.lit(int(interval_s)), F.lit(86_400))


def unbroken_runs(readings: DataFrame, key: str, interval_s: int, **measures: Column) -> DataFrame:
    """Maximal runs of consecutive ticks of each ``key``: ``first`` and ``last``
    tick, ``ticks``, and the greatest value of each of ``measures``.

    Runs are found within single days, so that no task gets the whole history of
    a key.  Only the runs that touch the edge of a day, at most two for each
    day, then meet to be joined.
    """
    named = readings.select(key, "tick", *[m.alias(n) for n, m in measures.items()]).withColumn(
        "day", _day(F.col("tick"), interval_s))
    run = F.col("tick") - F.row_number().over(Window.partitionBy(key, "day").orderBy("tick"))
    within = named.withColumn("run", run).groupBy(key, "day", "run").agg(
        F.min("tick").alias("first"), F.max("tick").alias("last"),
        F.count(F.lit(1)).alias("ticks"), *[F.max(n).alias(n) for n in measures])
    at_edge = (_day(F.col("first") - 1, interval_s) != F.col("day")) | (_day(F.col("last") + 1, interval_s) != F.col("day"))
    # Runs inside a day are told apart by it; those at edges of days share a NULL.
    scoped = within.withColumn("scope", F.when(~at_edge, F.col("day")))
    order = Window.partitionBy(key, "scope").orderBy("first")
    begins = F.coalesce(F.lag("last").over(order) + 1 != F.col("first"), F.lit(True)).cast("long")
    numbered = scoped.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy(key, "scope", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("ticks").alias("ticks"), *[F.max(n).alias(n) for n in measures]).drop("scope", "run")


def with_previous(readings: DataFrame, key: str, value: str, interval_s: int) -> DataFrame:
    """``readings`` with ``previous``: the ``value`` at the key's reading before,
    NULL for its first.  Values must not be NULL.

    Rows are ordered within single days; a day's first reading takes the last
    value of the day before it that has any, from one row per key and day.
    """
    dayed = readings.withColumn("day", _day(F.col("tick"), interval_s))
    ends = dayed.groupBy(key, "day").agg(F.max_by(value, "tick").alias("end"))
    carried = ends.select(key, "day", F.lag("end").over(Window.partitionBy(key).orderBy("day")).alias("carried"))
    inside = F.lag(value).over(Window.partitionBy(key, "day").orderBy("tick"))
    return dayed.withColumn("inside", inside).join(carried, [key, "day"]).withColumn(
        "previous", F.coalesce("inside", "carried")).drop("day", "inside", "carried")


def high_episodes(samples: DataFrame, roster: DataFrame, interval_s: int = 5,
                  cpu=CPU_THRESHOLDS) -> DataFrame:
    """Per roster host: maximal runs of consecutive ticks whose reading is in the
    high CPU band."""
    slots = broadcast_if_small(roster_slots(roster))
    cpu_pct = cpu_percent("cpu_idle_pct")
    latest = latest_per_tick(samples, slots, interval_s, {"cpu_pct": cpu_pct})
    high = latest.where(band(F.col("p.cpu_pct"), cpu) == F.lit("high"))
    runs = unbroken_runs(high, "slot", interval_s, peak_cpu_pct=F.col("p.cpu_pct"))
    return runs.join(slots, "slot").select(
        "host",
        tick_start("first", interval_s).alias("start_tick"),
        tick_start(F.col("last") + 1, interval_s).alias("end_tick"),
        "ticks", "peak_cpu_pct",
    )


def empty_snapshot(spark, fields, id_col: str = "sample_id") -> DataFrame:
    types = {id_col: "bigint", "cpu_pct": "int", "mem_pct": "int",
             "cpu_band": "string", "mem_band": "string"}
    ddl = ", ".join(["tick_start timestamp_ntz", "host string", "position int"]
                    + [f"{f} {types[f]}" for f in fields])
    return spark.createDataFrame([], ddl)


def host_gaps(samples: DataFrame, roster: DataFrame, interval_s: int = 5) -> DataFrame:
    """Per roster host: maximal runs of ticks without any of its samples, within
    the span from the tick of the earliest sample to that of the latest.

    A gap lies between consecutive reading ticks, before the first and after the
    last.  A host that never reports has one gap covering the whole span.
    """
    bounds = tick_bounds(samples, interval_s)
    if bounds is None:
        return samples.sparkSession.createDataFrame(
            [], "host string, gap_start timestamp_ntz, gap_end timestamp_ntz, ticks bigint")
    first, last = bounds
    slots = broadcast_if_small(roster.select("host"))
    seen = samples.join(slots, "host").select("host", tick_of("ts", interval_s).alias("tick")).distinct()
    # Sentinels just outside the span close the leading and trailing gaps.
    edges = slots.select("host", F.explode(F.array(F.lit(first - 1), F.lit(last + 1))).alias("tick"))
    ticks = seen.unionByName(edges)
    gaps = with_previous(ticks, "host", "tick", interval_s).where(F.col("tick") - F.col("previous") > 1)
    return gaps.select(
        "host",
        tick_start(F.col("previous") + 1, interval_s).alias("gap_start"),
        tick_start("tick", interval_s).alias("gap_end"),
        (F.col("tick") - F.col("previous") - 1).cast("long").alias("ticks"),
    )


def band_transitions(samples: DataFrame, roster: DataFrame, interval_s: int = 5,
                     cpu=CPU_THRESHOLDS) -> DataFrame:
    """Per roster host: how often the CPU band changed between consecutive
    readings (latest sample per tick, ticks without a reading or with a NULL
    band skipped), by band before and after."""
    slots = broadcast_if_small(roster_slots(roster))
    latest = latest_per_tick(samples, slots, interval_s, {"cpu_pct": cpu_percent("cpu_idle_pct")})
    graded = latest.select("slot", "tick", band(F.col("p.cpu_pct"), cpu).alias("band")).where(
        F.col("band").isNotNull())
    changes = with_previous(graded, "slot", "band", interval_s).where(F.col("previous") != F.col("band"))
    counts = changes.groupBy("slot", F.col("previous").alias("from_band"), F.col("band").alias("to_band")).agg(
        F.count(F.lit(1)).alias("transitions"))
    return counts.join(slots, "slot").select("host", "from_band", "to_band", "transitions")


def memory_pressure(samples: DataFrame, roster: DataFrame, interval_s: int = 5,
                    mem=MEM_THRESHOLDS) -> DataFrame:
    """Per roster host and calendar day: ticks whose reading (latest sample per
    tick) has memory in the high band, and the longest unbroken run of them
    within the day."""
    slots = broadcast_if_small(roster_slots(roster))
    mem_pct = mem_percent("mem_used_mb", "mem_total_mb")
    latest = latest_per_tick(samples, slots, interval_s, {"mem_pct": mem_pct})
    high = latest.where(band(F.col("p.mem_pct"), mem) == F.lit("high")).select(
        "slot", "tick", F.to_date(tick_start("tick", interval_s)).alias("day"))
    run = F.col("tick") - F.row_number().over(Window.partitionBy("slot", "day").orderBy("tick"))
    runs = high.withColumn("run", run).groupBy("slot", "day", "run").agg(F.count(F.lit(1)).alias("n"))
    per_day = runs.groupBy("slot", "day").agg(
        F.sum("n").cast("long").alias("high_ticks"), F.max("n").cast("long").alias("longest_run"))
    return per_day.join(slots, "slot").select("host", "day", "high_ticks", "longest_run")


def fleet_load(samples: DataFrame, roster: DataFrame, interval_s: int = 5) -> DataFrame:
    """Per tick of the span: roster hosts with a reading, and the mean and
    greatest CPU percentage of those readings (NULL when none).

    Readings are aggregated per tick first (one row per tick), then joined to
    the tick range, so silent ticks cost one row each and nothing is expanded.
    """
    spark = samples.sparkSession
    slots, n, bounds = _prepare(samples, roster, interval_s)
    if bounds is None:
        return spark.createDataFrame(
            [], "tick_start timestamp_ntz, hosts_reporting bigint, mean_cpu_pct double, peak_cpu_pct int")
    latest = latest_per_tick(samples, slots, interval_s, {"cpu_pct": cpu_percent("cpu_idle_pct")})
    per_tick = latest.groupBy("tick").agg(
        F.count(F.lit(1)).alias("hosts_reporting"),
        F.avg("p.cpu_pct").alias("mean_cpu_pct"),
        F.max("p.cpu_pct").alias("peak_cpu_pct"),
    )
    first, last = bounds
    return tick_range(spark, first, last).join(per_tick, "tick", "left").select(
        tick_start("tick", interval_s).alias("tick_start"),
        F.coalesce(F.col("hosts_reporting"), F.lit(0)).cast("long").alias("hosts_reporting"),
        "mean_cpu_pct", "peak_cpu_pct",
    )
