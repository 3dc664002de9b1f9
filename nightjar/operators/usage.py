"""Per-sample usage operators and usage aggregates.

Samples are one row per host reading: ``cpu_idle_pct``, ``mem_used_mb`` and
``mem_total_mb``.  Status reports are the printed ``CPU ..% MEM ..%`` lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.time import epoch_micros, tick_of, tick_start
from nightjar.functions.usage import (
    CPU_THRESHOLDS,
    MEM_THRESHOLDS,
    band,
    cpu_percent,
    format_status_line,
    mem_percent,
    parse_cpu,
    parse_mem,
)
from nightjar.operators.sizing import broadcast_if_small

# Deadline after a window ends by which a sample must have arrived: the
# monitor waits max(interval - 1, 1) seconds for a host to answer.
def deadline_s(interval_s: int) -> int:
    return max(int(interval_s) - 1, 1)


def with_percentages(df: DataFrame) -> DataFrame:
    """Add ``cpu_pct`` and ``mem_pct`` to samples."""
    return df.withColumns({
        "cpu_pct": cpu_percent("cpu_idle_pct"),
        "mem_pct": mem_percent("mem_used_mb", "mem_total_mb"),
    })


def with_bands(df: DataFrame, cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS) -> DataFrame:
    """Add ``cpu_band`` and ``mem_band`` from ``cpu_pct`` and ``mem_pct``."""
    return df.withColumns({"cpu_band": band("cpu_pct", cpu), "mem_band": band("mem_pct", mem)})


def usage_percent(samples: DataFrame) -> DataFrame:
    """Per sample: id, host, time and whole-number CPU and memory percentages."""
    return with_percentages(samples).select("sample_id", "host", "ts", "cpu_pct", "mem_pct")


def usage_bands(samples: DataFrame, cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS) -> DataFrame:
    """Per sample: percentages and their severity bands."""
    graded = with_bands(with_percentages(samples), cpu, mem)
    return graded.select("host", "ts", "sample_id", "cpu_pct", "mem_pct", "cpu_band", "mem_band")


def usage_line_format(samples: DataFrame) -> DataFrame:
    """Per sample: the fixed-width status line the monitor prints."""
    pct = with_percentages(samples)
    return pct.select("sample_id", format_status_line("cpu_pct", "mem_pct").alias("line"))


def usage_line_parse(reports: DataFrame) -> DataFrame:
    """Per status report: the CPU and memory percentages read from its line."""
    return reports.select(
        "report_id", "host", "ts",
        parse_cpu("line").alias("cpu_pct"), parse_mem("line").alias("mem_pct"),
    )


def report_quarantine(reports: DataFrame) -> DataFrame:
    """Reports whose line does not give both percentages, with the reason:
    ``no_reply`` (NULL line), ``empty`` (empty or white space), ``malformed``."""
    cpu, mem = parse_cpu("line"), parse_mem("line")
    reason = (
        F.when(F.col("line").isNull(), F.lit("no_reply"))
        .when(F.col("line").rlike(r"^\s*$"), F.lit("empty"))
        .otherwise(F.lit("malformed"))
    )
    return reports.where(cpu.isNull() | mem.isNull()).select(
        "report_id", "host", "ts", "line", reason.alias("reason")
    )


def band_counts(samples: DataFrame, cpu=CPU_THRESHOLDS, mem=MEM_THRESHOLDS) -> DataFrame:
    """Samples per (measure, band), NULL band included.

    Counting the (cpu_band, mem_band) pairs first leaves at most 25 groups, so
    the unpivot into measures and the second aggregate touch only those.
    """
    graded = with_bands(with_percentages(samples), cpu, mem)
    pairs = graded.groupBy("cpu_band", "mem_band").agg(F.count(F.lit(1)).alias("n"))
    per_measure = pairs.select(
        "n",
        F.explode(F.array(
            F.struct(F.lit("cpu").alias("measure"), F.col("cpu_band").alias("band")),
            F.struct(F.lit("mem").alias("measure"), F.col("mem_band").alias("band")),
        )).alias("m"),
    )
    return (
        per_measure.groupBy(F.col("m.measure").alias("measure"), F.col("m.band").alias("band"))
        .agg(F.sum("n").cast("long").alias("samples"))
    )


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One row per ``sample_id``; repeated deliveries are identical rows."""
    return samples.dropDuplicates(["sample_id"])


def daily_peaks(samples: DataFrame) -> DataFrame:
    """Per reported host text and calendar day of ``ts``: distinct samples and
    peak CPU and memory percentages.

    A repeated delivery cannot change a maximum, so only the sample count needs
    distinct ids; one aggregate does it all.
    """
    pct = with_percentages(samples)
    return (
        pct.groupBy("host", F.to_date("ts").alias("day"))
        .agg(
            F.count_distinct("sample_id").alias("samples"),
            F.max("cpu_pct").alias("peak_cpu_pct"),
            F.max("mem_pct").alias("peak_mem_pct"),
        )
    )


def cpu_quantiles_approx(samples: DataFrame, quantiles=(0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Per reported host: count of CPU percentages (each sample once) and
    approximate quantiles, each a value from the data."""
    pct = usage_percent(dedupe_samples(samples)).where(F.col("cpu_pct").isNotNull())
    q = F.percentile_approx("cpu_pct", list(quantiles), accuracy)
    out = pct.groupBy("host").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
    names = [f"cpu_p{int(round(x * 100))}" for x in quantiles]
    return out.select(
        "host", "samples", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def late_samples(samples: DataFrame, interval_s: int = 5) -> DataFrame:
    """Distinct samples that arrived after their window's deadline.

    The window is the ``interval_s`` tick holding ``ts``; the deadline is
    ``deadline_s(interval_s)`` seconds after it ends.  ``delay_s`` is the time
    from the window end to arrival.
    """
    tick = tick_of("ts", interval_s)
    start = tick_start(tick, interval_s)
    end_us = (tick + 1) * F.lit(interval_s * 1_000_000)
    delay_us = epoch_micros("received_at") - end_us
    late = samples.where(delay_us > F.lit(deadline_s(interval_s) * 1_000_000))
    return dedupe_samples(late).select(
        "sample_id", "host", "ts", "received_at",
        start.alias("window_start"), (delay_us / F.lit(1_000_000.0)).alias("delay_s"),
    )


def hourly_profile(samples: DataFrame) -> DataFrame:
    """Per reported host and hour of day of ``ts``: distinct samples, mean and
    peak CPU and memory percentages (each sample once, NULLs ignored)."""
    pct = with_percentages(dedupe_samples(samples))
    return (
        pct.groupBy("host", F.hour("ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("cpu_pct").alias("mean_cpu_pct"),
            F.avg("mem_pct").alias("mean_mem_pct"),
            F.max("cpu_pct").alias("peak_cpu_pct"),
            F.max("mem_pct").alias("peak_mem_pct"),
        )
    )


def host_drift(samples: DataFrame, roster: DataFrame, interval_s: int = 5) -> DataFrame:
    """Per roster host and calendar day of ``ts``: distinct samples, those that
    arrived after their window's deadline, and the late share, to spot hosts
    with slow links."""
    tick = tick_of("ts", interval_s)
    end_us = (tick + 1) * F.lit(interval_s * 1_000_000)
    late = epoch_micros("received_at") - end_us > F.lit(deadline_s(interval_s) * 1_000_000)
    hosts = broadcast_if_small(roster.select("host"))
    per_sample = dedupe_samples(samples.join(hosts, "host")).select(
        "host", F.to_date("ts").alias("day"), late.alias("late"))
    return per_sample.groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if("late").alias("late_samples"),
        (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
    )
