"""Exposures in time: matching calibrations, shutter time and public duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.archive_text import iso_date, iso_timestamp
from nightjar.functions.numbers import is_finite, lenient_number
from nightjar.functions.time import epoch_micros, from_epoch_micros
from nightjar.operators.observations import normalised_instrument
from nightjar.operators.running import running
from nightjar.operators.sizing import broadcast_if_small

SECOND = 1_000_000  # microseconds
DAY = 86_400 * SECOND


def calibration_match(df: DataFrame) -> DataFrame:
    """For every science exposure and kind of calibration, the closest calibration
    of that kind by the same instrument, before or after.

    Of equally close ones the earlier counts, then the least ``dataset_id``.
    Where an instrument has none of a kind, the match is NULL.  Rows without a
    dataset, an instrument or a readable time are left out, and repeated rows
    count once.
    """
    timed = df.select("dataset_id", normalised_instrument().alias("instrument"), iso_timestamp("obs_timestamp").alias("obs_time"),
                      "obs_type", F.col("obs_nature").alias("kind")).dropna(subset=["dataset_id", "instrument", "obs_time"])
    calibrations = timed.where((F.col("obs_type") == "CALIB") & F.col("kind").isNotNull()).select(
        "instrument", "kind", "dataset_id", epoch_micros("obs_time").alias("at"))
    at_once = calibrations.groupBy("instrument", "kind", "at").agg(F.min("dataset_id").alias("dataset_id"))
    # The archive knows a handful of kinds; the result has a row for each of them anyway.
    kinds = [r["kind"] for r in at_once.select("kind").distinct().collect()]
    science = timed.where(F.col("obs_type") == "SCIENCE").select("dataset_id", "instrument", epoch_micros("obs_time").alias("at")).distinct()
    wanted = science.withColumn("kind", F.explode(F.array(*map(F.lit, kinds)).cast("array<string>")))
    found = F.struct("at", F.col("dataset_id").alias("id"))
    events = at_once.select("instrument", "kind", "at", found.alias("found"), F.lit(0).alias("after")).unionByName(
        wanted.withColumn("after", F.lit(1)), allowMissingColumns=True)
    keys = ["instrument", "kind"]
    before = running(events, keys, "at", DAY, {"before": ("max", F.col("found"))}, after="after")
    both = running(before, keys, "at", DAY, {"later": ("min", F.col("found"))}, after="after", backwards=True)
    is_later = F.coalesce(F.col("later.at") - F.col("at") < F.col("at") - F.col("before.at"), F.col("before").isNull())
    nearest = F.when(is_later, F.col("later")).otherwise(F.col("before"))
    return both.where(F.col("after") == 1).withColumn("nearest", nearest).select(
        "dataset_id", "instrument", from_epoch_micros("at").alias("obs_time"), "kind",
        F.col("nearest.id").alias("calibration_id"), from_epoch_micros("nearest.at").alias("calibration_time"),
        (F.abs(F.col("nearest.at") - F.col("at")) / SECOND).alias("gap_s"))


def shutter_time(df: DataFrame) -> DataFrame:
    """Per instrument and noon-to-noon night: seconds from the first exposure's
    start to the latest end, seconds of these with an open shutter, their share,
    and the longest pause.

    An exposure belongs to the night in which it begins.  Rows without an
    instrument, a readable time or a finite exposure above 0 are left out.  A
    task gets the different exposures of one instrument's night.
    """
    length = lenient_number("exposition_time").cast("double")
    timed = df.select(normalised_instrument().alias("instrument"), iso_timestamp("obs_timestamp").alias("obs_time"), length.alias("length"))
    exposed = timed.where(F.col("instrument").isNotNull() & F.col("obs_time").isNotNull() & is_finite(F.col("length")) & (F.col("length") > 0))
    longest = exposed.groupBy("instrument", "obs_time").agg(F.max("length").alias("length"))
    night = F.to_date(F.col("obs_time") - F.expr("INTERVAL 12 HOURS"))
    start = (epoch_micros("obs_time") - epoch_micros(F.col("night").cast("timestamp_ntz"))) / SECOND
    spans = longest.withColumn("night", night).withColumn("start", start).withColumn("end", F.col("start") + F.col("length"))
    before = Window.partitionBy("instrument", "night").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    pause = F.greatest(F.col("start") - F.max("end").over(before), F.lit(0.0))
    nights = spans.withColumn("pause", F.coalesce(pause, F.lit(0.0))).groupBy("instrument", "night").agg(
        (F.max("end") - F.min("start")).alias("span_s"), F.sum("pause").alias("paused_s"), F.max("pause").alias("longest_pause_s"))
    open_s = F.col("span_s") - F.col("paused_s")
    return nights.select("instrument", "night", "span_s", open_s.alias("open_s"), (open_s / F.col("span_s")).alias("open_share"), "longest_pause_s")


def public_duplicates(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Targets that a program observed although data of another program, from the
    same instrument, was already public.

    ``targets`` maps each ``object`` to its ``target``.  One row per program,
    target and instrument with such data: the program's first observation, the
    number of datasets that were public by then, and the earliest release date
    among them.

    A dataset counts from the moment at which it is both taken and released.  A
    program's own data is taken at its first observation or later, so it never
    counts.  That makes the counts running totals, and no program is paired with
    the data of others.
    """
    science = df.where(F.col("obs_type") == "SCIENCE").select(
        "program_id", "dataset_id", "object", normalised_instrument().alias("instrument"),
        iso_timestamp("obs_timestamp").alias("obs_time"), iso_date("release_date").alias("release"))
    known = science.dropna(subset=["program_id", "dataset_id", "object", "instrument", "obs_time"])
    aimed = known.join(broadcast_if_small(targets.select("object", "target")), "object").withColumn("taken", epoch_micros("obs_time"))
    keys = ["target", "instrument"]
    public = F.greatest(F.col("taken") + 1, epoch_micros(F.col("release").cast("timestamp_ntz")))
    released = aimed.where(F.col("release").isNotNull()).groupBy(*keys, "dataset_id", public.alias("at")).agg(F.min("release").alias("release"))
    first = released.groupBy(*keys, "dataset_id").agg(F.min("at").alias("at"))
    begun = aimed.groupBy("program_id", *keys).agg(F.min("taken").alias("at"))
    events = (
        released.groupBy(*keys, "at").agg(F.min("release").alias("release"))
        .unionByName(first.groupBy(*keys, "at").agg(F.count("*").alias("datasets")), allowMissingColumns=True)
        .withColumn("after", F.lit(0))
        .unionByName(begun.withColumn("after", F.lit(1)), allowMissingColumns=True)
    )
    totals = {"public_datasets": ("sum", F.col("datasets")), "public_since": ("min", F.col("release"))}
    counted = running(events, keys, "at", 30 * DAY, totals, after="after")
    return counted.where((F.col("after") == 1) & (F.col("public_datasets") > 0)).select(
        "program_id", *keys, from_epoch_micros("at").alias("first_obs"), "public_datasets", "public_since")
