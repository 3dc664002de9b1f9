"""Pairs of hosts whose load rises and falls together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.usage import cpu_percent
from nightjar.operators.sizing import broadcast_if_small
from nightjar.operators.ticks import latest_per_tick


def host_load_correlation(samples: DataFrame, roster: DataFrame, interval_s: int = 5) -> DataFrame:
    """Per pair of roster hosts: the ticks in which both have a CPU reading, and
    the Pearson correlation of their percentages over these.

    It is NULL with fewer than two shared ticks, or where one host's percentage
    never changes.  Readings are gathered per tick, at most one for each roster
    host.  Their pairs are summed up within each task, so that one row for each
    pair leaves it.  The sums are whole numbers and exact.
    """
    order = Window.orderBy("host")  # the roster has one row for each host
    slots = broadcast_if_small(roster.select("host").distinct().select("host", (F.row_number().over(order) - 1).alias("slot")))
    latest = latest_per_tick(samples, slots, interval_s, {"cpu": cpu_percent("cpu_idle_pct")})
    readings = latest.where(F.col("p.cpu").isNotNull()).select("tick", F.struct("slot", F.col("p.cpu").cast("long").alias("cpu")).alias("r"))
    ticks = readings.groupBy("tick").agg(F.array_sort(F.collect_list("r")).alias("r"))
    first = ticks.select("r", F.posexplode("r").alias("at", "x"))
    pairs = first.select("x", F.explode(F.slice("r", F.col("at") + 2, F.size("r"))).alias("y"))
    x, y = F.col("x.cpu"), F.col("y.cpu")
    sums = pairs.groupBy(F.col("x.slot").alias("slot_a"), F.col("y.slot").alias("slot_b")).agg(
        F.count("*").alias("n"), *[F.sum(v).cast("decimal(18,0)").alias(n) for n, v in
                                   {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}.items()])
    spread = lambda a, b, ab: (F.col("n") * F.col(ab) - F.col(a) * F.col(b)).cast("double")
    over = F.sqrt(spread("x", "x", "xx")) * F.sqrt(spread("y", "y", "yy"))
    found = sums.select("slot_a", "slot_b", "n", F.when(over > 0, spread("x", "y", "xy") / over).alias("cpu_correlation"))
    later = slots.select(F.col("host").alias("host_a"), F.col("slot").alias("slot_a"), F.explode(
        F.sequence(F.lit(0), F.col("slot"))).alias("before"))
    all_pairs = later.where("before < slot_a").select(F.col("host_a").alias("host_b"), F.col("slot_a").alias("slot_b"), F.col("before").alias("slot_a"))
    hosts = slots.select(F.col("host").alias("host_a"), F.col("slot").alias("slot_a"))
    return all_pairs.join(hosts, "slot_a").join(found, ["slot_a", "slot_b"], "left").select(
        "host_a", "host_b", F.coalesce("n", F.lit(0)).cast("long").alias("shared_ticks"), "cpu_correlation")
