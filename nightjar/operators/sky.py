"""Names of targets that stand for the same place on the sky."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.operators.groups import linked_groups
from nightjar.sources.files import scan_parquet, write_parquet
from nightjar.sources.tables import scratch_path

_PLACE = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s+([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
_AXES = ("x", "y", "z")


def sky_places(df: DataFrame) -> DataFrame:
    """The different places of each ``object``, as points on the unit sphere.

    ``position`` holds right ascension (0 to below 360) and declination (-90 to
    90) in decimal degrees; other text gives no place.
    """
    ra, dec = (F.regexp_extract("position", _PLACE, n).try_cast("double") for n in (1, 2))
    placed = df.select("object", ra.alias("ra"), dec.alias("dec")).where(
        "object is not null and ra >= 0 and ra < 360 and dec between -90 and 90").distinct()
    ra, dec = F.radians("ra"), F.radians("dec")
    return placed.select("object", (F.cos(dec) * F.cos(ra)).alias("x"), (F.cos(dec) * F.sin(ra)).alias("y"), F.sin(dec).alias("z"))


def _cells(side: float, reach: float = 0.0) -> list[Column]:
    """Per axis, the numbers of the cells that a point is in or within ``reach`` of."""
    number = lambda value: F.floor(value / side)
    return [F.sequence(number(F.col(a) - reach), number(F.col(a) + reach)) for a in _AXES]


def close_names(places: DataFrame, radius_arcsec: float) -> DataFrame:
    """Pairs ``a, b`` that connect all names with places within the radius.

    Names that share a cell no wider than the radius are tied to the least of
    them, without comparing places.  Only places of names that this leaves apart
    are compared, in larger cells, and never two of the group that has most
    places in a cell.  So a target with very many places costs no more than they
    are.
    """
    chord = 2 * math.sin(math.radians(radius_arcsec / 3600) / 2)
    small = [F.floor(F.col(a) / (chord / math.sqrt(3))).alias(f"c{a}") for a in _AXES]
    hubs = places.groupBy(*small).agg(F.collect_set("object").alias("names"))
    tied = hubs.select(F.explode("names").alias("a"), F.array_min("names").alias("b")).where("a <> b").distinct()
    groups = linked_groups(tied)
    grouped = places.join(groups, F.col("object") == F.col("node"), "left").withColumn("name", F.coalesce("root", "object"))
    cells = grouped.select("name", *_AXES, *[c.alias(f"c{a}") for a, c in zip(_AXES, _cells(8 * chord, chord))])
    for axis in _AXES:  # a place near the edge of a cell is in the next one too
        cells = cells.withColumn(f"c{axis}", F.explode(f"c{axis}"))
    keys = [f"c{a}" for a in _AXES]
    most = cells.groupBy(*keys, "name").agg(F.count("*").alias("n")).groupBy(*keys).agg(
        F.max_by("name", F.struct("n", "name")).alias("most"), F.count("*").alias("names")).where("names > 1")
    crowded = cells.join(most, keys)
    fewer = crowded.where("name <> most").select(*keys, F.col("name").alias("a"), *[F.col(a).alias(f"{a}2") for a in _AXES])
    distance = sum((F.col(a) - F.col(f"{a}2")) ** 2 for a in _AXES)
    near = crowded.join(fewer, keys).where((F.col("name") != F.col("a")) & (distance <= chord**2))
    return tied.union(near.select("a", F.col("name").alias("b")).distinct())


def target_aliases(df: DataFrame, radius_arcsec: float = 2.0) -> DataFrame:
    """Per ``object`` name: the least name among all that places within the radius
    connect with it, directly or through others, the number of these names, and
    the rows that have this name."""
    counts = df.where(F.col("object").isNotNull()).groupBy("object").agg(F.count("*").alias("observations"))
    path = scratch_path(df.sparkSession, "sky_places")
    write_parquet(sky_places(df), path)
    groups = linked_groups(close_names(scan_parquet(df.sparkSession, path), radius_arcsec))
    named = counts.join(groups, F.col("object") == F.col("node"), "left").withColumn("target", F.coalesce("root", "object"))
    sizes = named.groupBy("target").agg(F.count("*").alias("names"))
    return named.join(sizes, "target").select("object", "target", "names", "observations")
