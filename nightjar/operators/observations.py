"""Observation table transforms and summaries.

All summaries are single ``groupBy``/``agg`` plans.  Spark aggregates each task's
rows before the shuffle (map-side combine), so a target that holds a large
share of all rows, such as a calibration star, becomes one partial row per
task instead of a hot partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.numbers import is_finite, lenient_number
from nightjar.schemas import MEASURE_COLUMNS, OBSERVATION_COLUMNS

# Leading and trailing white space, for normalising instrument names.
_EDGE_SPACE = r"^\s+|\s+$"


def parse_floats(df: DataFrame, columns=MEASURE_COLUMNS, dtype: str = "float") -> DataFrame:
    """Parse the measure columns in place with :func:`lenient_number`.

    Column order is kept; the other columns keep their text.  One projection,
    so Spark evaluates all casts in a single generated function.
    """
    return df.withColumns({c: lenient_number(c, dtype) for c in columns})


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows: equal in every column, NULL equal to NULL."""
    return df.distinct()


def normalised_instrument(column="instrument"):
    """Instrument name without surrounding white space, in upper case."""
    return F.upper(F.regexp_replace(F.col(column), _EDGE_SPACE, ""))


def parse_report(df: DataFrame, columns=MEASURE_COLUMNS, dtype: str = "float") -> DataFrame:
    """Per measure column: rows, NULL text, values that parse, values rejected.

    One pass over the table computes every count; the single result row is then
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        parsed = lenient_number(c, dtype)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(parsed.isNotNull()).alias(f"{c}__parsed"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__rejected"),
        ]
    totals = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_text"),
            F.col(f"{c}__parsed").alias("parsed"),
            F.col(f"{c}__rejected").alias("rejected"),
        )
        for c in columns
    ])
    return (
        totals.select("rows", F.inline(per_column))
        .select("column_name", "rows", "null_text", "parsed", "rejected")
    )


def exposure_by_instrument(df: DataFrame) -> DataFrame:
    """Per normalised instrument: rows, rows with a finite exposure, their sum."""
    exposure = lenient_number("exposition_time", "float")
    return (
        df.select(normalised_instrument().alias("instrument"), exposure.alias("exposure"))
        .groupBy("instrument")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_if(is_finite(F.col("exposure"))).alias("exposures"),
            F.sum(F.when(is_finite(F.col("exposure")), F.col("exposure").cast("double")))
            .alias("total_exposure_s"),
        )
    )


def top_objects(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` objects with most rows, ranked; ties by object in code-point order.

    Counting is one aggregate; the top ``k`` is taken per task and merged
    (``TakeOrderedAndProject``), so only ``k`` rows per task reach one place.
    """
    counts = (
        df.where(F.col("object").isNotNull())
        .groupBy("object")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    top = counts.orderBy(F.col("rows").desc(), F.col("object").asc()).limit(k)
    order = Window.orderBy(F.col("rows").desc(), F.col("object").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "object", "rows"
    )


def distinct_objects(df: DataFrame) -> DataFrame:
    """Per category (NULL its own group): exact number of distinct non-NULL objects."""
    return df.groupBy("category").agg(F.count_distinct("object").alias("objects"))


def distinct_objects_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per category: HyperLogLog++ estimate of distinct non-NULL objects.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps the
    error far inside 5% while each group's sketch stays a few kilobytes.
    """
    return df.groupBy("category").agg(
        F.approx_count_distinct("object", rsd).cast("double").alias("objects_estimate")
    )


def seeing_quantiles_approx(df: DataFrame, quantiles=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Per normalised instrument: count of positive finite seeing values and
    approximate quantiles (values from the data, rank error at most 1/accuracy)."""
    seeing = lenient_number("seeing", "float")
    values = df.select(normalised_instrument().alias("instrument"), seeing.alias("seeing")).where(
        is_finite(F.col("seeing")) & (F.col("seeing") > 0)
    )
    q = F.percentile_approx("seeing", list(quantiles), accuracy)
    out = values.groupBy("instrument").agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
    names = [f"seeing_p{int(round(x * 100))}" for x in quantiles]
    return out.select(
        "instrument", "values",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
    )


def program_summary(df: DataFrame) -> DataFrame:
    """Per non-NULL program: rows, distinct datasets and objects, total finite
    exposure, and the least and greatest observation time text."""
    exposure = lenient_number("exposition_time", "float")
    return (
        df.where(F.col("program_id").isNotNull())
        .select("program_id", "dataset_id", "object", "obs_timestamp", exposure.alias("exposure"))
        .groupBy("program_id")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("dataset_id").alias("datasets"),
            F.count_distinct("object").alias("objects"),
            F.sum(F.when(is_finite(F.col("exposure")), F.col("exposure").cast("double")))
            .alias("total_exposure_s"),
            F.min("obs_timestamp").alias("first_obs"),
            F.max("obs_timestamp").alias("last_obs"),
        )
    )


def observation_columns(df: DataFrame) -> DataFrame:
    """The 32 record columns of ``df``, in record order."""
    return df.select(*OBSERVATION_COLUMNS)


def program_instruments(df: DataFrame) -> DataFrame:
    """Per non-NULL program and normalised instrument: rows and total finite
    exposure, with the program's share of the exposure of all rows."""
    exposure = lenient_number("exposition_time", "float")
    finite = F.when(is_finite(F.col("exposure")), F.col("exposure").cast("double"))
    used = df.select("program_id", normalised_instrument().alias("instrument"), exposure.alias("exposure"))
    archive = used.agg(F.sum(finite)).first()[0]
    per_program = F.sum("total_exposure_s").over(Window.partitionBy("program_id"))
    return (
        used.where(F.col("program_id").isNotNull())
        .groupBy("program_id", "instrument")
        .agg(F.count(F.lit(1)).alias("observations"), F.sum(finite).alias("total_exposure_s"))
        .withColumn("program_share", F.try_divide(per_program, F.lit(archive).cast("double")))
    )


def collaborations(df: DataFrame) -> DataFrame:
    """Pairs of people whose names stand in the same observing programs: how many
    programs, and the latest observation time text of any of them.

    A person counts once per program before the pairs are made, however many
    rows the program has.
    """
    rows = df.where(F.col("program_id").isNotNull())
    name = F.regexp_replace(F.col("name"), _EDGE_SPACE, "").alias("name")
    people = rows.select("program_id", F.explode(F.split("investigators", "/")).alias("name")).select("program_id", name)
    members = people.where("name <> ''").distinct()
    last = rows.groupBy("program_id").agg(F.max("obs_timestamp").alias("last_obs"))
    pairs = members.withColumnRenamed("name", "person_a").join(members.withColumnRenamed("name", "person_b"), "program_id")
    return (
        pairs.where("person_a < person_b")
        .join(last, "program_id")
        .groupBy("person_a", "person_b")
        .agg(F.count(F.lit(1)).alias("programs"), F.max("last_obs").alias("last_obs"))
    )


def redeliveries(df: DataFrame) -> DataFrame:
    """Dataset ids delivered in more than one version (rows differing in any
    column): rows, distinct versions, distinct seeing texts, and the least and
    greatest release date text."""
    rows = df.select(*OBSERVATION_COLUMNS).where(F.col("dataset_id").isNotNull())
    versions = rows.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy("dataset_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.size(F.collect_set("seeing")).cast("long").alias("seeing_values"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    return per_key.where(F.col("versions") > 1)


def nightly_summary(df: DataFrame, noon_offset_hours: int = 12) -> DataFrame:
    """Per observing night and normalised instrument: observations, distinct
    datasets and total finite exposure.

    A night runs from noon to noon, so it is the calendar date of
    ``obs_timestamp`` minus 12 hours; a timestamp that does not parse gives a
    NULL night.
    """
    ts = F.col("obs_timestamp").try_cast("timestamp_ntz")
    night = F.to_date(ts - F.expr(f"INTERVAL {int(noon_offset_hours)} HOURS"))
    exposure = lenient_number("exposition_time", "float")
    return (
        df.select(night.alias("night"), normalised_instrument().alias("instrument"),
                  "dataset_id", exposure.alias("exposure"))
        .groupBy("night", "instrument")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("dataset_id").alias("datasets"),
            F.sum(F.when(is_finite(F.col("exposure")), F.col("exposure").cast("double")))
            .alias("total_exposure_s"),
        )
    )


def instrument_modes(df: DataFrame) -> DataFrame:
    """Per normalised instrument and observing mode (exact text, NULL its own
    group): rows, distinct programs, and the share of rows with a grism,
    grating or slit set (non-NULL)."""
    spectral = F.col("grism").isNotNull() | F.col("grating").isNotNull() | F.col("slit").isNotNull()
    return (
        df.select(normalised_instrument().alias("instrument"), "obs_mode", "program_id",
                  spectral.alias("spectral"))
        .groupBy("instrument", "obs_mode")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("program_id").alias("programs"),
            (F.count_if("spectral") / F.count(F.lit(1))).alias("spectral_share"),
        )
    )


def release_lag(df: DataFrame) -> DataFrame:
    """Per non-NULL program: rows whose observation time and release date both
    parse, and the least, greatest and mean days from observation date to
    release."""
    obs_day = F.to_date(F.col("obs_timestamp").try_cast("timestamp_ntz"))
    released = F.col("release_date").try_cast("date")
    lag = F.datediff(released, obs_day)
    return (
        df.where(F.col("program_id").isNotNull())
        .select("program_id", lag.alias("lag"))
        .where(F.col("lag").isNotNull())
        .groupBy("program_id")
        .agg(
            F.count(F.lit(1)).alias("dated_rows"),
            F.min("lag").alias("min_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.avg("lag").alias("mean_lag_days"),
        )
    )


def target_revisits(df: DataFrame, noon_offset_hours: int = 12) -> DataFrame:
    """Per non-NULL object (exact text): nights it was observed (noon-to-noon
    nights of ``obs_timestamp``, unparseable times left out), its first and last
    night, and the longest gap in nights between consecutive observed nights
    (NULL with a single night).

    Rows are reduced to distinct (object, night) pairs before the window, so a
    target observed many times a night, such as a calibration star, adds at
    most one row per night.
    """
    ts = F.col("obs_timestamp").try_cast("timestamp_ntz")
    night = F.to_date(ts - F.expr(f"INTERVAL {int(noon_offset_hours)} HOURS"))
    nights = (
        df.select("object", night.alias("night"))
        .where(F.col("object").isNotNull() & F.col("night").isNotNull())
        .distinct()
    )
    gap = F.datediff("night", F.lag("night").over(Window.partitionBy("object").orderBy("night")))
    return (
        nights.withColumn("gap", gap)
        .groupBy("object")
        .agg(
            F.count(F.lit(1)).alias("nights"),
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.max("gap").alias("longest_gap_nights"),
        )
    )
