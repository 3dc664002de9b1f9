"""Schemas and column lists shared by the observation and usage jobs."""

from pyspark.sql import types as T

# The 32 fields of a raw observation record, in file order.
OBSERVATION_COLUMNS = [
    "object", "right_ascension", "declination", "obs_timestamp", "program_id",
    "investigators", "obs_mode", "title", "program_type", "instrument",
    "category", "obs_type", "obs_nature", "dataset_id", "obs_file",
    "release_date", "obs_name", "obs_id", "template_id", "template_start",
    "exposition_time", "filter_lambda_min", "filter_lambda_max", "filter",
    "grism", "grating", "slit", "obs_mjd", "airmass", "seeing", "distance",
    "position",
]

# Raw records bind every field by position as a nullable string.
OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in OBSERVATION_COLUMNS]
)

# The six measures that the job parses into numbers.
MEASURE_COLUMNS = [
    "exposition_time", "filter_lambda_min", "filter_lambda_max",
    "obs_mjd", "airmass", "seeing",
]

# A header line, as some landing files carry it.
OBSERVATION_HEADER = ",".join(OBSERVATION_COLUMNS)

ROW_ID_COLUMN = "oid"

USAGE_SAMPLE_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType(), True),
    T.StructField("host", T.StringType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("cpu_idle_pct", T.DoubleType(), True),
    T.StructField("mem_used_mb", T.LongType(), True),
    T.StructField("mem_total_mb", T.LongType(), True),
])

# Columns of one graded reading, as snapshots and streams emit it.
READING_COLUMNS = ["sample_id", "cpu_pct", "mem_pct", "cpu_band", "mem_band"]
