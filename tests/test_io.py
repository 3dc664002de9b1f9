"""Readers, writers, ids, the observation job and object-store settings."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.operators.observations import parse_floats
from nightjar.operators.row_id import add_row_id
from nightjar.plans import observation_jobs
from nightjar.plans.ingest import run_observation_ingest
from nightjar.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from nightjar.sources.files import scan_csv, scan_parquet, write_csv, write_parquet
from nightjar.sources.object_store import (
    SIMPLE_PROVIDER, TEMPORARY_PROVIDER, MissingCredentials, access_options, redacted, s3a_options,
)


def _observations(spark, d):
    return spark.read.parquet(os.path.join(d, "observations.parquet"))


def test_parquet_write_replaces_target(spark, sf001, workdir):
    target = os.path.join(workdir, "obs")
    spark.range(5).write.parquet(target)
    out = observation_jobs.observation_parquet_write(spark, sf001, target)
    src = _observations(spark, sf001)
    assert out.schema == src.schema
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    out2 = observation_jobs.observation_parquet_write(spark, sf001, target)
    assert out2.count() == src.count()


def test_csv_write_format(spark, workdir):
    # Values made up for the test: NULL, empty, padded, comma, quote, two floats.
    df = spark.createDataFrame(
        [(None, "", " pad ", "x,y", 'x"y', 60000.123456, 1e7)],
        "a string, b string, c string, d string, e string, f float, g float")
    target = os.path.join(workdir, "csv")
    write_csv(df, target)
    lines = [r[0] for r in spark.read.text(target).collect()]
    assert lines == [',"",pad,"x,y","x\\"y",60000.125,1.0E7']


def test_csv_write_reads_back(spark, sf001, workdir):
    out = observation_jobs.observation_csv_write(spark, sf001, os.path.join(workdir, "csv"))
    parsed = parse_floats(_observations(spark, sf001))
    assert out.count() == parsed.count()
    back = scan_csv(spark, os.path.join(workdir, "csv"))
    def norm(c):
        return F.nullif(F.trim(F.col(c).cast("string")), F.lit(""))
    want = parsed.select(*[norm(c).alias(c) for c in OBSERVATION_COLUMNS])
    got = back.select(*[norm(c).alias(c) for c in OBSERVATION_COLUMNS])
    measures = ["exposition_time", "filter_lambda_min", "filter_lambda_max", "obs_mjd", "airmass", "seeing"]
    want = want.withColumns({c: F.col(c).cast("float") for c in measures})
    got = got.withColumns({c: F.col(c).cast("float") for c in measures})
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_row_ids_unique_and_stable(spark, sf001, workdir):
    src = _observations(spark, sf001).repartition(7)
    target = os.path.join(workdir, "ids")
    write_parquet(add_row_id(src), target)
    first = scan_parquet(spark, target)
    stats = first.agg(F.count("*"), F.count_distinct("oid"), F.min("oid"), F.count_if(F.col("oid").isNull())).first()
    assert stats[0] == stats[1] == src.count() and stats[2] >= 0 and stats[3] == 0
    again = scan_parquet(spark, target)
    assert first.exceptAll(again).count() == 0


def test_observation_job(spark, sf001, workdir):
    # A small landing folder of made-up CSV files, including odd lines.
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    good = ",".join(f"v{i}" for i in range(32))
    measures = good.split(",")
    measures[20], measures[29] = "12,5", "0.71"
    rows = [good, ",".join(measures[:20] + ['"12,5"'] + measures[21:]), "", "# note", good, "a,b"]
    with open(os.path.join(landing, "a.csv"), "w") as f:
        f.write("\n".join(rows[:3]) + "\n")
    with open(os.path.join(landing, "b.csv"), "w") as f:
        f.write("\r\n".join(rows[3:]) + "\r\n")
    out = os.path.join(workdir, "out")
    for _ in range(2):
        result = run_observation_ingest(spark, landing, out, "obs")
        assert result.csv_rows == result.staged_rows == 5
    parsed = result.parsed
    assert parsed.columns == OBSERVATION_COLUMNS + ["oid"]
    assert dict(parsed.dtypes)["seeing"] == "float"
    staged = scan_parquet(spark, result.staged_path).select("oid", "seeing")
    assert sorted(r.oid for r in staged.collect()) == sorted(r.oid for r in parsed.collect())
    assert parsed.where("exposition_time is null").count() == 5
    assert parsed.where(F.col("seeing") == F.lit(0.71).cast("float")).count() == 1
    with_oid = T.StructType(OBSERVATION_SCHEMA.fields + [T.StructField("oid", T.StringType())])
    csv = spark.read.schema(with_oid).csv(result.parsed_csv_path)
    assert sorted(int(r.oid) for r in csv.collect()) == sorted(r.oid for r in parsed.collect())


def test_s3a_options_choose_provider():
    # Made-up credentials for the test.
    env = {"AWS_ACCESS_KEY_ID": "AKIDEXAMPLE", "AWS_SECRET_ACCESS_KEY": "secret-example"}
    long_term = s3a_options(env)
    assert long_term["spark.hadoop.fs.s3a.aws.credentials.provider"] == SIMPLE_PROVIDER
    assert "spark.hadoop.fs.s3a.session.token" not in long_term
    temporary = s3a_options({**env, "AWS_SESSION_TOKEN": "token-example"})
    assert temporary["spark.hadoop.fs.s3a.aws.credentials.provider"] == TEMPORARY_PROVIDER
    assert temporary["spark.hadoop.fs.s3a.session.token"] == "token-example"
    assert "secret-example" not in str(redacted(temporary))
    for missing in ({}, {"AWS_ACCESS_KEY_ID": "x"}, {"AWS_SECRET_ACCESS_KEY": "y", "AWS_ACCESS_KEY_ID": ""}):
        with pytest.raises(MissingCredentials):
            s3a_options(missing)


def test_table_at_a_uri_round_trip(spark, sf001, workdir):
    target = f"file://{workdir}/manifest"
    files = spark.read.parquet(os.path.join(sf001, "observation_files.parquet"))
    for _ in range(2):  # the second run replaces the first
        out = observation_jobs.object_store_io(spark, sf001, target, env={})
        assert out.schema == files.schema and sorted(out.collect()) == sorted(files.collect())
    assert all(f.startswith(target) for f in out.inputFiles())


def test_object_store_needs_credentials(spark, sf001):
    with pytest.raises(MissingCredentials):
        observation_jobs.object_store_io(spark, sf001, "s3a://bucket/manifest", env={"AWS_ACCESS_KEY_ID": "x"})
    # Made-up credentials for the test.
    options = access_options("s3a://bucket/x", {"AWS_ACCESS_KEY_ID": "AKIDEXAMPLE", "AWS_SECRET_ACCESS_KEY": "y", "AWS_SESSION_TOKEN": "z"})
    assert options["fs.s3a.session.token"] == "z" and all(k.startswith("fs.s3a.") for k in options)


def test_parse_report_stands_beside_the_parsed_table(spark, sf001, workdir):
    report = observation_jobs.observation_parse_report(spark, sf001, f"{workdir}/parsed").collect()
    parsed = spark.read.parquet(f"{workdir}/parsed")
    assert {r.column_name: r.parsed for r in report} == {
        r.column_name: parsed.where(F.col(r.column_name).isNotNull()).count() for r in report}


def test_command_line_runs_a_job(spark, sf001, workdir):
    from nightjar.__main__ import jobs, main

    names = jobs()
    assert "usage_board" in names and "observation_top_objects" in names
    assert "merge_observations" not in names
    out = os.path.join(workdir, "top")
    assert main(["observation_top_objects", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_configure_s3a_sets_builder_options():
    # Made-up credentials for the test.
    class Builder:
        def __init__(self):
            self.options = {}

        def config(self, key, value):
            self.options[key] = value
            return self

    from nightjar.sources.object_store import configure_s3a

    b = configure_s3a(Builder(), {"AWS_ACCESS_KEY_ID": "AKIDEXAMPLE", "AWS_SECRET_ACCESS_KEY": "x"})
    assert b.options["spark.hadoop.fs.s3a.impl"].endswith("S3AFileSystem")
