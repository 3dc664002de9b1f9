"""Dataset history, archive comparison and loading of listed files, against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from nightjar.operators.comparison import archive_check
from nightjar.plans import lines_jobs
from nightjar.plans.history import as_of, history_of_landed
from nightjar.plans.store_load import load_listed_files
from nightjar.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from nightjar.sources.object_store import MissingCredentials

DATASET, SEEING = (OBSERVATION_COLUMNS.index(c) for c in ("dataset_id", "seeing"))


def _record(dataset, seeing, title="x"):
    values = dict.fromkeys(OBSERVATION_COLUMNS, "x") | {"dataset_id": dataset, "seeing": seeing, "title": title}
    return tuple(values.values())


def _versions(deliveries):
    """From (landed, file, line, record): what begins a version, in plain Python."""
    found, last = {}, {}
    for landed, name, line, record in sorted(deliveries):
        key = record[DATASET]
        if record != last.get(key):
            changed = [c for c, a, b in zip(OBSERVATION_COLUMNS, record, last.get(key, record)) if a != b]
            found.setdefault(key, []).append([*record, landed, None, changed, name, line])
            if len(found[key]) > 1:
                found[key][-2][-4] = landed
        last[key] = record
    return sorted((*v[:32], n, *v[32:]) for versions in found.values() for n, v in enumerate(versions, 1))


def test_history_in_any_order_of_arrival(spark, workdir):
    # Made-up deliveries; some change nothing, and one dataset comes in every file.
    draw = random.Random(7)
    ids = ["CAM.2024-01-05T00:00:00", "CAM.2024-02-05T00:00:00", "odd id"]
    files = [(f"f{n:02d}", dt.datetime(2025, 1, 1 + n // 3, n % 2)) for n in range(12)]
    rows = [(name, n, _record(draw.choice(ids) if n else ids[0], draw.choice("12"))) for name, _ in files for n in range(3)]
    landed = dict(files)
    wanted = _versions([(landed[name], name, n, record) for name, n, record in rows])
    lines = spark.createDataFrame([(name, n, ",".join(record)) for name, n, record in rows], "file_name string, line_no long, line string")
    draw.shuffle(files)
    manifest = lambda count: spark.createDataFrame(files[:count], "file_name string, landed_at timestamp_ntz")
    for count in (5, 6, 12, 12):
        found = history_of_landed(spark, lines, manifest(count), f"{workdir}/history")
    assert sorted(map(tuple, found.collect())) == wanted
    moment = dt.datetime(2025, 1, 3, 12)
    standing = {r.dataset_id: r.seeing for r in as_of(found, str(moment)).collect()}
    assert standing == {v[DATASET]: v[SEEING] for v in sorted(wanted, key=lambda v: v[32]) if v[33] <= moment}


def test_last_versions_are_the_current_table(spark, sf001):
    history = lines_jobs.observation_dataset_history(spark, sf001)
    current = lines_jobs.observation_dataset_upsert(spark, sf001).select(*OBSERVATION_COLUMNS)
    last = history.where("valid_to is null").select(*OBSERVATION_COLUMNS)
    assert last.exceptAll(current).count() == current.exceptAll(last).count() == 0
    assert history.limit(0).count() == 0 and history.where("version > 1 and size(changed_columns) = 0").count() == 0


def test_archive_check(spark):
    delivered = [_record("same", "1"), _record("late", "1"), _record("changed", "2", "new"), _record("mixed", "2", "new"), _record("empty", None)]
    archive = [_record("same", "0"), _record("same", "1"), _record("same", "1"), _record("old", "1"), _record("changed", "1", "new"),
               _record("mixed", "2", "old"), _record("mixed", "1", "new"), _record("empty", ""), _record(None, "1"), _record("", "1")]
    frame = lambda rows: spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    found = {r.dataset_id: (r.status, r.differing_columns) for r in archive_check(frame(archive), frame(delivered)).collect()}
    assert found == {"late": ("not_loaded", None), "old": ("no_file", None), "changed": ("different", ["seeing"]), "mixed": ("different", [])}
    assert archive_check(frame([]), frame([])).count() == 0


def test_listed_files_are_loaded(spark, workdir):
    # Made-up files; names with signs that URIs escape, an unlisted file and one without lines.
    for name, text in {"a b+c%.csv": "x,1\ny,2\n", "b.csv": "z\n\n", "unlisted.csv": "no\n", "empty.csv": ""}.items():
        with open(f"{workdir}/{name}", "w") as file:
            file.write(text)
    listed = [("one", "store://1", f"{workdir}/a b+c%.csv"), ("two", "store://2", f"file://{workdir}/b.csv"),
              ("again", "store://2", f"file://{workdir}/b.csv"), ("none", "store://3", f"{workdir}/empty.csv")]
    manifest = spark.createDataFrame(listed, "file_name string, source_uri string, copy string")
    for _ in range(2):
        table = load_listed_files(spark, manifest, f"{workdir}/table", {}, "copy")
    rows = sorted((r.object, r.right_ascension, r.file_name, r.source_uri) for r in table.collect())
    assert rows == [("x", "1", "one", "store://1"), ("y", "2", "one", "store://1"), ("z", None, "again", "store://2"), ("z", None, "two", "store://2")]
    assert load_listed_files(spark, manifest.limit(0), f"{workdir}/nothing", {}).count() == 0
    remote = manifest.withColumn("copy", F.lit("s3a://bucket/x.csv"))
    with pytest.raises(MissingCredentials):
        load_listed_files(spark, remote, f"{workdir}/table", {"AWS_ACCESS_KEY_ID": "made-up"}, "copy")
    assert spark.read.parquet(f"{workdir}/table").count() == 4
