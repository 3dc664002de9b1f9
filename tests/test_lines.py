"""Raw CSV lines: validation, parsing and upsert against a plain-Python statement."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import reference_csv as R
from nightjar.plans import lines_jobs
from nightjar.schemas import OBSERVATION_COLUMNS, OBSERVATION_HEADER
from nightjar.sources.files import scan_csv


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _lines(d):
    return pq.read_table(os.path.join(d, "observation_lines.parquet")).to_pylist()


def test_quarantine_reasons(spark, tables):
    want = {(r["file_name"], r["line_no"]): R.reason(r["line"], OBSERVATION_HEADER) for r in _lines(tables)}
    want = {k: v for k, v in want.items() if v}
    got = {(r.file_name, r.line_no): r.reason
           for r in lines_jobs.observation_line_quarantine(spark, tables).collect()}
    assert got == want


def test_clean_lines_split_like_reference(spark, tables):
    clean = [r for r in _lines(tables) if not R.reason(r["line"], OBSERVATION_HEADER)]
    want = collections.Counter(tuple(R.split_clean(r["line"])) for r in clean)
    parsed = lines_jobs.clean_records(spark.read.parquet(os.path.join(tables, "observation_lines.parquet")))
    got = collections.Counter(tuple(r[c] for c in OBSERVATION_COLUMNS) for r in parsed.collect())
    assert got == want


def test_upsert_keeps_latest_landed_record(spark, tables):
    files = {r["file_name"]: r["landed_at"]
             for r in pq.read_table(os.path.join(tables, "observation_files.parquet")).to_pylist()}
    best = {}
    for r in _lines(tables):
        if R.reason(r["line"], OBSERVATION_HEADER) or r["file_name"] not in files:
            continue
        fields = R.split_clean(r["line"])
        key = fields[13]
        version = (files[r["file_name"]], r["file_name"], r["line_no"])
        if key is not None and (key not in best or version > best[key][0]):
            best[key] = (version, tuple(fields) + (r["file_name"], r["line_no"]))
    got = collections.Counter(tuple(r) for r in lines_jobs.observation_dataset_upsert(spark, tables).collect())
    assert got == collections.Counter(v[1] for v in best.values())


def test_upsert_file_by_file_equals_all_at_once(spark, sf01):
    lines = spark.read.parquet(os.path.join(sf01, "observation_lines.parquet"))
    files = spark.read.parquet(os.path.join(sf01, "observation_files.parquet"))
    records = lines_jobs.landed_records(lines, files)
    once = lines_jobs.merge_observations(None, records)
    table = None
    for row in files.orderBy("landed_at", "file_name").collect():
        table = lines_jobs.merge_observations(table, records.where(records.file_name == row.file_name))
    again = lines_jobs.merge_observations(table, records)
    assert once.exceptAll(table).count() == 0 and table.exceptAll(once).count() == 0
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


# Lines made up for the test; each exercises one CSV rule.
CSV_CASES = [
    ("1,2", ["1", "2", None]),
    ("1,2,3,4", ["1", "2", "3"]),
    ("1,,3", ["1", None, "3"]),
    ('1,"",3', ["1", None, "3"]),
    (" 1 , 2 ,3", [" 1 ", " 2 ", "3"]),
    ('"x,y",2,3', ["x,y", "2", "3"]),
    ('"x\\"y",2,3', ['x"y', "2", "3"]),
    ("#,comment,line", ["#", "comment", "line"]),
    ("a,b,c\r", ["a", "b", "c"]),
]


def test_csv_reader_rules(spark, workdir):
    path = os.path.join(workdir, "cases.csv")
    with open(path, "w", newline="") as f:
        f.write("\n".join(line for line, _ in CSV_CASES) + "\n   \n\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b", "c")])
    got = sorted((tuple(r) for r in scan_csv(spark, path, schema).collect()), key=str)
    assert got == sorted((tuple(w) for _, w in CSV_CASES), key=str)


def test_file_report_counts(spark, tables):
    want = collections.defaultdict(collections.Counter)
    for r in _lines(tables):
        want[r["file_name"]][R.reason(r["line"], OBSERVATION_HEADER) or "clean"] += 1
    got = lines_jobs.observation_file_report(spark, tables).collect()
    assert {r.file_name for r in got} == set(want)
    for r in got:
        counts = want[r.file_name]
        assert r.lines == sum(counts.values())
        for reason in ("blank", "header", "unclosed_quote", "doubled_quote", "field_count", "clean"):
            assert r[reason] == counts[reason], (r.file_name, reason)
        assert r.landed_at is not None


def test_versioned_upsert_in_landing_order(spark, sf01, workdir):
    from nightjar.plans.upsert import upsert_landed, versions

    lines = spark.read.parquet(os.path.join(sf01, "observation_lines.parquet"))
    files = spark.read.parquet(os.path.join(sf01, "observation_files.parquet"))
    once = lines_jobs.observation_dataset_upsert(spark, sf01, os.path.join(workdir, "once"))
    root = os.path.join(workdir, "stepwise")
    times = sorted(r.landed_at for r in files.select("landed_at").distinct().collect())
    for time in times:
        stepwise = upsert_landed(spark, lines, files.where(F.col("landed_at") <= F.lit(time)), root)
    assert versions(spark, root) == list(range(1, len(times) + 1))
    again = upsert_landed(spark, lines, files, root)
    assert versions(spark, root) == list(range(1, len(times) + 1))
    cols = once.columns
    for other in (stepwise.select(*cols), again.select(*cols)):
        assert once.exceptAll(other).count() == 0 and other.exceptAll(once).count() == 0


def _landed(spark, *records):
    """Made-up landed files: (file name, day landed, dataset id, seeing)."""
    line = lambda dataset, seeing: ",".join(["x"] * 13 + [dataset] + ["x"] * 15 + [seeing] + ["x"] * 2)
    lines = [(name, 1, line(dataset, seeing)) for name, _, dataset, seeing in records]
    files = [(name, dt.datetime(2025, 1, day)) for name, day, _, _ in records]
    return (spark.createDataFrame(lines, "file_name string, line_no long, line string"),
            spark.createDataFrame(files, "file_name string, landed_at timestamp_ntz"))


def test_upsert_rewrites_only_the_months_it_touches(spark, workdir):
    from nightjar.plans.upsert import current_table, superseded_folders, upsert_landed, versions

    records = [("a", 1, "CAM.2024-01-05T00:00:00", "1"), ("b", 2, "CAM.2024-02-05T00:00:00", "2"), ("c", 3, "odd id", "3")]
    lines, files = _landed(spark, *records)
    upsert_landed(spark, lines, files, workdir)
    before = {f for f in current_table(spark, workdir).inputFiles()}
    lines, files = _landed(spark, *records, ("d", 5, "CAM.2024-02-05T00:00:00", "4"), ("e", 1, "CAM.2024-02-05T00:00:00", "5"))
    table = upsert_landed(spark, lines, files, workdir)
    assert {r.dataset_id: r.seeing for r in table.collect()} == {
        "CAM.2024-01-05T00:00:00": "1", "CAM.2024-02-05T00:00:00": "4", "odd id": "3"}
    gone = before - set(table.inputFiles())
    assert len(gone) == 1 and "part=2024-02" in gone.pop() and len(before & set(table.inputFiles())) == 2
    assert [f.split("/")[-1] for f in superseded_folders(spark, workdir)] == ["part=2024-02"]
    os.makedirs(os.path.join(workdir, "v=3", "table"))  # a run that was stopped part way
    assert versions(spark, workdir) == [1, 2]
    lines, files = _landed(spark, ("f", 6, "CAM.2024-03-05T00:00:00", "6"))
    assert upsert_landed(spark, lines, files, workdir).count() == 4 and versions(spark, workdir) == [1, 2, 4]


def test_clean_lines_are_staged(spark, workdir):
    lines, _ = _landed(spark, ("a", 1, "id", "1"))
    broken = lines.withColumns({"line": F.lit("too,short"), "line_no": F.lit(2).cast("long")})
    lines_jobs.split_lines(lines.union(broken), f"{workdir}/aside", f"{workdir}/staged")
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{workdir}/aside").collect()] == [(2, "field_count")]
    staged = spark.read.parquet(f"{workdir}/staged").collect()
    assert [(r.dataset_id, r.line_no) for r in staged] == [("id", 1)] and staged[0].oid >= 0
