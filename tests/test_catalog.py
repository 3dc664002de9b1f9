"""The typed catalogue of observations."""

import datetime as dt

import pytest

from nightjar.functions import archive_text as text
from nightjar.plans import lines_jobs

# Texts made up for the test, some deliberately impossible.
CASES = [
    (text.iso_timestamp, [
        (" 2023-06-23T01:26:23.010\t", dt.datetime(2023, 6, 23, 1, 26, 23, 10_000)), ("2023-06-23T01:26:23", dt.datetime(2023, 6, 23, 1, 26, 23)),
        ("2023-06-23T01:26:23.1234569", dt.datetime(2023, 6, 23, 1, 26, 23, 123_456)), ("2023-13-23T01:26:23", None),
        ("2023-06-23T01:60:00", None), ("2023-06-23", None), ("2023-06-23T01:26:23.", None), ("2023-06-23T01:26:234", None), ("", None), (None, None)]),
    (text.iso_date, [("2024-02-29 ", dt.date(2024, 2, 29)), ("2023-02-29", None), ("2024-2-9", None), ("2024", None), (None, None)]),
    (text.right_ascension_degrees, [
        ("12:30:00", 187.5), ("00:00:36.0", 0.15), (" 359.5 ", 359.5), ("24:00:00", None), ("360", None), ("-1", None), ("12:60:00", None), ("x", None), (None, None)]),
    (text.declination_degrees, [
        ("-00:30:00", -0.5), ("+20:15:00", 20.25), ("-90", -90.0), ("90:00:00.1", None), ("1e1", None), ("NaN", None), (None, None)]),
]


@pytest.mark.parametrize("function, cases", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_values(spark, function, cases):
    rows = spark.createDataFrame([(n, c) for n, (c, _) in enumerate(cases)], "n int, c string")
    got = [r[1] for r in rows.select("n", function("c")).orderBy("n").collect()]
    assert got == [pytest.approx(w) if isinstance(w, float) else w for _, w in cases]


def test_catalogue_has_every_dataset(spark, sf001, workdir):
    found = lines_jobs.observation_catalog(spark, sf001, f"{workdir}/catalogue", f"{workdir}/aside")
    current = lines_jobs.observation_dataset_upsert(spark, sf001)
    assert found.columns == current.columns[:32]
    assert sorted(r[0] for r in found.select("dataset_id").collect()) == sorted(r[0] for r in current.select("dataset_id").collect())
    assert found.where("obs_timestamp is not null and right_ascension is not null").count() > 0.5 * found.count()
    assert spark.read.parquet(f"{workdir}/aside").where("reason is null").count() == 0
