"""Column expressions on small rows built here, including edge cases."""

import math

import pytest

from nightjar.functions import (
    band, cpu_percent, epoch_micros, exact_square, floor_div, format_status_line,
    lenient_number, mem_percent, parse_cpu, parse_mem, tick_of, tick_start,
)
from nightjar.functions.usage import CPU_THRESHOLDS, MEM_THRESHOLDS
from nightjar.operators.aggregates import exact_sum, range_source, sum_of_squares


FLOAT_CASES = [
    ("1.25", 1.25), (" 1.25 ", 1.25), ("1e3", 1000.0), ("+.5", 0.5), ("-0.0", -0.0),
    ("", None), (" ", None), ("abc", None), ("1,5", None), ("12,5", None), ("n/a", None),
    ("NaN", "nan"), ("nan", "nan"), ("inf", math.inf), ("1e40", math.inf),
    ("-Infinity", -math.inf), ("1e-50", 0.0), ("60000.123456", 60000.125), (None, None),
    ("-1", -1.0), ("bad", None),
]


def test_lenient_float_parse(spark):
    df = spark.createDataFrame([(s,) for s, _ in FLOAT_CASES], "s string")
    got = [r[0] for r in df.select(lenient_number("s", "float")).collect()]
    for (text, want), value in zip(FLOAT_CASES, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, (text, value)


def test_lenient_parse_does_not_depend_on_ansi(spark):
    df = spark.createDataFrame([("abc",), ("2.5",)], "s string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r[0] for r in df.select(lenient_number("s")).collect()] == [None, 2.5]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_double_keeps_precision(spark):
    df = spark.createDataFrame([("60000.123456",)], "s string")
    assert df.select(lenient_number("s", "double")).first()[0] == 60000.123456


def test_exact_square_and_sums(spark):
    big = 9223372036854775807
    df = spark.createDataFrame([(big,), (-big - 1,), (None,), (3,)], "x bigint")
    squares = [r[0] for r in df.select(exact_square("x")).collect()]
    assert squares == [big * big, (big + 1) ** 2, None, 9]
    assert exact_sum(df.where("x = 3 or x is null"), "x").first()[0] == 3


@pytest.mark.parametrize("n,want", [
    (0, None), (1_000_000, 333332833333500000),
    (3_024_617, 9223371388520336796), (3_024_618, 9223380536828333485),
])
def test_sum_of_squares_over_ranges(spark, n, want):
    got = sum_of_squares(range_source(spark, 0, n, 4), "id").first()[0]
    assert (None if got is None else int(got)) == want


def test_floor_div_signs(spark):
    rows = [(7, 2), (-7, 2), (7, -2), (-7, -2), (6, 3), (5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = [r[0] for r in df.select(floor_div("a", "b")).collect()]
    assert got == [3, -4, -4, 3, 2, None, None]


def test_usage_percentages(spark):
    rows = [(89.5, 29, 100), (88.5, 0, 1), (10.5, 5, 0), (None, None, 100), (0.0, 100, 100)]
    df = spark.createDataFrame(rows, "idle double, used bigint, total bigint")
    got = df.select(cpu_percent("idle"), mem_percent("used", "total")).collect()
    assert [tuple(r) for r in got] == [(10, 29), (12, 0), (90, None), (None, None), (100, 100)]


def test_bands_thresholds_are_strict(spark):
    df = spark.createDataFrame([(v,) for v in (None, 0, 10, 11, 50, 51, 90, 91, 20, 21, 75, 76)], "p int")
    cpu = [r[0] for r in df.select(band("p", CPU_THRESHOLDS)).collect()]
    mem = [r[0] for r in df.select(band("p", MEM_THRESHOLDS)).collect()]
    assert cpu == [None, "idle", "idle", "low", "low", "medium", "medium", "high", "low", "low", "medium", "medium"]
    assert mem == [None, "idle", "idle", "idle", "low", "medium", "high", "high", "idle", "low", "medium", "high"]


def test_status_line_round_trip(spark):
    df = spark.createDataFrame([(5, 100), (37, 4), (1000, 5), (None, 3)], "c int, m int")
    lines = [r[0] for r in df.select(format_status_line("c", "m")).collect()]
    assert lines == ["CPU   5% MEM 100%", "CPU  37% MEM   4%", "CPU 1000% MEM   5%", None]
    back = df.select(format_status_line("c", "m").alias("l")).select(parse_cpu("l"), parse_mem("l")).collect()
    assert [tuple(r) for r in back] == [(5, 100), (37, 4), (1000, 5), (None, None)]


def test_status_line_parse_dirty(spark):
    # Made-up printed lines, including an ssh error and a truncated reply.
    lines = ["CPU  37% MEM", "CPU  -0% MEM  -0%", "junk", "", None, "cpu 5% mem 4%",
             "CPU   5% MEM  50%\n", "ssh: connect to host node-w01 port 22: Connection timed out"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in df.select(parse_cpu("line"), parse_mem("line")).collect()]
    assert got == [(37, None), (0, 0), (None, None), (None, None), (None, None), (None, None), (5, 50), (None, None)]


def test_ticks_ignore_session_time_zone(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2024-03-10 02:30:04.5' AS ts UNION ALL SELECT TIMESTAMP_NTZ'1969-12-31 23:59:59.5'"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in df.select(
                epoch_micros("ts"), tick_of("ts", 5), tick_start(tick_of("ts", 5), 5).cast("string")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    assert results[0][0] == (1710037804500000, 342007560, "2024-03-10 02:30:00")
    assert results[0][1] == (-500000, -1, "1969-12-31 23:59:55")
