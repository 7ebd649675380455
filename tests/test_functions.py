import datetime as dt
import math
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorflow.functions import format_wire_time, parse_wire_time, round_half_even
from sensorflow.functions.dates import utc_date


def _round_all(spark, values, decimals=2):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    rows = df.select("i", round_half_even(F.col("x"), decimals).alias("r")).orderBy("i").collect()
    return [r.r for r in rows]


def _check(values, got, decimals=2):
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        elif math.isnan(v):
            assert math.isnan(g)
        else:
            assert g == round(v, decimals), (v, g, round(v, decimals))


def test_round_ties_and_binary_values(spark):
    values = [21.125, 2.675, 0.125, -0.125, 0.375, 1.005, -2.675, 16.46, 15.0, 0.0, -0.0, 0.004, -0.004,
              0.005, 0.015, 1e-300, 123456.785, 2.0**45 + 0.125, 1e20, float("nan"), float("inf"), None]
    _check(values, _round_all(spark, values))
    assert _round_all(spark, [21.125])[0] == 21.12
    assert _round_all(spark, [2.675])[0] == 2.67


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e9, max_value=1e9), min_size=1, max_size=40))
def test_round_matches_python(spark, values):
    _check(values, _round_all(spark, values))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=1, max_size=40), st.sampled_from([0, 1, 2]))
def test_round_exact_halves(spark, ints, decimals):
    # k/8 values are exact in binary and hit ties at every scale
    values = [i / 8 for i in ints]
    _check(values, _round_all(spark, values, decimals), decimals)


# Time texts made up for the test, most of them malformed on purpose.
TIMES = [
    ("03-04-2026 10:00:00", dt.datetime(2026, 4, 3, 10, 0, 0)),
    ("2026-04-03 10:00:00", None),
    ("31-02-2026 10:00:00", None),
    ("3-4-2026 10:00:00", None),
    ("03-04-2026 10:00:00.5", None),
    ("03-04-2026 24:00:00", None),
    ("03-04-2026T10:00:00", None),
    ("03-04-2026 10:00:00Z", None),
    (" 03-04-2026 10:00:00", None),
    ("", None),
    (None, None),
]


def test_parse_wire_time_strict(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIMES)], "i int, t string")
    got = df.select("i", parse_wire_time(F.col("t")).alias("p")).orderBy("i").collect()
    for (text, want), row in zip(TIMES, got):
        assert row.p == want, text


def test_parse_wire_time_zoned(spark):
    df = spark.createDataFrame([("16-08-2026 23:16:00",)], "t string")
    row = df.select(F.unix_timestamp(parse_wire_time(F.col("t"), "America/Montevideo")).alias("s")).first()
    assert row.s == 1786932960


def test_parse_wire_time_fail(spark):
    import pytest

    df = spark.createDataFrame([("03-04-2026 10:00:00",), (None,)], "t string")
    assert df.select(parse_wire_time(F.col("t"), on_bad="fail").alias("p")).where("p is not null").count() == 1
    bad = spark.createDataFrame([("2026-04-03 10:00:00",)], "t string")
    with pytest.raises(Exception, match="CANNOT_PARSE_TIMESTAMP"):
        bad.select(parse_wire_time(F.col("t"), on_bad="fail")).collect()


def test_format_wire_time_truncates_and_round_trips(spark):
    zone = ZoneInfo("America/Montevideo")
    instants = [dt.datetime(2026, 8, 17, 2, 16, 0, 900000, tzinfo=dt.timezone.utc),
                dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc),
                dt.datetime(2014, 3, 9, 1, 30, 0, tzinfo=dt.timezone.utc), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, t timestamp")
    rows = df.select("i", format_wire_time(F.col("t")).alias("w")).orderBy("i").collect()
    assert rows[0].w == "16-08-2026 23:16:00"
    for t, r in zip(instants, rows):
        if t is None:
            assert r.w is None
        else:
            assert r.w == t.astimezone(zone).strftime("%d-%m-%Y %H:%M:%S")
    back = df.select("i", F.col("t"), parse_wire_time(format_wire_time(F.col("t")), "America/Montevideo").alias("b"))
    for r in back.where("t is not null").collect():
        assert r.b == r.t.replace(microsecond=0)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 8, 17, 1, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Montevideo")
    try:
        assert df.select(utc_date(F.col("t")).alias("d")).first().d == dt.date(2026, 8, 17)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
