"""Register, field profile and forecast against plain Python."""

import datetime as dt
import json
import math
import statistics
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sensorflow.operators.profile import field_types
from sensorflow.operators.registry import sensor_name
from sensorflow.operators.series import forecast_day
from sensorflow.plans import fleet
from tests import brute


def _rows(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _records(base):
    return {(r["topic"], r["partition"], r["offset"]): r for t in ("landed_envelopes", "sensor_envelopes") for r in _rows(base, t)}.values()


def test_names_of_sensors():
    assert sensor_name(" Sensor_Zona\xa00-0０1\t_x__") == "sensor_zona_0-001_x"
    assert sensor_name("ÄB​") == "Äb​" and sensor_name(" _ ") is None


def test_types_of_fields():
    assert field_types('{"a": 1, "a": "1", "b": {"c": [{"d": 1}], "é ": 1e3}, "n": NaN, "x": -0.0, "l": 99999999999999999999999999999999999999999, "t": true, "z": null}') == {
        (("a",), "integer"), (("a",), "string"), (("b",), "object"), (("b", "c"), "array"), (("b", "é "), "fraction"), (("n",), "fraction"),
        (("x",), "fraction"), (("l",), "integer"), (("t",), "boolean"), (("z",), "null"),
    }
    assert all(field_types(t) == set() for t in ("", "[]", "1", '{"a":1} x', '{"a":1', "null", "{}", '"a"', "[" * 99_999))


def _forecast(spark, hours):
    """Forecast for 2026-08-16 from {(sensor, hours before or after then): mean}."""
    start = dt.datetime(2026, 8, 16)
    rows = [(s, start + dt.timedelta(hours=h), v) for (s, h), v in hours.items()]
    return forecast_day(spark.createDataFrame(rows, "sensor_id string, window_start timestamp, avg_air_quality double"), str(start)).collect()


def test_forecast_follows_a_repeated_course_and_nothing_else(spark):
    course = [60 + 40 * math.sin(h / 24 * 2 * math.pi) for h in range(24)]
    hours = {("a", h): course[h % 24] for h in range(-168, 24)} | {("flat", h): 50.0 for h in range(-30, 0)} | {("new", h): 1.0 for h in range(-23, 24)} | {(None, h): 1.0 for h in range(-50, 0)}
    got = {(r.sensor_id, r.hour_start.hour): r for r in _forecast(spark, hours)}
    assert set(got) == {(s, h) for s in ("a", "flat") for h in range(24)}
    assert all(abs(got["a", h].predicted_air_quality - course[h]) < 1e-9 and got["a", h].actual_air_quality == course[h] for h in range(24))
    assert all((got["flat", h].predicted_air_quality, got["flat", h].actual_air_quality) == (50, None) for h in range(24))
    later = _forecast(spark, hours | {("a", h): 999.0 for h in range(0, 24)})
    assert {r.predicted_air_quality for r in later} == {r.predicted_air_quality for r in got.values()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_forecast_is_no_worse_than_the_mean(spark, request, folder):
    base, start = request.getfixturevalue(folder), dt.datetime(2026, 8, 16)
    hours = defaultdict(list)
    for r in _records(base):
        (sensor, _, _, air, _), time = brute.decode(r["value"])
        if time and sensor is not None and air is not None:
            hours[sensor, time.replace(minute=0, second=0)].append(air)
    past = defaultdict(list)
    for (sensor, hour), values in hours.items():
        if hour < start:
            past[sensor].append(statistics.mean(values))
    got = fleet.air_quality_forecast(spark, base).collect()
    assert {r.sensor_id for r in got} == {s for s, v in past.items() if len(v) >= 24} and len(got) == 24 * len({r.sensor_id for r in got})
    errors = []
    for r in got:
        actual = hours.get((r.sensor_id, r.hour_start))
        assert (r.actual_air_quality is None) == (actual is None) and math.isfinite(r.predicted_air_quality)
        if actual:
            assert abs(r.actual_air_quality - statistics.mean(actual)) < 1e-9
            errors.append((abs(r.predicted_air_quality - r.actual_air_quality), abs(statistics.mean(past[r.sensor_id]) - r.actual_air_quality)))
    assert sum(e for e, _ in errors) <= 1.05 * sum(e for _, e in errors)
