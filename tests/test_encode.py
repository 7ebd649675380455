import datetime as dt
import json
import math
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sensorflow.operators import decode_envelopes, encode_envelopes
from sensorflow.plans import encoding
from tests import brute

ZONE = ZoneInfo("America/Montevideo")


def _device(base):
    return {r["reading_id"]: r for r in pq.read_table(f"{base}/device_readings.parquet").to_pylist()}


def _wire(t):
    return None if t is None else t.astimezone(ZONE).strftime("%d-%m-%Y %H:%M:%S")


def _r2(x):
    return None if x is None else (x if math.isnan(x) else round(x, 2))


def test_round_measures_matches_python(spark, odd):
    src = _device(odd)
    rows = encoding.round_measures(spark, odd).collect()
    assert len(rows) == len(src)
    for r in rows:
        s = src[r.reading_id]
        assert brute.same(r.temperature, _r2(s["temperature"]), 0.0)
        assert brute.same(r.humidity, _r2(s["humidity"]), 0.0)
        assert r.air_quality_index == s["air_quality_index"]


def test_format_wire_time_matches_python(spark, odd):
    src = _device(odd)
    for r in encoding.format_wire_time(spark, odd).collect():
        assert r.timestamp == _wire(src[r.reading_id]["measured_at"])


def test_encode_payload_parses_back(spark, odd):
    src = _device(odd)
    rows = encoding.encode_payload(spark, odd).collect()
    assert len(rows) == len(src)
    for r in rows:
        s = src[r.reading_id]
        doc = json.loads(r.json_str)
        assert doc.get("sensor_id") == s["sensor_id"]
        assert brute.same(doc.get("temperature"), _r2(s["temperature"]), 0.0)
        assert brute.same(doc.get("humidity"), _r2(s["humidity"]), 0.0)
        assert doc.get("air_quality_index") == s["air_quality_index"]
        assert doc.get("timestamp") == _wire(s["measured_at"])


def test_encode_then_decode_round_trip(spark, odd):
    src = _device(odd)
    readings = spark.read.parquet(f"{odd}/device_readings.parquet")
    env = encode_envelopes(readings).withColumnRenamed("reading_id", "offset")
    env = env.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    back = decode_envelopes(env, keep=("topic", "partition", "offset", "key")).collect()
    for r in back:
        s = src[r.offset]
        assert r.key == (None if s["sensor_id"] is None else s["sensor_id"].encode("utf-8"))
        assert r.sensor_id == s["sensor_id"]
        assert brute.same(r.temperature, _r2(s["temperature"]), 0.0)
        assert brute.same(r.humidity, _r2(s["humidity"]), 0.0)
        want = None if s["measured_at"] is None else s["measured_at"].astimezone(ZONE).replace(tzinfo=None, microsecond=0)
        assert r.event_time == want


def test_key_by_sensor_colocates_and_orders(spark, odd):
    src = _device(odd)
    rows = encoding.key_by_sensor(spark, odd, partitions=3).collect()
    assert len(rows) == len(src)
    seen = {}
    for r in rows:
        assert 0 <= r.partition_id < 3
        if r.key is None:
            continue
        assert seen.setdefault(r.key, r.partition_id) == r.partition_id
        assert r.key == src[r.reading_id]["sensor_id"].encode("utf-8")
    # rows arrive ordered by (partition, time)
    last = {}
    for r in rows:
        t = src[r.reading_id]["measured_at"]
        if r.partition_id is None or t is None:
            continue
        assert last.get(r.partition_id, t) <= t
        last[r.partition_id] = t


def test_published_minute_means_match_brute_force(spark, odd):
    rows = []
    for s in _device(odd).values():
        if s["measured_at"] is None:
            continue
        t = s["measured_at"].astimezone(ZONE).replace(tzinfo=None, microsecond=0)
        rows.append((t, s["sensor_id"], _r2(s["temperature"]), s["air_quality_index"]))
    want = brute.windowed_means(rows, 60)
    got = encoding.published_minute_means(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        wt, wa = want[(r.window_start, r.sensor_id)]
        assert brute.same(r.avg_temperature, wt) and brute.same(r.avg_air_quality, wa)
    assert isinstance(got[0].window_start, dt.datetime)


def test_non_finite_measures_are_bare_json_numbers(spark):
    import datetime as dt

    from sensorflow.operators import payload_json

    # Readings made up for the test, one with a sensor id that mimics JSON.
    rows = [(1, "a", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), float("nan"), float("inf"), 20),
            (2, 'q"temperature":"NaN"', None, -float("inf"), None, None)]
    df = spark.createDataFrame(rows, "reading_id long, sensor_id string, measured_at timestamp, temperature double, "
                                     "humidity double, air_quality_index int")
    out = {r.reading_id: r.j for r in df.select("reading_id", payload_json(df).alias("j")).collect()}
    assert '"temperature":NaN' in out[1] and '"humidity":Infinity' in out[1]
    assert '"temperature":-Infinity' in out[2]
    doc = json.loads(out[2])
    assert doc["sensor_id"] == 'q"temperature":"NaN"'
    assert math.isinf(json.loads(out[1])["humidity"])
