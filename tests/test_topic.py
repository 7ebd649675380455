import json
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from sensorflow.operators import decode_envelopes
from sensorflow.plans import topic
from sensorflow.sources.synthetic import synthetic_readings, synthetic_stream, synthetic_table
from sensorflow.sources.topic import offset_predicate, records_from_offsets, starting_offsets_json, topic_reader_options
from sensorflow.sources.topic_folder import publish_to_folder, read_folder_topic


def test_kafka_reader_options():
    opts = topic_reader_options("broker:29092", "urban_sensors", {1: 40, 0: 7}, partitions=2, stream=False)
    assert opts["kafka.bootstrap.servers"] == "broker:29092"
    assert opts["subscribe"] == "urban_sensors"
    assert json.loads(opts["startingOffsets"]) == {"urban_sensors": {"0": 7, "1": 40}}
    assert opts["endingOffsets"] == "latest"
    assert topic_reader_options(stream=True)["startingOffsets"] == "earliest"
    assert "endingOffsets" not in topic_reader_options(stream=True)
    assert starting_offsets_json("t", None) == "earliest"
    assert json.loads(starting_offsets_json("t", {0: 7}, partitions=3)) == {"t": {"0": 7, "1": -2, "2": -2}}
    for known in (0, 1):
        with pytest.raises(ValueError, match="number of partitions"):
            topic_reader_options(starting_offsets={1: 7}, partitions=known)
    capped = topic_reader_options(stream=True, min_partitions=64, max_offsets_per_trigger=1000)
    assert capped["minPartitions"] == "64" and capped["maxOffsetsPerTrigger"] == "1000"
    assert "maxOffsetsPerTrigger" not in topic_reader_options(stream=False, max_offsets_per_trigger=1000)


def test_read_from_offsets(spark, odd):
    table = pq.read_table(f"{odd}/sensor_envelopes.parquet").to_pylist()
    parts = sorted({r["partition"] for r in table})
    start = {parts[0]: sorted(r["offset"] for r in table if r["partition"] == parts[0])[10]}
    want = Counter((r["partition"], r["offset"]) for r in table
                   if r["partition"] not in start or r["offset"] >= start[r["partition"]])
    got = topic.topic_read_from_offsets(spark, odd, start)
    assert Counter((r.partition, r.offset) for r in got.collect()) == want
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    assert topic.topic_read_from_offsets(spark, odd).count() == len(table)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "offset" in plan


def test_offsets_of_other_topic_are_kept_apart(spark):
    df = spark.createDataFrame([("a", 0, 5), ("b", 0, 1)], "topic string, partition int, offset long")
    assert df.where(offset_predicate({0: 3})).count() == 1
    env = spark.createDataFrame([(None, None, "a", 0, 5, None, 0)],
                                "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp, timestampType int")
    assert records_from_offsets(env, {0: 3}, topic="b").count() == 0


def test_topic_write_keeps_records_and_colocates_keys(spark, odd):
    table = pq.read_table(f"{odd}/sensor_envelopes.parquet", columns=["key", "value"]).to_pylist()
    got = topic.topic_write_envelopes(spark, odd).collect()
    assert Counter((r.key, r.value) for r in got) == Counter((r["key"], r["value"]) for r in table)
    seen = {}
    for r in got:
        if r.key is not None:
            assert seen.setdefault(r.key, r.partition) == r.partition
        assert 0 <= r.partition < 3


def test_publish_readings_one_record_per_reading(spark, odd):
    stored = {r["reading_id"]: r for r in pq.read_table(f"{odd}/device_readings.parquet").to_pylist()}
    got = topic.publish_readings(spark, odd).collect()
    assert sorted(r.reading_id for r in got) == sorted(stored)
    for r in got:
        s = stored[r.reading_id]
        assert r.key == (None if s["sensor_id"] is None else s["sensor_id"].encode("utf-8"))
        doc = json.loads(r.value.decode("utf-8"))
        assert doc.get("sensor_id") == s["sensor_id"]


def test_publishing_to_a_broker(spark, odd, monkeypatch):
    """No broker is reached: what would be sent is caught at the writer."""
    sent = []
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: sent.append((options, self._df.columns, self._df.count())) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: None)
    got = topic.publish_readings(spark, odd, servers="kafka:29092", topic="readings")
    options = {"kafka.bootstrap.servers": "kafka:29092", "topic": "readings", "kafka.acks": "all"}
    assert sent == [(options, ["key", "value"], pq.read_metadata(f"{odd}/device_readings.parquet").num_rows)]
    assert got.columns == ["reading_id", "key", "value"]
    back = spark.createDataFrame([(b"k", b"v", 2, 5)], "key binary, value binary, partition int, offset long")
    monkeypatch.setattr(topic, "read_topic", lambda spark, servers, name, stream: back if (servers, name, stream) == ("kafka:29092", "copy", False) else None)
    assert topic.topic_write_envelopes(spark, odd, servers="kafka:29092", topic="copy").collect() == [(b"k", b"v", 2)]
    assert sent[1][0]["topic"] == "copy"


def test_folder_topic_round_trip_decodes(spark):
    path = tempfile.mkdtemp(dir="/tmp") + "/topic"
    readings = synthetic_table(spark, 200, seed=7, sensors=4)
    from sensorflow.operators import encode_envelopes

    publish_to_folder(encode_envelopes(readings), path, 3, keep=("reading_id",))
    back = read_folder_topic(spark, path).withColumnRenamed("reading_id", "offset")
    from pyspark.sql import functions as F

    back = back.withColumn("topic", F.lit("t"))
    decoded = decode_envelopes(back, keep=("offset",)).collect()
    src = {r.reading_id: r for r in readings.collect()}
    assert len(decoded) == 200
    for r in decoded:
        s = src[r.offset]
        assert (r.sensor_id, r.temperature, r.humidity, r.air_quality_index) == (
            s.sensor_id, s.temperature, s.humidity, s.air_quality_index)


def test_synthetic_ranges_and_layout_independence(spark):
    a = synthetic_readings(spark.range(0, 3000, 1, 1), seed=3, sensors=5)
    b = synthetic_readings(spark.range(0, 3000, 1, 7), seed=3, sensors=5)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert {r.sensor_id for r in rows} == {f"sensor_zona_{i}" for i in range(1, 6)}
    assert all(15.0 <= r.temperature <= 38.0 and 30.0 <= r.humidity <= 90.0 and 20 <= r.air_quality_index <= 150
               for r in rows)
    assert all(round(r.temperature, 2) == r.temperature for r in rows)
    other = synthetic_readings(spark.range(0, 3000, 1, 1), seed=4, sensors=5).collect()
    assert sorted(other) != sorted(rows)


def test_synthetic_stream_is_deterministic_per_batch(spark):
    root = tempfile.mkdtemp(dir="/tmp")
    for _ in range(2):
        q = (synthetic_stream(spark, 50, seed=1, sensors=3).writeStream.format("parquet")
             .option("path", f"{root}/out").option("checkpointLocation", f"{root}/ck")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    rows = spark.read.parquet(f"{root}/out").collect()
    assert len(rows) == 100 and len({r.reading_id for r in rows}) == 100
    fields = ("reading_id", "sensor_id", "temperature", "humidity", "air_quality_index")
    again = synthetic_readings(spark.range(100), seed=1, sensors=3).collect()
    assert sorted(tuple(r[f] for f in fields) for r in again) == sorted(tuple(r[f] for f in fields) for r in rows)


def test_synthetic_load_stream_publishes_keyed_records(spark, small):
    got = topic.synthetic_load_stream(spark, small).collect()
    n = pq.read_metadata(f"{small}/device_readings.parquet").num_rows
    assert len(got) == n
    seen = {}
    for r in got:
        assert seen.setdefault(r.key, r.partition) == r.partition
        doc = json.loads(r.value)
        assert doc["sensor_id"].encode() == r.key
