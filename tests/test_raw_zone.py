"""Archive jobs against plain Python, on a table that holds repeated records."""

import pyarrow.parquet as pq
import pytest

from sensorflow.plans import raw_zone
from tests import brute


@pytest.fixture(scope="module")
def landed(odd):
    """The archive's records by identity, and how many rows hold them."""
    rows = pq.read_table(f"{odd}/landed_envelopes.parquet").to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}, len(rows)


def test_compaction_keeps_each_record_once(spark, odd, landed):
    records, n_rows = landed
    got = raw_zone.raw_zone_dedupe(spark, odd).collect()
    assert len(got) == len(records) < n_rows
    for r in got:
        want = records[(r.topic, r.partition, r.offset)]
        assert (r.key, r.value, r.ingest_date) == (want["key"], want["value"], want["ingest_date"])


def test_typed_archive_matches_brute_force(spark, odd, landed):
    records, _ = landed
    got = raw_zone.raw_zone_decode(spark, odd).collect()
    assert len(got) == len(records)
    for r in got:
        want = records[(r.topic, r.partition, r.offset)]
        (sensor, temperature, humidity, air, text), time = brute.decode(want["value"])
        assert (r.ingest_date, r.sensor_id, r.air_quality_index, r.timestamp) == (want["ingest_date"], sensor, air, text)
        assert brute.same(r.temperature, temperature) and brute.same(r.humidity, humidity)
        assert (r.event_time, r.event_date) == (time, time and time.date())
