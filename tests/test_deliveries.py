"""The delivery watch while readings and confirmations arrive; all rows are made up for the test."""

import datetime as dt
from pathlib import Path

import pytest

from sensorflow.operators.delivery import first_confirmations
from sensorflow.plans.streams import watch_deliveries
from sensorflow.sources.tables import stream_table
from sensorflow.streaming.queries import join_state_settings, prefer_rocksdb_state, query_settings

READINGS = "reading_id long, sensor_id string, measured_at timestamp"
ATTEMPTS = "attempt_id long, reading_id long, handed_at timestamp, acked_at timestamp"


def at(minutes):
    return dt.datetime(2026, 8, 17) + dt.timedelta(minutes=minutes)


def test_each_reading_is_reported_once_when_its_answer_is_final(spark, tmp_path):
    runs = [
        # Confirmed twice, five minutes early at most, within the hour; not at all; an attempt that names no reading.
        ([(1, "a", at(0)), (2, "a", at(0)), (3, None, at(10)), (4, "b", None)], [(1, 1, at(0), at(60)), (2, 3, at(0), at(5)), (3, None, at(0), at(1)), (4, 3, at(0), None)]),
        # An earlier confirmation comes later; one over an hour late; one for a reading that is still to come.
        ([], [(5, 1, at(0), at(2)), (6, 2, at(0), at(61)), (7, 5, at(0), at(100))]),
        ([(5, "b", at(105))], []),
        # Both streams move on by a day, so the answers are final, and what now comes for the first reading changes nothing.
        ([(6, "c", at(2_000))], [(8, 6, at(0), at(2_001))]),
        ([(7, "c", at(2_001))], [(9, 1, at(0), at(1))]),
    ]
    final = {(1, "a", at(0), at(2)), (2, "a", at(0), None), (3, None, at(10), at(5)), (5, "b", at(105), at(100))}
    for n, (some_readings, some_attempts) in enumerate(runs):
        spark.createDataFrame(some_readings, READINGS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/reads.parquet")
        spark.createDataFrame(some_attempts, ATTEMPTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/acks.parquet")
        streams = [stream_table(spark, str(tmp_path), name, spark.createDataFrame([], schema).schema) for name, schema in (("reads", READINGS), ("acks", ATTEMPTS))]
        got = watch_deliveries(spark, *streams, f"{tmp_path}/watch", lateness="5 hours").collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == (final if n >= 3 else set())


@pytest.mark.parametrize("begun_with_four", [False, True])
def test_join_keeps_one_store_a_partition_and_goes_on_from_four(spark, tmp_path, begun_with_four):
    """Null and repeated ids give the same in both layouts."""
    runs = [
        ([(1, "a", at(0)), (1, "a", at(0)), (1, "b", at(9)), (None, "a", at(0)), (2, None, at(0))], [(1, 1, at(0), at(7)), (1, 1, at(0), at(7)), (2, None, at(0), at(1))]),
        ([(3, "c", at(2_000))], [(3, 1, at(0), at(3)), (4, 3, at(0), at(2_001))]),
    ]
    for n, (some_readings, some_attempts) in enumerate(runs):
        spark.createDataFrame(some_readings, READINGS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/reads.parquet")
        spark.createDataFrame(some_attempts, ATTEMPTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/acks.parquet")
        streams = [stream_table(spark, str(tmp_path), name, spark.createDataFrame([], schema).schema) for name, schema in (("reads", READINGS), ("acks", ATTEMPTS))]
        if begun_with_four and n == 0:
            prefer_rocksdb_state(spark)
            writer = first_confirmations(*streams, lateness="5 hours").writeStream.format("parquet").trigger(availableNow=True)
            writer.option("checkpointLocation", f"{tmp_path}/watch/checkpoint").start(f"{tmp_path}/watch/reports").awaitTermination()
        else:
            got = watch_deliveries(spark, *streams, f"{tmp_path}/watch", lateness="5 hours").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "a", at(0), at(3)), (1, "b", at(9), at(7)), (None, "a", at(0), None), (2, None, at(0), None)], key=str)
    assert any(Path(f"{tmp_path}/watch/checkpoint/state").glob("*/0/left-*")) == begun_with_four


def test_join_state_counts_no_rows_unless_the_session_asks_for_it(spark):
    prefer_rocksdb_state(spark)
    count = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    assert join_state_settings(spark)[count] == "false"
    with query_settings(spark, {count: "true"}):
        assert join_state_settings(spark)[count] == "true"
    assert spark.conf.get(count, None) is None
