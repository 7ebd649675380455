"""Live status and sessions: the same for any split, order and restart."""

import random

import pyarrow.parquet as pq
import pytest

from sensorflow.plans import streams
from sensorflow.streaming import last_snapshots, start_result

JOBS = {
    "sensor_current_status": (streams.sensor_current_status, streams.SENSOR_CURRENT_STATUS_SQL),
    "sensor_activity_sessions": (streams.sensor_activity_sessions, streams.SENSOR_ACTIVITY_SESSIONS_SQL),
}


def test_settings_hold_for_the_query_alone(spark, small, tmp_path):
    name = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before, seen = spark.conf.get(name), []
    result = streams.activity_sessions(streams.readings_stream(streams.envelope_stream(spark, small)))
    sink = last_snapshots(f"{tmp_path}/out")
    start_result(result, f"{tmp_path}/checkpoint", lambda df, i: (seen.append(df.sparkSession.conf.get(name)), sink(df, i)), settings={name: "true"}).awaitTermination()
    assert spark.conf.get(name) == before and set(seen) == {"true"}
