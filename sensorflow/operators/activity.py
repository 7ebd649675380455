"""What a stream of readings tells about each sensor: its latest reading and
its bursts of activity. Both run unchanged on a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.schema import RECORD_ID

# Lets each task join the sessions of its own records before the shuffle, so that a busy sensor sends sessions, not readings.
JOIN_SESSIONS_FIRST = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the latest event_time; ties go to the latest
    broker_time, then to the greatest topic, partition and offset.

    The order is the same whenever a reading arrives, so a late one never
    replaces a newer one. All measures come from that one reading, nulls
    included. Readings without a sensor or a time are left out.
    """
    order = ("event_time", "broker_time", *RECORD_ID)
    shown = ("event_time", "temperature", "humidity", "air_quality_index", "broker_time")
    latest = F.max(F.struct(*order, "temperature", "humidity", "air_quality_index")).alias("latest")
    return readings.where("sensor_id is not null and event_time is not null").groupBy("sensor_id").agg(latest).select("sensor_id", *(f"latest.{c}" for c in shown))


def activity_sessions(readings: DataFrame, gap: str = "1 minute") -> DataFrame:
    """Each sensor's runs of readings that follow each other within `gap`:
    session_start and session_end (times of the first and last reading) and
    readings. Those without a sensor or a time are left out."""
    known = readings.where("sensor_id is not null and event_time is not null")
    sessions = known.groupBy("sensor_id", F.session_window("event_time", gap)).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("readings")
    )
    return sessions.drop("session_window")
