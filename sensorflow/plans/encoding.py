"""Encoding jobs: stored device readings to the wire format and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import decode_envelopes, encode_envelopes, key_by_sensor as key_readings
from sensorflow.operators import round_measures as round_readings
from sensorflow.operators import windowed_means
from sensorflow.operators.encode import payload_json, wire_time
from sensorflow.schema import DEFAULT_TOPIC_PARTITIONS, SOURCE_ZONE
from sensorflow.sources.tables import read_table
from sensorflow.workspace import pin_utc

DEVICE_READINGS = "device_readings"


def device_readings(spark: SparkSession, base: str, spread: bool = False) -> DataFrame:
    """The stored readings; spread=True before JSON encoding, the costly part."""
    pin_utc(spark)
    return read_table(spark, base, DEVICE_READINGS, spread=spread)


def round_measures(spark: SparkSession, base: str) -> DataFrame:
    """Temperature and humidity rounded to two decimals, ties to even on the
    exact binary value, as the producer rounds before publishing."""
    readings = device_readings(spark, base).select("reading_id", "temperature", "humidity", "air_quality_index")
    return round_readings(readings)


def format_wire_time(spark: SparkSession, base: str, zone: str = SOURCE_ZONE) -> DataFrame:
    """Each reading's instant as day-first wall-clock text in `zone`."""
    readings = device_readings(spark, base)
    return readings.select("reading_id", wire_time(F.col("measured_at"), zone).alias("timestamp"))


def encode_payload(spark: SparkSession, base: str) -> DataFrame:
    """Each reading serialized as the JSON payload text of the wire format."""
    readings = device_readings(spark, base, spread=True)
    return readings.select("reading_id", payload_json(readings).alias("json_str"))


def key_by_sensor(spark: SparkSession, base: str, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> DataFrame:
    """Each reading keyed by its sensor, with the partition its key maps to;
    rows come ordered by time within each partition."""
    return key_readings(device_readings(spark, base), partitions)


def encode_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings as keyed binary envelopes ready for the topic."""
    return encode_envelopes(device_readings(spark, base, spread=True))


def published_minute_means(spark: SparkSession, base: str) -> DataFrame:
    """End to end in batch: encode readings as the producer does, decode them
    as the consumer does, and compute per-sensor one-minute means."""
    envelopes = encode_envelopes(device_readings(spark, base, spread=True), keep=())
    decoded = decode_envelopes(envelopes, keep=(), fields=("sensor_id", "temperature", "air_quality_index", "timestamp"))
    return windowed_means(decoded, "1 minute")


# DuckDB statement of the wire time.
FORMAT_WIRE_TIME_SQL = """
SELECT reading_id, strftime(timezone('America/Montevideo', measured_at), '%d-%m-%Y %H:%M:%S') AS timestamp
FROM device_readings
"""

# DuckDB statement of the rounding: round_even scales by 100 in floating
# point, which agrees with rounding the exact binary value except for a
# product within one unit in the last place of a tie.
ROUND_MEASURES_SQL = """
SELECT reading_id, round_even(temperature, 2) AS temperature, round_even(humidity, 2) AS humidity, air_quality_index
FROM device_readings
"""
PUBLISHED_MINUTE_MEANS_SQL = """
SELECT date_trunc('minute', t) AS window_start, date_trunc('minute', t) + INTERVAL 1 MINUTE AS window_end, sensor_id,
       avg(round_even(temperature, 2)) AS avg_temperature, avg(air_quality_index) AS avg_air_quality
FROM (SELECT *, date_trunc('second', timezone('America/Montevideo', measured_at)) AS t FROM device_readings) r
WHERE measured_at IS NOT NULL
GROUP BY 1, 2, 3
"""
