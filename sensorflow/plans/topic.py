"""Jobs that read from or publish to the topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import encode_envelopes
from sensorflow.schema import DEFAULT_TOPIC, DEFAULT_TOPIC_PARTITIONS
from sensorflow.sources.synthetic import synthetic_stream, synthetic_table
from sensorflow.sources.tables import read_table
from sensorflow.sources.topic import read_topic, records_from_offsets, write_topic
from sensorflow.sources.topic_folder import publish_to_folder, read_folder_topic, start_publish_to_folder
from sensorflow.workspace import pin_utc, run_dir

ENVELOPES = "sensor_envelopes"


def topic_read_from_offsets(
    spark: SparkSession, base: str, offsets: Mapping[int, int] | None = None, topic: str | None = None
) -> DataFrame:
    """The topic's records from a starting offset per partition to the end,
    read from the table of broker records that stands for the topic."""
    pin_utc(spark)
    return records_from_offsets(read_table(spark, base, ENVELOPES), offsets, topic)


def publish_readings(
    spark: SparkSession,
    base: str,
    partitions: int = DEFAULT_TOPIC_PARTITIONS,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Encode stored device readings into keyed wire-format envelopes and
    publish them, one record per reading; returns what was published.

    The records go to `topic` on the broker at `servers`, or without one to a
    new folder topic of so many `partitions`.
    """
    pin_utc(spark)
    envelopes = encode_envelopes(read_table(spark, base, "device_readings", spread=True))
    if servers is not None:
        write_topic(envelopes, servers, topic)
        return envelopes.select("reading_id", "key", "value")
    path = f"{run_dir(spark, 'publish_readings')}/topic"
    publish_to_folder(envelopes, path, partitions, keep=("reading_id",))
    return read_folder_topic(spark, path).select("reading_id", "key", "value")


def topic_write_envelopes(
    spark: SparkSession,
    base: str,
    partitions: int = DEFAULT_TOPIC_PARTITIONS,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish the topic table's key and value columns to another topic and
    read back what that holds, with each record's partition.

    That is `topic` on the broker at `servers`, or without one a new folder
    topic of so many `partitions`.
    """
    pin_utc(spark)
    envelopes = read_table(spark, base, ENVELOPES)
    if servers is not None:
        write_topic(envelopes, servers, topic)
        return read_topic(spark, servers, topic, stream=False).select("key", "value", "partition")
    path = f"{run_dir(spark, 'topic_write_envelopes')}/topic"
    publish_to_folder(envelopes, path, partitions)
    return read_folder_topic(spark, path).select("key", "value", "partition")


def synthetic_load_stream(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """Publish a paced stream of synthetic readings as envelopes, sized from
    the stored readings: as many sensors as they name and one micro-batch of
    as many readings as they hold. Returns the published records."""
    pin_utc(spark)
    stored = read_table(spark, base, "device_readings")
    sizes = stored.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id").alias("sensors")).first()
    root = run_dir(spark, "synthetic_load_stream")
    readings = synthetic_stream(spark, max(int(sizes.n), 1), seed, max(int(sizes.sensors), 1))
    envelopes = encode_envelopes(readings, keep=())
    start_publish_to_folder(envelopes, f"{root}/topic", f"{root}/checkpoint").awaitTermination()
    return read_folder_topic(spark, f"{root}/topic").select("key", "value", "partition")


def synthetic_readings_table(spark: SparkSession, base: str, seed: int = 0) -> DataFrame:
    """A synthetic readings table as large as the stored readings and over as
    many sensors."""
    stored = read_table(spark, base, "device_readings")
    sizes = stored.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sensor_id").alias("sensors")).first()
    return synthetic_table(spark, int(sizes.n), seed, max(int(sizes.sensors), 1))

# DuckDB statement of the whole topic read from its earliest offsets; broker
# times as naive UTC.
TOPIC_READ_FROM_OFFSETS_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM sensor_envelopes
"""


def _field_hash_sql(field: str, seed: int = 0) -> str:
    return f"('0x' || substr(md5('{seed}:{field}:' || id), 1, 8))::BIGINT"


# DuckDB statement of the synthetic table: as many readings and sensors as
# the stored readings hold, ids from 0, 0.5 s apart from 2026-08-16 UTC.
SYNTHETIC_READINGS_SQL = f"""
WITH ids AS (SELECT row_number() OVER () - 1 AS id FROM device_readings),
     fleet AS (SELECT greatest(count(DISTINCT sensor_id), 1) AS n FROM device_readings)
SELECT id AS reading_id,
       'sensor_zona_' || CAST(1 + {_field_hash_sql("sensor_id")} % fleet.n AS VARCHAR) AS sensor_id,
       TIMESTAMP '2026-08-16 00:00:00' + to_milliseconds(id * 500) AS measured_at,
       (1500 + {_field_hash_sql("temperature")} % 2301) / 100.0 AS temperature,
       (3000 + {_field_hash_sql("humidity")} % 6001) / 100.0 AS humidity,
       CAST(20 + {_field_hash_sql("air_quality_index")} % 131 AS INTEGER) AS air_quality_index
FROM ids, fleet
"""
