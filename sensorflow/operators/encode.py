"""Turn stored readings into the wire format and keyed envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions import format_wire_time, round_half_even
from sensorflow.schema import DEFAULT_TOPIC_PARTITIONS, SOURCE_ZONE


def round_measures(df: DataFrame, decimals: int = 2, columns=("temperature", "humidity")) -> DataFrame:
    """Round the measures to `decimals` by their exact binary value, ties to even."""
    return df.withColumns({c: round_half_even(F.col(c), decimals) for c in columns})


def wire_time(instant: Column, zone: str = SOURCE_ZONE) -> Column:
    """The instant as the producers' day-first wall-clock text in `zone`."""
    return format_wire_time(instant, zone)


def payload_json(df: DataFrame, time_col: str = "measured_at", zone: str = SOURCE_ZONE) -> Column:
    """JSON text of one reading: sensor id, rounded measures, index, wire time.

    Null fields are left out of the object. Non-finite measures are written
    as bare NaN, Infinity or -Infinity, as Python's json module writes them,
    rather than the quoted strings of Spark's JSON writer; the permissive
    decoder reads both back as doubles.
    """
    text = F.to_json(
        F.struct(
            F.col("sensor_id"),
            round_half_even(F.col("temperature"), 2).alias("temperature"),
            round_half_even(F.col("humidity"), 2).alias("humidity"),
            F.col("air_quality_index"),
            wire_time(F.col(time_col), zone).alias("timestamp"),
        )
    )
    return F.regexp_replace(text, '"(temperature|humidity)":"(NaN|Infinity|-Infinity)"', '"$1":$2')


def sensor_key(sensor_id: Column) -> Column:
    """Message key: the sensor id as UTF-8 bytes, null when null."""
    return F.encode(sensor_id, "UTF-8")


def key_partition(key: Column, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> Column:
    """Partition in [0, partitions) from a hash of the key bytes; equal keys
    share it. Null keys get null."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int"))


def key_by_sensor(
    readings: DataFrame,
    partitions: int = DEFAULT_TOPIC_PARTITIONS,
    time_col: str = "measured_at",
    keep=("reading_id",),
) -> DataFrame:
    """Key each reading by its sensor and order each key partition by time.

    The output partition of a reading is the `partition_id` column; all
    readings of one key share it, and keyless readings spread over the
    partitions by a hash of the `keep` columns. Rows are range-partitioned and
    sorted on (partition_id, time), so each output partition's rows come in
    time order while a hot sensor is still split over several tasks instead
    of one.
    """
    key = sensor_key(F.col("sensor_id"))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in keep]), F.lit(partitions)).cast("int")
    return (
        readings.select(*keep, key.alias("key"), F.col(time_col))
        .withColumn("partition_id", F.coalesce(key_partition(F.col("key"), partitions), spread))
        .orderBy(F.col("partition_id"), F.col(time_col).asc_nulls_last())
        .select(*keep, "key", "partition_id")
    )


def encode_envelopes(
    readings: DataFrame,
    time_col: str = "measured_at",
    zone: str = SOURCE_ZONE,
    keep=("reading_id",),
) -> DataFrame:
    """Readings to keyed binary envelopes: key = sensor id bytes, value = the
    UTF-8 JSON payload, rounded and stamped with local wall-clock time."""
    return readings.select(
        *keep,
        sensor_key(F.col("sensor_id")).alias("key"),
        payload_json(readings, time_col, zone).cast("binary").alias("value"),
    )
