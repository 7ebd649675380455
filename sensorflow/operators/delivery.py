"""Delivery audits of broker records: how late readings arrive and which
payloads the producer delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions import payload_text
from sensorflow.operators.decode import decode_envelopes
from sensorflow.schema import SOURCE_ZONE


def lateness_by_sensor_day(
    envelopes: DataFrame,
    threshold_seconds: float = 300.0,
    zone: str = SOURCE_ZONE,
    arrival_col: str = "timestamp",
) -> DataFrame:
    """Per sensor and local reading date: readings, readings that arrived more
    than `threshold_seconds` after they were taken, and the largest delay.

    The payload time is read as wall clock in `zone` to get the instant the
    reading was taken; the broker time is its arrival. Readings without a
    usable time are left out. Counts combine map-side before the shuffle.
    """
    arrivals = envelopes.select(F.col(arrival_col).alias("arrival"), "value")
    decoded = decode_envelopes(arrivals, keep=("arrival",), zone=zone, fields=("sensor_id", "timestamp"))
    delay = (F.unix_micros("arrival") - F.unix_micros("event_time")) / F.lit(1e6)
    local_date = F.to_date(F.convert_timezone(None, F.lit(zone), F.col("event_time").cast("timestamp_ntz")))
    return (
        decoded.where(F.col("event_time").isNotNull())
        .select("sensor_id", local_date.alias("event_date"), delay.alias("delay"))
        .groupBy("sensor_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("delay") > F.lit(threshold_seconds), 1)).alias("late_readings"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


# Offsets are below 10^19, so partition * 10^19 + offset orders records by
# (partition, offset) in one decimal, which hash aggregation can keep.
_OFFSET_SPAN = 10**19


def _position(partition: str = "partition", offset: str = "offset"):
    span = F.lit(str(_OFFSET_SPAN)).cast("decimal(38,0)")
    return F.col(partition).cast("decimal(38,0)") * span + F.col(offset).cast("decimal(38,0)")


def repeated_payloads(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, key, value) delivered at more than one offset:
    the producer sent the same record again.

    Columns: topic, key_text, sensor_id and timestamp from the payload,
    copies, and the first and last (partition, offset) holding it. Only
    non-empty payloads count. The grouping is a hash aggregate that combines
    copies map-side, so even a payload repeated a billion times costs one row
    per task before the shuffle; payloads are decoded only for the repeated
    groups.
    """
    span = F.lit(str(_OFFSET_SPAN)).cast("decimal(38,0)")
    groups = (
        envelopes.where(F.length("value") > 0)
        .groupBy("topic", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(_position()).alias("first"),
            F.max(_position()).alias("last"),
        )
        .where(F.col("copies") > 1)
    )
    decoded = decode_envelopes(
        groups, keep=("topic", "key", "copies", "first", "last"), fields=("sensor_id", "timestamp")
    )

    def part(c: str):
        return F.floor(F.col(c) / span).cast("int")

    def offset(c: str):
        return (F.col(c) % span).cast("long")

    return decoded.select(
        "topic",
        payload_text("key").alias("key_text"),
        "sensor_id",
        "timestamp",
        "copies",
        part("first").alias("first_partition"),
        offset("first").alias("first_offset"),
        part("last").alias("last_partition"),
        offset("last").alias("last_offset"),
    )


def deliveries(readings: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per stored reading: how often the producer handed it over, how
    often the broker confirmed it, and the time from the first hand-over to
    the first confirmation in microseconds (negative where clocks disagree).

    No deliveries means that the topic lacks the reading. Attempts that name no
    stored reading are left out. They combine map-side before the one join.
    """
    handed = attempts.where(F.col("reading_id").isNotNull()).groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count("acked_at").alias("deliveries"),
        F.min("handed_at").alias("first_handed_at"),
        F.min("acked_at").alias("delivered_at"),
    )
    return readings.select("reading_id", "sensor_id").join(handed, "reading_id", "left").select(
        "reading_id",
        "sensor_id",
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        F.coalesce("deliveries", F.lit(0).cast("long")).alias("deliveries"),
        "first_handed_at",
        "delivered_at",
        (F.unix_micros("delivered_at") - F.unix_micros("first_handed_at")).alias("latency_us"),
    )


# Clocks of devices and brokers disagree: a confirmation may seem to come this long before the reading.
CLOCK_GAP = "5 minutes"


def first_confirmations(readings: DataFrame, attempts: DataFrame, limit: str = "1 hour", lateness: str = "3 days") -> DataFrame:
    """Each reading of a stream with its first confirmation from a stream of
    hand-overs: reading_id, sensor_id, measured_at and confirmed_at, null if
    the broker confirmed none within `limit` after measured_at.

    A row may arrive up to `lateness` behind newer ones and still count. Once
    both streams are past that, a reading's answer is final: it comes out once
    and leaves the state, as do confirmations that no reading can match any more.
    Readings without measured_at are left out.
    """
    made = readings.where("measured_at is not null").select("reading_id", "sensor_id", "measured_at").withWatermark("measured_at", lateness)
    confirmed = attempts.where("acked_at is not null").select(F.col("reading_id").alias("confirmed_id"), F.col("acked_at").alias("confirmed_at")).withWatermark("confirmed_at", lateness)
    in_time = F.expr(f"confirmed_at between measured_at - interval {CLOCK_GAP} and measured_at + interval {limit}")
    pairs = made.join(confirmed, (F.col("reading_id") == F.col("confirmed_id")) & in_time, "left_outer")
    return pairs.groupBy("reading_id", "sensor_id", "measured_at").agg(F.min("confirmed_at").alias("confirmed_at"))


def silent_spans(readings: DataFrame, width_seconds: int = 60, key: str = "sensor_id", time_col: str = "event_time") -> DataFrame:
    """Per key, each run of consecutive epoch-aligned windows of
    `width_seconds` that hold no reading, between the key's first and last
    reading: silent_from (start of the first empty window), silent_until (end
    of the last one) and missing_windows.

    Readings first collapse to distinct (key, window) pairs, combined
    map-side, so the ordered scan per key is bounded by the key's time span
    divided by the width, not by its traffic. Readings without a time are
    left out; a null key is a key of its own.
    """
    w = F.lit(width_seconds)
    start = F.unix_seconds(F.col(time_col))
    slots = (
        readings.where(F.col(time_col).isNotNull())
        .select(F.col(key), (start - F.pmod(start, w)).alias("slot"))
        .distinct()
    )
    prev = F.lag("slot").over(Window.partitionBy(key).orderBy("slot"))
    gaps = slots.withColumn("prev", prev).where(F.col("slot") - F.col("prev") > w)
    return gaps.select(
        F.col(key),
        F.timestamp_seconds(F.col("prev") + w).alias("silent_from"),
        F.timestamp_seconds(F.col("slot")).alias("silent_until"),
        ((F.col("slot") - F.col("prev")) / w - 1).cast("long").alias("missing_windows"),
    )
