"""Synthetic readings for load tests, reproducible at any scale.

Each field is a pure function of (seed, field name, reading id): the first
eight hex digits of md5('<seed>:<field>:<id>') taken as an integer and
reduced into the producer's design range. Rows therefore do not depend on
partitioning, and the same id always gives the same reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def field_hash(seed: int, field: str, ident: Column) -> Column:
    """md5('<seed>:<field>:<id>'), first 8 hex digits, as a non-negative long."""
    text = F.concat(F.lit(f"{seed}:{field}:"), ident.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def synthetic_readings(
    ids: DataFrame,
    seed: int = 0,
    sensors: int = 5,
    id_col: str = "id",
    time_col: str | None = None,
    start: dt.datetime | None = None,
    step_ms: int = 500,
) -> DataFrame:
    """One reading per row of `ids`, in the shape of stored device readings.

    sensor_id is 'sensor_zona_' followed by 1 + h % sensors; temperature is
    (1500 + h % 2301) / 100; humidity (3000 + h % 6001) / 100;
    air_quality_index 20 + h % 131. measured_at is `time_col` when given, else
    `start` plus id times `step_ms`.
    """
    ident = F.col(id_col)

    def h(name: str) -> Column:
        return field_hash(seed, name, ident)

    if time_col is not None:
        measured = F.col(time_col)
    else:
        start = start or dt.datetime(2026, 8, 16, 0, 0, tzinfo=dt.timezone.utc)
        base = F.lit(int(start.timestamp() * 1000))
        measured = F.timestamp_millis(base + ident * F.lit(step_ms))
    return ids.select(
        ident.cast("long").alias("reading_id"),
        F.concat(F.lit("sensor_zona_"), (F.lit(1) + h("sensor_id") % sensors).cast("string")).alias("sensor_id"),
        measured.alias("measured_at"),
        ((F.lit(1500) + h("temperature") % 2301) / F.lit(100.0)).alias("temperature"),
        ((F.lit(3000) + h("humidity") % 6001) / F.lit(100.0)).alias("humidity"),
        (F.lit(20) + h("air_quality_index") % 131).cast("int").alias("air_quality_index"),
    )


def synthetic_table(spark: SparkSession, n: int, seed: int = 0, sensors: int = 5, start=None) -> DataFrame:
    """n synthetic readings, ids 0 to n-1, spaced 0.5 s apart from `start`."""
    return synthetic_readings(spark.range(n), seed, sensors, start=start)


def synthetic_stream(
    spark: SparkSession,
    rows_per_batch: int,
    seed: int = 0,
    sensors: int = 5,
    start: dt.datetime | None = None,
    advance_ms: int = 1000,
) -> DataFrame:
    """An endless stream of synthetic readings, `rows_per_batch` per
    micro-batch, stamped with the source's time that advances `advance_ms`
    per batch. Paced by the trigger interval of the query that consumes it;
    deterministic, so a restarted query regenerates the same readings."""
    reader = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .option("advanceMillisPerBatch", advance_ms)
    )
    if start is not None:
        reader = reader.option("startTimestamp", int(start.timestamp() * 1000))
    return synthetic_readings(reader.load(), seed, sensors, id_col="value", time_col="timestamp")
