"""What hourly and minute results tell about sensors: extremes, quantiles,
episodes of bad air, and offsets from the rest of the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions import round_settled
from sensorflow.operators.medians import exact_medians

MEASURES = ("temperature", "humidity", "air_quality_index")
# Size of the quantile sketches; the error of a rank is about 2.3 / SKETCH_SIZE**0.9, so 0.15 %.
SKETCH_SIZE = 3_500


def _number(c: str) -> Column:
    """The value without NaN."""
    return F.when(~F.isnan(c), F.col(c))


def _hours(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregates per one-hour window and sensor, with the window's bounds first."""
    grouped = readings.groupBy(F.window("event_time", "1 hour").alias("window"), "sensor_id").agg(*aggregates)
    return grouped.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *grouped.columns[1:])


def hourly_extremes(readings: DataFrame) -> DataFrame:
    """Per hour and sensor, the lowest, highest and mean temperature and
    air-quality index. NaN makes the mean NaN but is no extreme; a null
    sensor id is one sensor."""
    return _hours(
        readings,
        F.min(_number("temperature")).alias("min_temperature"),
        F.max(_number("temperature")).alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("air_quality_index").alias("min_air_quality"),
        F.max("air_quality_index").alias("max_air_quality"),
        F.avg("air_quality_index").alias("avg_air_quality"),
    )


def bad_air_episodes(readings: DataFrame, limit: float = 100) -> DataFrame:
    """Per sensor, every unbroken run of hours whose mean air-quality index
    exceeds `limit`: its bounds and hours, the mean over its readings and the
    highest hourly mean.

    An hour at the limit, without readings or without an index ends a run. Only
    hourly results are put in order, so a busy sensor weighs no more than others.
    """
    index = F.col("air_quality_index")
    hours = _hours(readings, F.sum(index).alias("total"), F.count(index).alias("n"), F.avg(index).alias("mean")).where(F.col("mean") > limit)
    place = F.row_number().over(Window.partitionBy("sensor_id").orderBy("window_start"))
    run = F.unix_seconds("window_start") - place * 3600  # the same for hours that follow each other
    return (
        hours.withColumn("run", run)
        .groupBy("sensor_id", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count(F.lit(1)).alias("hours"),
            (F.sum("total") / F.sum("n")).alias("avg_air_quality"),
            F.max("mean").alias("peak_air_quality"),
        )
        .drop("run")
    )


def hourly_levels(readings: DataFrame) -> DataFrame:
    """Per hour and sensor, the mean of each measure's finite values. Readings
    without a sensor or a time are left out."""
    known = readings.where("sensor_id is not null and event_time is not null")
    infinity = F.lit(float("inf"))
    return _hours(known, *(F.avg(F.when(~F.isnan(m) & (F.abs(F.col(m)) != infinity), F.col(m))).alias(m) for m in MEASURES))


def calibration_offsets(levels: DataFrame) -> DataFrame:
    """Per sensor, how far it reads from the fleet: for each measure the median,
    over its hours, of its level minus the median level of all sensors in that
    hour. `levels` comes from `hourly_levels` and is read three times; store it."""
    long = levels.select("window_start", F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("level")) for m in MEASURES))).alias("m"))
    medians = exact_medians(long.select("window_start", "m.*").where("level is not null"), ["window_start", "measure"], "level")
    fleet = medians.groupBy("window_start").agg(*(F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"fleet_{m}") for m in MEASURES))
    offsets = {"temperature": "temperature_offset", "humidity": "humidity_offset", "air_quality_index": "air_quality_offset"}
    return levels.join(fleet, "window_start", "left").groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("hours"),
        *(round_settled(F.median(F.col(m) - F.col(f"fleet_{m}")), 6).alias(name) for m, name in offsets.items()),
    )


def minute_sketches(readings: DataFrame) -> DataFrame:
    """Per minute and sensor, the number of readings and a small quantile sketch
    of their temperatures and of their air-quality indexes, ignoring NaN."""
    grouped = readings.groupBy(F.window("event_time", "1 minute").alias("window"), "sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.kll_sketch_agg_double(_number("temperature"), F.lit(SKETCH_SIZE)).alias("temperatures"),
        F.kll_sketch_agg_bigint("air_quality_index", F.lit(SKETCH_SIZE)).alias("air_qualities"),
    )
    return grouped.select(F.col("window.start").alias("minute"), *grouped.columns[1:])


def sketch_quantiles(sketches: DataFrame, grain: str) -> DataFrame:
    """Median and 99th percentile per sensor and minute, hour or day, from
    `minute_sketches` alone. Each is a value that occurs, null if there is none."""
    merged = sketches.groupBy(F.window("minute", f"1 {grain}").alias("window"), "sensor_id").agg(
        F.sum("readings").alias("readings"),
        F.kll_merge_agg_double("temperatures").alias("t"),
        F.kll_merge_agg_bigint("air_qualities").alias("a"),
    )

    def quantile(sketch: str, kind: str, q: float) -> Column:
        filled = F.call_function(f"kll_sketch_get_n_{kind}", F.col(sketch)) > 0
        return F.when(filled, F.call_function(f"kll_sketch_get_quantile_{kind}", F.col(sketch), F.lit(q)))

    return merged.select(
        F.lit(grain).alias("grain"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "sensor_id",
        "readings",
        quantile("t", "double", 0.5).alias("median_temperature"),
        quantile("t", "double", 0.99).alias("p99_temperature"),
        quantile("a", "bigint", 0.5).cast("int").alias("median_air_quality"),
        quantile("a", "bigint", 0.99).cast("int").alias("p99_air_quality"),
    )
