"""Tumbling event-time windows and per-sensor means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_MINUTE = "1 minute"


def assign_window(df: DataFrame, width: str = ONE_MINUTE, time_col: str = "event_time") -> DataFrame:
    """Add epoch-aligned `window_start` and `window_end` of the given width.

    Rows whose time is null get no window and are left out, as in a grouped
    window aggregate.
    """
    w = F.window(F.col(time_col), width)
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn("_window", w)
        .withColumn("window_start", F.col("_window.start"))
        .withColumn("window_end", F.col("_window.end"))
        .drop("_window")
    )


def _hundredths(t: Column) -> tuple[Column, Column]:
    """round(t*100) half away from zero as a whole decimal (null beyond 38
    digits), and a flag for NaN and infinite values."""
    bad = F.isnan(t) | (F.abs(t) == F.lit(float("inf")))
    return F.when(~bad, F.round(t * F.lit(100.0)).try_cast("decimal(38,0)")), bad


def windowed_means(
    readings: DataFrame,
    width: str = ONE_MINUTE,
    time_col: str = "event_time",
    key: str = "sensor_id",
    temperature: bool = True,
    air_quality: bool = True,
    exact: bool = False,
) -> DataFrame:
    """Per-key means over tumbling event-time windows.

    Output: window_start, window_end, the key, avg_temperature and
    avg_air_quality. One row per window and key holding at least one reading
    with a non-null time; a null key forms its own group. Each mean skips its
    own nulls (null when there are none); a NaN temperature makes the mean
    NaN. Duplicates count.

    exact=True averages temperature as whole hundredths, sum(round(t*100)) /
    (100*count), so the result is the same bit for bit whatever the partition
    layout or summation order; a NaN or infinite temperature gives NaN, and
    one of more than 36 digits the ordinary mean. The
    air-quality mean sums integers and is always exact.

    The aggregate is a partial hash aggregate before one exchange on (window,
    key), so a hot sensor is combined map-side before the shuffle. It runs
    unchanged on a streaming DataFrame.
    """
    w = F.window(F.col(time_col), width).alias("window")
    aggs = []
    if temperature:
        if exact:
            h, bad = _hundredths(F.col("temperature"))
            aggs += [
                F.try_sum(h).alias("_t_sum"),
                F.count("temperature").alias("_t_n"),
                F.count(h).alias("_t_fit"),
                F.max(bad).alias("_t_bad"),
                F.avg("temperature").alias("_t_avg"),
            ]
        else:
            aggs.append(F.avg("temperature").alias("avg_temperature"))
    if air_quality:
        aggs.append(F.avg("air_quality_index").alias("avg_air_quality"))
    grouped = readings.groupBy(w, F.col(key)).agg(*aggs)
    out = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), F.col(key)]
    if temperature:
        if exact:
            out.append(
                F.when(F.col("_t_bad"), F.lit(float("nan")))
                .when((F.col("_t_fit") == F.col("_t_n")) & F.col("_t_sum").isNotNull(), F.col("_t_sum").cast("double") / (F.col("_t_n") * 100).cast("double"))
                .otherwise(F.col("_t_avg"))
                .alias("avg_temperature")
            )
        else:
            out.append(F.col("avg_temperature"))
    if air_quality:
        out.append(F.col("avg_air_quality"))
    return grouped.select(*out)
