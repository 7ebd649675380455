"""Regular series of each sensor's measures, and a forecast from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions import round_settled

# Hours with a mean that a sensor needs before it is forecast.
LEAST_HOURS = 24


def fill_minutes(means: DataFrame, longest_gap: int = 30) -> DataFrame:
    """One-minute means as a series without short gaps: sensor_id, minute,
    temperature, air_quality, and for each whether it was filled.

    Where two measured minutes of a sensor start at most `longest_gap` minutes
    apart, those between lie on the straight line through the two. Nothing
    else is filled. Each measure is treated by itself; null, NaN and infinite
    means are not measured. Readings without a sensor are left out.
    """
    names = {"temperature": "avg_temperature", "air_quality": "avg_air_quality"}
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(c).alias("value")) for m, c in names.items())))
    points = means.where("sensor_id is not null").select("sensor_id", F.unix_seconds("window_start").alias("at"), each.alias("m")).select("sensor_id", "at", "m.*")
    points = points.where(~F.isnan("value") & (F.abs("value") != float("inf")))
    following = Window.partitionBy("sensor_id", "measure").orderBy("at")
    points = points.withColumn("next", F.lead(F.struct("at", "value")).over(following)).withColumn("gap", (F.col("next.at") - F.col("at")) / 60)
    last = F.when(F.col("gap") <= longest_gap, F.col("gap") - 1).otherwise(0).cast("int")
    steps = points.withColumn("step", F.explode(F.sequence(F.lit(0), F.coalesce(last, F.lit(0)))))
    filled = F.when(F.col("step") == 0, F.col("value")).otherwise(F.col("value") + (F.col("next.value") - F.col("value")) * F.col("step") / F.col("gap"))
    minutes = steps.select("sensor_id", F.timestamp_seconds(F.col("at") + F.col("step") * 60).alias("minute"), "measure", round_settled(filled, 6).alias("value"), (F.col("step") > 0).alias("filled"))

    def of(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return minutes.groupBy("sensor_id", "minute").agg(
        *(of(m, "value").alias(m) for m in names), *(F.coalesce(of(m, "filled"), F.lit(False)).alias(f"{m}_filled") for m in names)
    )


def forecast_day(hours: DataFrame, start: str) -> DataFrame:
    """Forecast each sensor's hourly air quality for the 24 hours from `start`
    out of its hourly means before it: sensor_id, hour_start,
    predicted_air_quality, and actual_air_quality where there is one.

    The forecast is the sensor's mean plus its usual deviation at that hour of
    the day. That deviation is trusted as far as the same hour agrees from day
    to day: fully if it repeats exactly, not at all if hours differ no more
    than days do by chance. Sensors without a name or with under 24 hours of
    history get none.
    """
    begin = F.to_timestamp(F.lit(start))
    of_day = (F.unix_seconds("window_start") / 3600).cast("long") % 24
    known = hours.where("sensor_id is not null and avg_air_quality is not null").withColumn("hour", of_day)
    past = known.where(F.col("window_start") < begin)
    usual = past.groupBy("sensor_id", "hour").agg(F.avg("avg_air_quality").alias("level"), F.count(F.lit(1)).alias("days"), F.var_pop("avg_air_quality").alias("spread"))
    sensors = usual.groupBy("sensor_id").agg(
        F.sum("days").alias("n"),
        (F.sum(F.col("level") * F.col("days")) / F.sum("days")).alias("mean"),
        F.var_samp("level").alias("between"),
        F.try_divide(F.sum(F.col("spread") * F.col("days")), F.sum(F.col("days") - 1)).alias("within"),
        F.avg(1 / F.col("days")).alias("share"),
    ).where(F.col("n") >= LEAST_HOURS)
    # Variance between hours that chance alone would give; without a repeated hour there is nothing to judge by.
    by_chance = F.coalesce(F.col("within") * F.col("share"), F.col("between"))
    trust = F.when(F.col("between") > 0, F.greatest(F.lit(0.0), 1 - by_chance / F.col("between"))).otherwise(0.0)
    day = sensors.withColumn("hour_start", F.explode(F.sequence(begin, begin + F.expr("interval 23 hours"), F.expr("interval 1 hour"))))
    day = day.withColumn("hour", (F.unix_seconds("hour_start") / 3600).cast("long") % 24)
    actual = known.select("sensor_id", F.col("window_start").alias("hour_start"), F.col("avg_air_quality").alias("actual_air_quality"))
    return (
        day.join(usual.select("sensor_id", "hour", "level"), ["sensor_id", "hour"], "left")
        .join(actual, ["sensor_id", "hour_start"], "left")
        .select("sensor_id", "hour_start", (F.col("mean") + trust * F.coalesce(F.col("level") - F.col("mean"), F.lit(0.0))).alias("predicted_air_quality"), "actual_air_quality")
    )
