"""Reports on the sensors of the fleet, from the topic's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import decode_envelopes, distinct_records, windowed_means
from sensorflow.operators.fleet import MEASURES, bad_air_episodes, calibration_offsets, hourly_extremes, hourly_levels, minute_sketches, sketch_quantiles
from sensorflow.operators.series import fill_minutes, forecast_day
from sensorflow.plans import duckdb_sql as sql
from sensorflow.schema import RECORD_ID
from sensorflow.sources.tables import read_table
from sensorflow.workspace import pin_utc, run_dir

GRAINS = ("minute", "hour", "day")


def _readings(spark: SparkSession, base: str, *measures: str) -> DataFrame:
    pin_utc(spark)
    records = read_table(spark, base, "sensor_envelopes", spread=True).select("value")
    return decode_envelopes(records, keep=(), fields=("sensor_id", *measures, "timestamp"))


def sensor_hourly_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest temperature and air-quality index per sensor and hour
    beside the means, to spot faults that a mean hides."""
    return hourly_extremes(_readings(spark, base, "temperature", "air_quality_index"))


def air_quality_episodes(spark: SparkSession, base: str, limit: float = 100) -> DataFrame:
    """Where and how long the air stayed bad: per sensor, every unbroken run of
    hours whose mean air-quality index exceeds `limit`."""
    return bad_air_episodes(_readings(spark, base, "air_quality_index"), limit)


def sensor_calibration_report(spark: SparkSession, base: str) -> DataFrame:
    """Sensors that read steadily too high or too low: how far each one's
    measures lie from the rest of the fleet in the same hours."""
    path = run_dir(spark, "sensor_calibration_report")
    levels = hourly_levels(_readings(spark, base, *MEASURES))
    levels.write.parquet(path)
    return calibration_offsets(spark.read.schema(levels.schema).parquet(path))


def sensor_window_quantiles(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Median and 99th percentile per sensor and minute, hour and day. Minute
    summaries are written under `path`; hours and days come from them alone, so
    the raw readings need not be kept for longer grains."""
    path = path or run_dir(spark, "sensor_window_quantiles")
    sketches = minute_sketches(_readings(spark, base, "temperature", "air_quality_index"))
    sketches.write.parquet(path)
    stored = spark.read.schema(sketches.schema).parquet(path)
    minutes, hours, days = (sketch_quantiles(stored, grain) for grain in GRAINS)
    return minutes.unionByName(hours).unionByName(days)


def regular_minute_series(spark: SparkSession, base: str, longest_gap: int = 30) -> DataFrame:
    """Each sensor's minute means as a regular series, with gaps of up to
    `longest_gap` minutes filled on a straight line, as charts and models need them."""
    return fill_minutes(windowed_means(_readings(spark, base, "temperature", "air_quality_index")), longest_gap)


def air_quality_forecast(spark: SparkSession, base: str, start: str = "2026-08-16 00:00:00") -> DataFrame:
    """Each sensor's air quality in the 24 hours from `start`, forecast from
    archive and topic before then, beside what came. The hourly means are
    written first, since the forecast reads them twice."""
    pin_utc(spark)
    tables = [read_table(spark, base, name, spread=True).select(*RECORD_ID, "value") for name in ("landed_envelopes", "sensor_envelopes")]
    readings = distinct_records(decode_envelopes(tables[0].unionByName(tables[1]), fields=("sensor_id", "air_quality_index", "timestamp")))
    hours = windowed_means(readings, "1 hour", temperature=False)
    path = run_dir(spark, "air_quality_forecast")
    hours.write.parquet(path)
    return forecast_day(spark.read.schema(hours.schema).parquet(path), start)


# DuckDB statements of the reports.
_DECODED = sql.decoded("sensor_envelopes", 'topic, "partition", "offset"')
SENSOR_HOURLY_EXTREMES_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, sensor_id,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature, avg(temperature) AS avg_temperature,
       min(air_quality_index) AS min_air_quality, max(air_quality_index) AS max_air_quality, avg(air_quality_index) AS avg_air_quality
FROM ({_DECODED}) d
WHERE event_time IS NOT NULL
GROUP BY ALL
"""
AIR_QUALITY_EPISODES_SQL = f"""
WITH hours AS (
  SELECT sensor_id, date_trunc('hour', event_time) AS hour, avg(air_quality_index) AS mean, sum(air_quality_index) AS total, count(air_quality_index) AS n
  FROM ({_DECODED}) d WHERE event_time IS NOT NULL GROUP BY ALL HAVING avg(air_quality_index) > 100
), starts AS (
  SELECT *, lag(hour) OVER s IS DISTINCT FROM hour - INTERVAL 1 HOUR AS first FROM hours WINDOW s AS (PARTITION BY sensor_id ORDER BY hour)
), runs AS (
  SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY sensor_id ORDER BY hour) AS run FROM starts
)
SELECT sensor_id, min(hour) AS episode_start, max(hour) + INTERVAL 1 HOUR AS episode_end, count(*) AS hours,
       sum(total) / sum(n) AS avg_air_quality, max(mean) AS peak_air_quality
FROM runs GROUP BY sensor_id, run
"""
SENSOR_CALIBRATION_REPORT_SQL = f"""
WITH levels AS (
  SELECT sensor_id, date_trunc('hour', event_time) AS hour, avg(temperature) FILTER (WHERE isfinite(temperature)) AS t,
         avg(humidity) FILTER (WHERE isfinite(humidity)) AS h, avg(air_quality_index) AS a
  FROM ({_DECODED}) d WHERE event_time IS NOT NULL AND sensor_id IS NOT NULL GROUP BY ALL
), fleet AS (SELECT hour, median(t) AS t, median(h) AS h, median(a) AS a FROM levels GROUP BY hour)
SELECT sensor_id, count(*) AS hours, CAST(round(CAST(median(l.t - f.t) AS DECIMAL(28, 9)), 6) AS DOUBLE) AS temperature_offset,
       CAST(round(CAST(median(l.h - f.h) AS DECIMAL(28, 9)), 6) AS DOUBLE) AS humidity_offset, CAST(round(CAST(median(l.a - f.a) AS DECIMAL(28, 9)), 6) AS DOUBLE) AS air_quality_offset
FROM levels l JOIN fleet f USING (hour) GROUP BY sensor_id
"""
_MINUTES = sql.means(_DECODED, "minute")


def _filled_sql(column: str) -> str:
    return f"""
SELECT sensor_id, minute + to_minutes(step) AS minute, CAST(round(CAST(CASE WHEN step = 0 THEN v ELSE v + (next_v - v) * step / gap END AS DECIMAL(28, 9)), 6) AS DOUBLE) AS v, step > 0 AS filled
FROM (SELECT *, unnest(CASE WHEN gap BETWEEN 2 AND 30 THEN range(gap) ELSE [0] END) AS step
      FROM (SELECT sensor_id, window_start AS minute, {column} AS v, lead({column}) OVER s AS next_v, date_diff('minute', window_start, lead(window_start) OVER s) AS gap
            FROM ({_MINUTES}) m WHERE sensor_id IS NOT NULL AND isfinite({column}) WINDOW s AS (PARTITION BY sensor_id ORDER BY window_start)) p) q
"""


REGULAR_MINUTE_SERIES_SQL = f"""
SELECT sensor_id, minute, t.v AS temperature, a.v AS air_quality, coalesce(t.filled, false) AS temperature_filled, coalesce(a.filled, false) AS air_quality_filled
FROM ({_filled_sql("avg_temperature")}) t FULL JOIN ({_filled_sql("avg_air_quality")}) a USING (sensor_id, minute)
"""
