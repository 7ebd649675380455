"""Streaming jobs. Each runs its stream until the available input is
consumed, as a scheduled run would, and returns what its sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from sensorflow.operators import decode_envelopes, decode_lines, windowed_means
from sensorflow.operators.activity import JOIN_SESSIONS_FIRST, activity_sessions, latest_readings
from sensorflow.operators.delivery import first_confirmations
from sensorflow.plans import duckdb_sql as sql
from sensorflow.schema import DEFAULT_SERVERS, DEFAULT_TOPIC, ENVELOPE_SCHEMA, METRIC_COLUMNS, RECORD_ID
from sensorflow.sources.raw_zone import compact_raw, replay_raw, write_partitioned
from sensorflow.sources.tables import stream_table
from sensorflow.sources.topic import read_topic
from sensorflow.streaming import last_snapshots, latest_snapshot, print_batches, snapshot_batches, start_metrics, start_result, start_typed_readings
from sensorflow.streaming.queries import TRIGGER_AVAILABLE_NOW, join_state_settings, prefer_rocksdb_state, query_settings
from sensorflow.streaming.sinks import create_snapshot_table, upsert_batches
from sensorflow.workspace import pin_utc, run_dir

ENVELOPES = "sensor_envelopes"
LINES = "reading_lines"
LINES_SCHEMA = StructType([StructField("file_path", StringType(), True), StructField("value", StringType(), True)])
METRIC_FIELDS = ("sensor_id", "temperature", "air_quality_index", "timestamp")
TYPED_COLUMNS = (
    *RECORD_ID,
    "sensor_id",
    "temperature",
    "humidity",
    "air_quality_index",
    "timestamp",
    "event_time",
    "event_date",
)


def envelope_stream(spark: SparkSession, base: str) -> DataFrame:
    """The topic's records as a stream of the table's files under `base`."""
    pin_utc(spark)
    return stream_table(spark, base, ENVELOPES, ENVELOPE_SCHEMA)


def readings_stream(envelopes: DataFrame) -> DataFrame:
    """Decoded readings with only the fields the means use."""
    return decode_envelopes(envelopes, keep=(), fields=METRIC_FIELDS)


def run_complete(spark: SparkSession, result: DataFrame, root: str, num_rows: int | None = None, settings: dict[str, str] | None = None) -> DataFrame:
    """Keep the whole of an aggregated streaming `result` current until the
    input is consumed, keeping the last results under `root`; returns the newest.

    Calling it again with the same `root` continues from the checkpoint: only
    new input is read and the state carries what came before.
    """
    snapshots = f"{root}/snapshots"
    create_snapshot_table(spark, snapshots, result.schema)
    sink = last_snapshots(snapshots)
    if num_rows is not None:
        sink = print_batches(num_rows, then=sink)
    start_result(result, f"{root}/checkpoint", sink, settings=settings).awaitTermination()
    return latest_snapshot(spark, snapshots, result.schema).select(*result.columns)


def run_complete_means(spark: SparkSession, readings: DataFrame, root: str, num_rows: int | None = None) -> DataFrame:
    """Complete-mode one-minute means of `readings`; see `run_complete`."""
    return run_complete(spark, windowed_means(readings), root, num_rows).select(*METRIC_COLUMNS)


def sensor_stream_minute_means(spark: SparkSession, base: str, num_rows: int | None = 20) -> DataFrame:
    """The topic as a stream from its earliest record: complete-mode
    one-minute means, re-emitted whole after every micro-batch, printed to
    the console untruncated (`num_rows` rows; None prints nothing) and
    saved; returns the last result."""
    readings = readings_stream(envelope_stream(spark, base))
    return run_complete_means(spark, readings, run_dir(spark, "sensor_stream_minute_means"), num_rows=num_rows)


def topic_minute_means(
    spark: SparkSession,
    checkpoint: str,
    servers: str = DEFAULT_SERVERS,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    num_rows: int = 20,
    trigger: dict | None = None,
):
    """The long-running job on a broker: subscribe to `topic`, decode, keep
    complete-mode one-minute means and print each micro-batch untruncated.
    Progress and state live in `checkpoint`; returns the running query."""
    pin_utc(spark)
    envelopes = read_topic(spark, servers, topic, starting_offsets, stream=True)
    return start_metrics(readings_stream(envelopes), checkpoint, print_batches(num_rows), trigger=trigger)


def incremental_minute_means(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One scheduled run: consume what arrived since the last run under
    `root`, stop, and write the current means. Without `root`, a first run."""
    readings = readings_stream(envelope_stream(spark, base))
    return run_complete_means(spark, readings, root or run_dir(spark, "incremental_minute_means"))


def console_snapshot(spark: SparkSession, base: str, num_rows: int = 20) -> DataFrame:
    """Print every micro-batch's whole result to the console, untruncated and
    `num_rows` rows; returns the last result."""
    readings = readings_stream(envelope_stream(spark, base))
    return run_complete_means(spark, readings, run_dir(spark, "console_snapshot"), num_rows=num_rows)


def stream_metrics_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Every complete-mode snapshot of the one-minute means, tagged batch_id."""
    root = run_dir(spark, "stream_metrics_snapshots")
    readings = readings_stream(envelope_stream(spark, base))
    start_metrics(readings, f"{root}/checkpoint", snapshot_batches(f"{root}/snapshots")).awaitTermination()
    return spark.read.parquet(f"{root}/snapshots").select(*METRIC_COLUMNS, "batch_id")


def file_stream_minute_means(spark: SparkSession, base: str) -> DataFrame:
    """One-minute means fed by gateway lines instead of the broker."""
    pin_utc(spark)
    lines = stream_table(spark, base, LINES, LINES_SCHEMA)
    readings = decode_lines(lines, keep=(), fields=METRIC_FIELDS)
    return run_complete_means(spark, readings, run_dir(spark, "file_stream_minute_means"))


def replay_minute_means(spark: SparkSession, raw_path: str, first=None, last=None) -> DataFrame:
    """Rebuild one-minute means by replaying the raw zone's dates in [first, last].

    Copies of a record share their date, so those dates are compacted first
    and the stream needs no state to drop copies.
    """
    pin_utc(spark)
    root = run_dir(spark, "replay_stream_minute_means")
    write_partitioned(compact_raw(replay_raw(spark, raw_path, first, last)), f"{root}/raw", "ingest_date")
    readings = readings_stream(replay_raw(spark, f"{root}/raw", stream=True))
    return run_complete_means(spark, readings, root)


def upsert_means(spark: SparkSession, readings: DataFrame, root: str, watermark: str | None = None) -> DataFrame:
    """Update-mode one-minute means merged into a serving table under
    `root`, one current row per (window_start, sensor_id)."""
    schema = StructType([*windowed_means(readings).schema, StructField("window_hour", StringType(), True)])
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("window_hour").parquet(f"{root}/table")
    sink = upsert_batches(f"{root}/table", f"{root}/staging")
    start_metrics(readings, f"{root}/checkpoint", sink, output_mode="update", watermark=watermark).awaitTermination()
    return spark.read.schema(schema).parquet(f"{root}/table").select(*METRIC_COLUMNS)


def metrics_upsert_table(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the one-minute means into a serving table, upserting each
    changed window and sensor; with the `root` of an earlier run, go on from there."""
    readings = readings_stream(envelope_stream(spark, base))
    return upsert_means(spark, readings, root or run_dir(spark, "metrics_upsert_table"))


def stream_update_watermark_metrics(spark: SparkSession, base: str, watermark: str = "10 minutes") -> DataFrame:
    """Long-running variant: update mode with an event-time watermark, so old
    windows leave state and readings later than the watermark are dropped."""
    readings = readings_stream(envelope_stream(spark, base))
    return upsert_means(spark, readings, run_dir(spark, "stream_update_watermark_metrics"), watermark=watermark)


def typed_readings_write(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Decode the topic stream into an append-only typed table partitioned by
    event_date, each record once; returns the table. With the `root` of an
    earlier run, records that are new since then are added to its table."""
    root = root or run_dir(spark, "typed_readings_write")
    decoded = decode_envelopes(envelope_stream(spark, base))
    schema = StructType([*decoded.schema, StructField("event_date", DateType(), True)])
    start_typed_readings(decoded, f"{root}/readings", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(schema).parquet(f"{root}/readings").select(*TYPED_COLUMNS)


def sensor_current_status(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Keep a live status table from the topic: the latest reading of every
    sensor, rewritten after each micro-batch and never set back by a reading
    that arrives late. With the `root` of an earlier run, go on from there."""
    envelopes = envelope_stream(spark, base).withColumnRenamed("timestamp", "broker_time")
    readings = decode_envelopes(envelopes, keep=(*RECORD_ID, "broker_time"))
    return run_complete(spark, latest_readings(readings), root or run_dir(spark, "sensor_current_status"))


def sensor_activity_sessions(spark: SparkSession, base: str, gap: str = "1 minute", root: str | None = None) -> DataFrame:
    """Each sensor's bursts of activity, to see when sensors sleep, restart or
    lose their connection. A late reading may extend a session or join two.
    With the `root` of an earlier run, go on from there."""
    readings = decode_envelopes(envelope_stream(spark, base), keep=(), fields=("sensor_id", "timestamp"))
    root = root or run_dir(spark, "sensor_activity_sessions")
    return run_complete(spark, activity_sessions(readings, gap), root, settings=JOIN_SESSIONS_FIRST)


def watch_deliveries(spark: SparkSession, readings: DataFrame, attempts: DataFrame, root: str, limit: str = "1 hour", lateness: str = "3 days") -> DataFrame:
    """Report from streams of stored readings and hand-overs which readings the
    broker confirmed in time, and which nobody did, each once and for good.

    Consumes the available input and returns all reports under `root` so far;
    calling it again with the same `root` goes on from there.
    """
    result = first_confirmations(readings, attempts, limit, lateness)
    prefer_rocksdb_state(spark)
    writer = result.writeStream.format("parquet").option("path", f"{root}/reports").option("checkpointLocation", f"{root}/checkpoint")
    with query_settings(spark, join_state_settings(spark)):
        query = writer.outputMode("append").trigger(**TRIGGER_AVAILABLE_NOW).start()
    query.awaitTermination()
    return spark.read.schema(result.schema).parquet(f"{root}/reports")


# DuckDB statements of the streams' final results: the same as in batch.
_DECODED = sql.decoded("sensor_envelopes", 'topic, "partition", "offset"')
SENSOR_STREAM_MINUTE_MEANS_SQL = sql.means(_DECODED, "minute")
FILE_STREAM_MINUTE_MEANS_SQL = sql.means(
    sql.decoded("reading_lines", "file_path", text="regexp_replace(value, '^\\x{FEFF}', '')"), "minute"
)
TYPED_READINGS_WRITE_SQL = f"""
SELECT topic, "partition", "offset", sensor_id, temperature, humidity, air_quality_index, timestamp,
       event_time, CAST(event_time AS DATE) AS event_date
FROM ({_DECODED}) d
"""
SENSOR_CURRENT_STATUS_SQL = f"""
SELECT sensor_id, l.event_time, l.temperature, l.humidity, l.air_quality_index, timezone('UTC', l.arrival) AS broker_time
FROM (SELECT sensor_id, arg_max(d, ROW(event_time, arrival, topic, "partition", "offset")) AS l
      FROM ({sql.decoded('(SELECT *, "timestamp" AS arrival FROM sensor_envelopes)', 'topic, "partition", "offset", arrival')}) d
      WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY sensor_id) s
"""
SENSOR_ACTIVITY_SESSIONS_SQL = f"""
SELECT sensor_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS readings
FROM (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY sensor_id ORDER BY event_time, place) AS session
      FROM (SELECT *, coalesce(event_time - lag(event_time) OVER s > INTERVAL 1 MINUTE, true) AS apart, row_number() OVER s AS place
            FROM ({_DECODED}) d WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
            WINDOW s AS (PARTITION BY sensor_id ORDER BY event_time, "partition", "offset")) g) r
GROUP BY sensor_id, session
"""
