"""Raw-zone jobs: land the topic, compact, decode and backfill history."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.dates import utc_date
from sensorflow.operators import decode_envelopes, distinct_records, windowed_means
from sensorflow.plans import duckdb_sql as sql
from sensorflow.schema import ENVELOPE_SCHEMA, LANDED_COLUMNS, LANDED_SCHEMA, RECORD_ID
from sensorflow.sources.raw_zone import compact_raw, land_raw, write_partitioned
from sensorflow.sources.tables import read_table, stream_table
from sensorflow.workspace import pin_utc, run_dir

LANDED = "landed_envelopes"
ENVELOPES = "sensor_envelopes"
METRIC_FIELDS = ("sensor_id", "temperature", "air_quality_index", "timestamp")
RAW_DECODED_COLUMNS = (
    *RECORD_ID,
    "ingest_date",
    "sensor_id",
    "temperature",
    "humidity",
    "air_quality_index",
    "timestamp",
    "event_time",
    "event_date",
)
BACKFILL_TABLE = "sensor_minute_means_backfill"


def decode_raw(landed: DataFrame) -> DataFrame:
    """Typed readings from landed records, one row per distinct broker record.

    Decoding comes before the de-duplication so the shuffle carries typed
    fields, not raw payloads; copies decode identically.
    """
    decoded = decode_envelopes(landed, keep=(*RECORD_ID, "ingest_date"))
    return distinct_records(decoded).withColumn("event_date", utc_date(F.col("event_time"))).select(
        *RAW_DECODED_COLUMNS
    )


def raw_zone_decode(spark: SparkSession, base: str) -> DataFrame:
    """Decode the archive into a typed event-time table partitioned by
    event_date, written under a new folder, and return it."""
    pin_utc(spark)
    out = f"{run_dir(spark, 'raw_zone_decode')}/readings"
    typed = decode_raw(read_table(spark, base, LANDED, spread=True))
    write_partitioned(typed, out, "event_date")
    return spark.read.schema(typed.schema).parquet(out).select(*RAW_DECODED_COLUMNS)


def raw_zone_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Compact the archive to one row per broker record, written partitioned
    by ingest_date under a new folder, and return it."""
    pin_utc(spark)
    out = f"{run_dir(spark, 'raw_zone_dedupe')}/compacted"
    write_partitioned(compact_raw(read_table(spark, base, LANDED)), out, "ingest_date")
    return spark.read.schema(LANDED_SCHEMA).parquet(out).select(*LANDED_COLUMNS)


def backfill_means(landed: DataFrame, live: DataFrame) -> DataFrame:
    """One-minute means over the archive and the live topic together, each
    broker record counted once however many copies either holds."""
    records = landed.select(*RECORD_ID, "value").unionByName(live.select(*RECORD_ID, "value"))
    decoded = decode_envelopes(records, keep=RECORD_ID, fields=METRIC_FIELDS)
    return windowed_means(distinct_records(decoded), "1 minute")


def point_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Make catalog table `table` an external Parquet table over `path`,
    or turn an earlier external table of that name and columns to it in one
    step, so readers always find a table. No data is removed: the earlier
    folder stays where it is. A managed table, or one with other columns, is
    left alone and reported.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?", table):
        raise ValueError(f"not a table name: {table!r}")
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise RuntimeError(f"{table} is a managed table; choose another name")
        if spark.table(table).columns != spark.read.parquet(path).columns:
            raise RuntimeError(f"{table} has other columns; choose another name")
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def raw_zone_backfill_means(spark: SparkSession, base: str, table: str = BACKFILL_TABLE) -> DataFrame:
    """Rebuild the full history of one-minute means into a new folder and
    point catalog table `table` at it, replacing the previous backfill;
    returns the table."""
    pin_utc(spark)
    means = backfill_means(read_table(spark, base, LANDED, spread=True), read_table(spark, base, ENVELOPES, spread=True))
    path = f"{run_dir(spark, 'raw_zone_backfill_means')}/means"
    means.write.parquet(path)
    return point_table(spark, table, path)


def raw_zone_land(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land every record of the topic table, undecoded, into a raw-zone folder
    partitioned by ingest_date, and return what was landed. With the `root`
    of an earlier run, only records that are new since then are landed."""
    pin_utc(spark)
    root = root or run_dir(spark, "raw_zone_land")
    raw, checkpoint = f"{root}/raw", f"{root}/checkpoint"
    query = land_raw(stream_table(spark, base, ENVELOPES, ENVELOPE_SCHEMA), raw, checkpoint)
    query.awaitTermination()
    return spark.read.schema(LANDED_SCHEMA).parquet(raw).select(*LANDED_COLUMNS)


# DuckDB statements of the raw-zone history.
_DISTINCT_LANDED = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM landed_envelopes'
RAW_ZONE_DECODE_SQL = f"""
SELECT topic, "partition", "offset", ingest_date, sensor_id, temperature, humidity, air_quality_index, timestamp,
       event_time, CAST(event_time AS DATE) AS event_date
FROM ({sql.decoded(f"({_DISTINCT_LANDED})", 'topic, "partition", "offset", ingest_date')}) d
"""
_ALL_RECORDS = """(SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM (SELECT topic, "partition", "offset", value FROM landed_envelopes
        UNION ALL SELECT topic, "partition", "offset", value FROM sensor_envelopes) u)"""
RAW_ZONE_BACKFILL_MEANS_SQL = sql.means(sql.decoded(_ALL_RECORDS, 'topic, "partition", "offset"'), "minute")

RAW_ZONE_DEDUPE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType, ingest_date
FROM landed_envelopes
"""
RAW_ZONE_LAND_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType,
       CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date
FROM sensor_envelopes
"""
