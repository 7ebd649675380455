"""The raw zone: undecoded broker records landed as Parquet files
partitioned by ingest date, and read back as a table or a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.dates import utc_date
from sensorflow.schema import ENVELOPE_COLUMNS, LANDED_COLUMNS, LANDED_SCHEMA, RECORD_ID
from sensorflow.operators.records import distinct_records


def with_ingest_date(envelopes: DataFrame, arrival_col: str = "timestamp") -> DataFrame:
    """Envelope columns plus `ingest_date`, the UTC date of the arrival time."""
    return envelopes.select(*ENVELOPE_COLUMNS, utc_date(F.col(arrival_col)).alias("ingest_date"))


def land_raw(
    envelope_stream: DataFrame,
    path: str,
    checkpoint: str,
    arrival_col: str = "timestamp",
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_date: int = 8,
) -> StreamingQuery:
    """Start landing a stream of broker records under `path`, undecoded.

    Files are partitioned by ingest_date. A micro-batch writes at most
    `files_per_date` files for a date, each by a task of its own; raise it where
    single dates bring very many records at once. The file sink commits each
    micro-batch in its metadata log together with the source offsets in the
    checkpoint, so a restart from the same checkpoint neither repeats nor
    loses records, and readers of `path` see only committed files.
    """
    spread = F.pmod(F.xxhash64(*RECORD_ID), F.lit(files_per_date))
    writer = (
        with_ingest_date(envelope_stream, arrival_col)
        .repartition("ingest_date", spread)
        .writeStream.format("parquet")
        .partitionBy("ingest_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _dates(first: dt.date, last: dt.date) -> list[str]:
    n = (last - first).days
    return [(first + dt.timedelta(days=i)).isoformat() for i in range(n + 1)]


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def replay_raw(
    spark: SparkSession,
    path: str,
    first=None,
    last=None,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed records whose ingest_date is in [first, last], as stored.

    Either bound may be None for no bound. In batch the date predicate prunes
    partition folders before any file is listed for reading. As a stream, a
    closed range is read through a glob of exactly those date folders; an open
    side reads the folders there are on that side. `max_files_per_trigger`
    bounds each micro-batch of a stream over a large archive.
    """
    first, last = _as_date(first), _as_date(last)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("ingest_date") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("ingest_date") <= F.lit(last))
    if not stream:
        return spark.read.schema(LANDED_SCHEMA).parquet(path).where(cond).select(*LANDED_COLUMNS)
    reader = spark.readStream.schema(LANDED_SCHEMA).option("basePath", path)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if first is not None and last is not None:
        if last < first:
            # A glob no date folder matches: the range is empty.
            glob = f"{path}/ingest_date=0000-00-0?"
        else:
            glob = f"{path}/ingest_date={{{','.join(_dates(first, last))}}}"
        src = reader.parquet(glob)
    else:
        src = reader.parquet(path)
    return src.where(cond).select(*LANDED_COLUMNS)


def compact_raw(landed: DataFrame) -> DataFrame:
    """One row per broker record out of an archive where landing restarts
    wrote some records twice. Copies agree in every column, so this is a
    distinct over the landed columns: hashed on whole rows, so each date
    spreads over all tasks of the write."""
    return distinct_records(landed.select(*LANDED_COLUMNS))


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Write `df` as a new Parquet table under `path`, partitioned by `by`:
    few files for each value, with large values split over tasks."""
    df.hint("rebalance", by).write.partitionBy(by).parquet(path)


__all__ = ["compact_raw", "land_raw", "replay_raw", "with_ingest_date", "write_partitioned"]
