"""Starting the streaming queries."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.dates import utc_date
from sensorflow.operators import windowed_means
from sensorflow.schema import RECORD_ID

TRIGGER_AVAILABLE_NOW = {"availableNow": True}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on local disk with changelog
    checkpoints, instead of executor heap, unless another store is set.

    Complete-mode state never shrinks, so on the heap it would end in
    out-of-memory errors. A query restarted from a checkpoint keeps the store
    it was started with.
    """
    if spark.conf.get(_PROVIDER, None) is None:
        spark.conf.set(_PROVIDER, _ROCKSDB_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def join_state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings for a query that joins two streams: in RocksDB, a state
    partition of the join is then one store instead of four, each with files of
    its own to open, commit and load. Other stores can't do that. A query
    restarted from a checkpoint keeps the layout it was started with.

    RocksDB also stops counting its rows, which takes a look-up before every
    write; the query's progress then shows no total of state rows. A session
    that sets the count itself keeps it.
    """
    if spark.conf.get(_PROVIDER, None) != _ROCKSDB_STORE:
        return {}
    return {"spark.sql.streaming.join.stateFormatVersion": "3", _COUNT_ROWS: spark.conf.get(_COUNT_ROWS, "false")}


@contextlib.contextmanager
def query_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside: each takes a copy."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_result(
    result: DataFrame,
    checkpoint: str,
    batch_fn,
    output_mode: str = "complete",
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Keep an aggregated streaming `result` current.

    `batch_fn(df, batch_id)` receives each micro-batch's output; progress and
    state live in `checkpoint`, so a restart loses nothing and counts nothing
    twice. `state_partitions` sets the number of state partitions of a new
    query (it is fixed in the checkpoint at the first start); size it to the
    state expected at full scale. `settings` are session settings for this
    query alone.
    """
    spark = result.sparkSession
    prefer_rocksdb_state(spark)
    writer = (
        result.writeStream.outputMode(output_mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or TRIGGER_AVAILABLE_NOW))
    )
    if query_name:
        writer = writer.queryName(query_name)
    settings = dict(settings or {})
    if state_partitions is not None:
        settings[_SHUFFLE_PARTITIONS] = str(int(state_partitions))
    with query_settings(spark, settings):
        return writer.start()


def start_metrics(
    readings: DataFrame,
    checkpoint: str,
    batch_fn,
    output_mode: str = "complete",
    trigger: dict | None = None,
    width: str = "1 minute",
    watermark: str | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-sensor windowed means of a stream of decoded readings; see
    `start_result` for the checkpoint and `batch_fn`.

    complete (the default) re-emits the whole result after every micro-batch
    and never closes a window, so a reading of any lateness revises its
    window; state grows with the number of windows. update with a
    `watermark` emits only changed groups and lets windows older than the
    watermark leave state, dropping readings that arrive later than that.
    """
    src = readings if watermark is None else readings.withWatermark("event_time", watermark)
    return start_result(windowed_means(src, width), checkpoint, batch_fn, output_mode, trigger, query_name, state_partitions)


def start_typed_readings(
    decoded: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_date: int = 8,
) -> StreamingQuery:
    """Append decoded readings to a Parquet table partitioned by event_date.

    A micro-batch writes at most `files_per_date` files for a date, each by a
    task of its own; raise it where single dates bring very many readings at
    once. The file sink's metadata log and the checkpoint together write each record
    once across restarts.
    """
    typed = decoded.withColumn("event_date", utc_date(F.col("event_time")))
    spread = F.pmod(F.xxhash64(*RECORD_ID), F.lit(files_per_date))
    return (
        typed.repartition("event_date", spread)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or TRIGGER_AVAILABLE_NOW))
        .start()
    )


def start_console(
    result: DataFrame,
    num_rows: int = 20,
    output_mode: str = "complete",
    checkpoint: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Print each micro-batch of a streaming result with Spark's console sink,
    cells untruncated and `num_rows` rows per batch."""
    writer = (
        result.writeStream.outputMode(output_mode)
        .format("console")
        .option("truncate", "false")
        .option("numRows", num_rows)
        .trigger(**(trigger or TRIGGER_AVAILABLE_NOW))
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
