"""Micro-batch sinks for windowed results.

Complete mode cannot write files directly, and Parquet has no MERGE, so these
are `foreachBatch` functions. Each is idempotent per batch id: a micro-batch
replayed after a restart rewrites the same output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorflow.functions.dates import utc_hour

BatchFn = Callable[[DataFrame, int], None]


def snapshot_batches(path: str) -> BatchFn:
    """Write each micro-batch's whole result under `path`, partitioned by
    batch_id. Dynamic partition overwrite replaces only that batch's folder,
    so a replayed batch leaves one copy."""

    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def last_snapshots(path: str) -> BatchFn:
    """Write each micro-batch's whole result under `path`, keeping the last two
    of this run: two folders take turns, so the one before is whole while a new
    one is written. Earlier runs' last results stay where they are."""
    run = f"{dt.datetime.now(dt.timezone.utc):run-%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex}"

    def write(df: DataFrame, batch_id: int) -> None:
        folder = f"{path}/run={run}/turn={batch_id % 2}"
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy("batch_id").parquet(folder)

    return write


def latest_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The result of the newest micro-batch written by `snapshot_batches` or
    `last_snapshots`; empty when there is none yet (pass the result `schema`
    for that case).

    The newest batch id comes from the snapshot files' folder names, a
    listing without a scan; the read then prunes to that one folder. If two
    runs wrote the same micro-batch, the later run's counts.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(schema.fields + [StructField("batch_id", LongType(), True)]))
    snaps = reader.parquet(path)
    found = [re.search(r"(?:/run=([^/]+)/turn=\d)?/batch_id=(\d+)/", f) for f in snaps.inputFiles()]
    newest = max(((int(m.group(2)), m.group(1) or "") for m in found if m), default=None)
    if newest:
        snaps = snaps.where(F.col("batch_id") == F.lit(newest[0]))
        if newest[1]:
            snaps = snaps.where(F.col("run") == F.lit(newest[1]))
    return snaps.drop("run", "turn", "batch_id")


def create_snapshot_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """An empty snapshot table with the result `schema`, so a run without any
    input still has one to read; a no-op when the table exists."""
    full = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
    spark.createDataFrame([], full).write.mode("ignore").partitionBy("batch_id").parquet(path)


def print_batches(num_rows: int = 20, then: BatchFn | None = None, order_by: Sequence[str] | None = None) -> BatchFn:
    """Print each micro-batch like the console sink, cells untruncated and
    the first `num_rows` rows by `order_by` (the first column by default),
    then pass the batch on to `then`.

    Finding the first rows takes a look at every partition, so all of a
    stateful stream's state is saved, while only those rows reach the driver.

    With `then`, the batch is persisted for the two uses, so its plan runs
    once; a lost block is recomputed from the batch.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        batch = df.persist() if then is not None else df
        try:
            print("-------------------------------------------")
            print(f"Batch: {batch_id}")
            print("-------------------------------------------")
            batch.orderBy(*(order_by or batch.columns[:1])).show(num_rows, truncate=False)
            if then is not None:
                then(batch, batch_id)
        finally:
            if then is not None:
                batch.unpersist()

    return write


_STAGED = "batch_id long"


def _staged_batch(spark: SparkSession, staged: str) -> int | None:
    """The batch whose merged hours `staged` holds complete, if any."""
    try:
        found = spark.read.schema(_STAGED).parquet(f"{staged}/batch").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found and found.batch_id


def upsert_batches(
    path: str,
    staging: str,
    keys: Sequence[str] = ("window_start", "sensor_id"),
    time_col: str = "window_start",
) -> BatchFn:
    """Merge each micro-batch of new or revised rows into the table at `path`,
    one current row per key; a null key value is one key.

    The table is partitioned by the UTC hour of `time_col` (`window_hour`).
    The micro-batch is computed once and written to `staging`; then only the
    hours it touches are rewritten: their current rows minus the revised keys,
    plus the revised rows, staged beside it and swapped in with dynamic
    partition overwrite. A swap that was interrupted may have removed hours, so
    a batch replayed after that swaps the staged hours in again. Two staging
    folders take turns. The first batch creates the table.
    """
    keys = list(keys)
    # Per process: whether the table folder exists and whether it holds rows.
    table = {"created": False, "filled": False}

    def swap(merged: DataFrame) -> None:
        (
            merged.hint("rebalance", "window_hour")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("window_hour")
            .parquet(path)
        )

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        staged = f"{staging}/{batch_id % 2}"
        if _staged_batch(spark, staged) == batch_id:
            swap(spark.read.parquet(f"{staged}/merged"))
            return
        df.withColumn("window_hour", utc_hour(F.col(time_col))).write.mode("overwrite").parquet(f"{staged}/changed")
        changed = spark.read.parquet(f"{staged}/changed")
        if not table["created"]:
            # An empty table with the batch's schema; a no-op when the table exists.
            spark.createDataFrame([], changed.schema).write.mode("ignore").partitionBy("window_hour").parquet(path)
            table["created"] = True
        hours = [r[0] for r in changed.select("window_hour").distinct().collect()]
        if not hours:
            return
        current = spark.read.schema(changed.schema).parquet(path).where(F.col("window_hour").isin(hours))
        if not table["filled"] and current.inputFiles():
            table["filled"] = True
        if table["filled"]:
            cond = [current[k].eqNullSafe(changed[k]) for k in keys]
            kept = current.join(changed.select(*keys), cond, "left_anti")
            changed = kept.unionByName(changed.select(*kept.columns))
        changed.write.mode("overwrite").parquet(f"{staged}/merged")
        spark.createDataFrame([(batch_id,)], _STAGED).write.mode("overwrite").parquet(f"{staged}/batch")
        table["filled"] = True
        swap(spark.read.parquet(f"{staged}/merged"))

    return write
