"""Parquet tables kept one file or folder per name under a base folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, spread: bool = False) -> DataFrame:
    """Read table `name` under `base`; filters and projections reach the scan.

    spread=True is for CPU-heavy work such as JSON decoding right after the
    scan: see `spread_over_cores`.
    """
    df = spark.read.parquet(table_path(base, name))
    return spread_over_cores(df) if spread else df


def spread_over_cores(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin `df` over the cluster's cores when its scan keeps at most a
    quarter of them busy, as a small table written in one large row group
    does. Then the input is small and its shuffle cheap next to the parsing
    it spreads. A large input splits into many partitions and passes through
    without a shuffle: moving raw payloads just to use the last idle cores
    would cost more than it saves."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # a Spark Connect session exposes neither; leave the scan as it is
        return df
    if partitions * 4 <= target:
        return df.repartition(target)
    return df


def stream_table(spark: SparkSession, base: str, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Read table `name` under `base` as a file stream with a fixed schema.

    The table is one file or a folder of part files; of those, each is read
    once per checkpoint, also if it is added later.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern that matches this name alone, the path may be a file too; Spark takes a plain one for a folder.
    return reader.parquet(re.sub(r"t$", "[t]", table_path(base, name)))
