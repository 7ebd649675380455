"""A folder that stands in for a topic where no broker is reachable.

Records land under `partition=N` folders, N from a hash of the key as a
producer's partitioner would choose it, so all records of a key share a
partition. The write commits atomically: when it returns, every record is
stored, which is the delivery confirmation. Offsets are not assigned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.encode import key_partition
from sensorflow.schema import DEFAULT_TOPIC_PARTITIONS


def partition_of(partitions: int = DEFAULT_TOPIC_PARTITIONS):
    """Partition of a record: from the key when there is one, else from the
    value, so keyless records spread over the partitions."""
    by_value = F.pmod(F.xxhash64(F.col("value")), F.lit(partitions)).cast("int")
    return F.coalesce(key_partition(F.col("key"), partitions), by_value)


def publish_to_folder(
    envelopes: DataFrame,
    path: str,
    partitions: int = DEFAULT_TOPIC_PARTITIONS,
    keep: Sequence[str] = (),
) -> None:
    """Write `key` and `value` (and `keep` columns) as records of the folder
    topic at `path`, a new folder. No shuffle: each task writes its records
    into at most `partitions` files."""
    envelopes.select(*keep, "key", "value", partition_of(partitions).alias("partition")).write.partitionBy(
        "partition"
    ).parquet(path)


def start_publish_to_folder(
    envelopes: DataFrame,
    path: str,
    checkpoint: str,
    partitions: int = DEFAULT_TOPIC_PARTITIONS,
    trigger: dict | None = None,
):
    """Stream `key` and `value` records into the folder topic at `path`."""
    return (
        envelopes.select("key", "value", partition_of(partitions).alias("partition"))
        .writeStream.format("parquet")
        .partitionBy("partition")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_folder_topic(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder topic with the partition each landed in."""
    return spark.read.parquet(path)
