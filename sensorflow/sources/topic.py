"""The broker topic: Spark's Kafka source and sink.

The Kafka connector is added at submit time (`--packages
org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>`). Where it is
absent, `records_from_offsets` applies the same offset selection to a table of
broker records with the Kafka source's columns.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.schema import DEFAULT_SERVERS, DEFAULT_TOPIC, ENVELOPE_COLUMNS


def starting_offsets_json(topic: str, offsets: Mapping[int, int] | None, partitions: int = 0) -> str:
    """Kafka `startingOffsets` for a topic of so many `partitions`. The source
    wants all of them named; those without an offset start at -2, the earliest."""
    if not offsets:
        return "earliest"
    if partitions <= max(offsets):
        raise ValueError(f"offsets of single partitions need the topic's number of partitions, which is over {max(offsets)}; got {partitions}")
    return json.dumps({topic: {str(p): int(offsets.get(p, -2)) for p in range(partitions)}})


def topic_reader_options(
    servers: str = DEFAULT_SERVERS,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: Mapping[int, int] | str | None = None,
    stream: bool = True,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    partitions: int = 0,
) -> dict[str, str]:
    """Options of the Kafka source for one subscribed topic.

    `min_partitions` splits each topic partition's offset range over several
    tasks, so a topic with few partitions still feeds every core without a
    shuffle.
    """
    if isinstance(starting_offsets, str):
        start = starting_offsets
    else:
        start = starting_offsets_json(topic, starting_offsets, partitions)
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "failOnDataLoss": "true",
    }
    if not stream:
        opts["endingOffsets"] = "latest"
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    if stream and max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_topic(
    spark: SparkSession,
    servers: str = DEFAULT_SERVERS,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: Mapping[int, int] | str | None = None,
    stream: bool = True,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    partitions: int = 0,
) -> DataFrame:
    """The topic's records, as a stream or as a batch up to the current end.

    Reading splits into at least `min_partitions` tasks, by default the
    cluster's default parallelism. `max_offsets_per_trigger` caps a
    micro-batch, so a backlog is consumed in bounded batches (an
    available-now run still reads all of it). To start from offsets of single
    partitions, give the topic's number of `partitions` as well.
    """
    if min_partitions is None:
        try:
            min_partitions = spark.sparkContext.defaultParallelism
        except Exception:  # a Spark Connect session has no context; keep the topic's partitions
            min_partitions = None
    opts = topic_reader_options(servers, topic, starting_offsets, stream, min_partitions, max_offsets_per_trigger, partitions)
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**opts).load()


def offset_predicate(offsets: Mapping[int, int] | None) -> Column:
    """Records at or after their partition's starting offset; partitions not
    named start at their earliest offset. Plain comparisons, so Parquet row
    groups outside the range are skipped."""
    if not offsets:
        return F.lit(True)
    named = [int(p) for p in offsets]
    cond = ~F.col("partition").isin(named)
    for p, o in offsets.items():
        cond = cond | ((F.col("partition") == F.lit(int(p))) & (F.col("offset") >= F.lit(int(o))))
    return cond


def records_from_offsets(records: DataFrame, offsets: Mapping[int, int] | None = None, topic: str | None = None) -> DataFrame:
    """Select a topic's records from starting offsets out of a table of
    broker records, keeping the seven broker columns unchanged."""
    out = records
    if topic is not None:
        out = out.where(F.col("topic") == F.lit(topic))
    return out.where(offset_predicate(offsets)).select(*ENVELOPE_COLUMNS)


def write_topic(
    envelopes: DataFrame,
    servers: str = DEFAULT_SERVERS,
    topic: str = DEFAULT_TOPIC,
    extra_options: Mapping[str, str] | None = None,
) -> None:
    """Publish `key` and `value` columns to a topic.

    The producer hashes the key, so all records of one key go to one
    partition. The batch write returns only after every task has flushed its
    producer and the broker acknowledged (acks=all), so success means delivery.
    """
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}
    opts.update(extra_options or {})
    envelopes.select("key", "value").write.format("kafka").options(**opts).save()


def start_write_topic(
    envelopes: DataFrame,
    checkpoint: str,
    servers: str = DEFAULT_SERVERS,
    topic: str = DEFAULT_TOPIC,
    trigger: dict | None = None,
    extra_options: Mapping[str, str] | None = None,
):
    """Publish a stream of `key` and `value` columns to a topic.

    The checkpoint records which input each micro-batch published; the Kafka
    sink is at-least-once, so a batch replayed after a failure may publish
    some records again.
    """
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}
    opts.update(extra_options or {})
    writer = (
        envelopes.select("key", "value")
        .writeStream.format("kafka")
        .options(**opts)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
