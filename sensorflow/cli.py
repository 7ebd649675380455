"""Command line for the long-running jobs.

    python -m sensorflow stream-means --checkpoint s3a://bucket/ck/means
    python -m sensorflow publish-synthetic --rows-per-second 2 --checkpoint ...
    python -m sensorflow publish-readings --base s3a://bucket/tables
    python -m sensorflow land-raw --path s3a://bucket/raw-data --checkpoint ...

Broker address and topic default to the KAFKA_BOOTSTRAP_SERVERS and
KAFKA_TOPIC environment variables, then to localhost:9092 and urban_sensors.
Submit with Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

import argparse
import datetime
import os
from collections.abc import Sequence

from sensorflow.schema import DEFAULT_SERVERS, DEFAULT_TOPIC


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorflow", description="Sensor telemetry jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    def broker(p: argparse.ArgumentParser) -> None:
        p.add_argument("--servers", default=os.environ.get("KAFKA_BOOTSTRAP_SERVERS", DEFAULT_SERVERS))
        p.add_argument("--topic", default=os.environ.get("KAFKA_TOPIC", DEFAULT_TOPIC))

    def common(p: argparse.ArgumentParser) -> None:
        broker(p)
        p.add_argument("--checkpoint", required=True, help="shared folder for progress and state")
        p.add_argument("--trigger", default="10 seconds", help="processing-time trigger interval")

    means = sub.add_parser("stream-means", help="per-sensor windowed means of the topic, printed per micro-batch")
    common(means)
    means.add_argument("--starting-offsets", default="earliest", help="earliest, latest or Kafka offsets JSON")
    means.add_argument("--width", default="1 minute")
    means.add_argument("--rows", type=int, default=20, help="rows printed per micro-batch")

    load = sub.add_parser("publish-synthetic", help="publish an endless paced stream of synthetic readings")
    common(load)
    load.add_argument("--rows-per-second", type=int, default=2)
    load.add_argument("--sensors", type=int, default=5)
    load.add_argument("--seed", type=int, default=0)

    stored = sub.add_parser("publish-readings", help="publish the stored device readings, once")
    broker(stored)
    stored.add_argument("--base", required=True, help="folder with the table device_readings")

    land = sub.add_parser("land-raw", help="land the topic's raw records into the raw zone")
    common(land)
    land.add_argument("--path", required=True, help="raw-zone folder, partitioned by ingest_date")
    return parser


def run(args: argparse.Namespace):
    """Start the job named by `args` and return its streaming query; a batch
    job is done on return and gives None."""
    from pyspark.sql import SparkSession

    from sensorflow.operators import decode_envelopes, encode_envelopes
    from sensorflow.plans import topic
    from sensorflow.sources.raw_zone import land_raw
    from sensorflow.sources.synthetic import synthetic_stream
    from sensorflow.sources.topic import read_topic, start_write_topic
    from sensorflow.streaming import print_batches, start_metrics
    from sensorflow.workspace import pin_utc

    spark = SparkSession.builder.appName(f"sensorflow-{args.command}").getOrCreate()
    if args.command == "publish-readings":
        topic.publish_readings(spark, args.base, servers=args.servers, topic=args.topic)
        return None
    trigger = {"processingTime": args.trigger}
    if args.command == "stream-means":
        pin_utc(spark)
        envelopes = read_topic(spark, args.servers, args.topic, args.starting_offsets, stream=True)
        readings = decode_envelopes(envelopes, keep=())
        return start_metrics(readings, args.checkpoint, print_batches(args.rows), trigger=trigger, width=args.width)
    if args.command == "publish-synthetic":
        start = datetime.datetime.now(datetime.timezone.utc)
        readings = synthetic_stream(spark, args.rows_per_second, args.seed, args.sensors, start, advance_ms=1000)
        envelopes = encode_envelopes(readings, keep=())
        return start_write_topic(envelopes, args.checkpoint, args.servers, args.topic, {"processingTime": "1 second"})
    if args.command == "land-raw":
        envelopes = read_topic(spark, args.servers, args.topic, "earliest", stream=True)
        return land_raw(envelopes, args.path, args.checkpoint, available_now=False, processing_time=args.trigger)
    raise ValueError(args.command)


def main(argv: Sequence[str] | None = None) -> None:
    query = run(build_parser().parse_args(argv))
    if query is not None:
        query.awaitTermination()


if __name__ == "__main__":
    main()
