import pytest

from sensorflow import cli
from sensorflow.cli import build_parser


def test_defaults_come_from_environment(monkeypatch):
    # Broker address and topic made up for the test.
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", "kafka:29092")
    monkeypatch.setenv("KAFKA_TOPIC", "other_topic")
    args = build_parser().parse_args(["stream-means", "--checkpoint", "/ck"])
    assert (args.servers, args.topic, args.starting_offsets, args.rows) == ("kafka:29092", "other_topic", "earliest", 20)


def test_plain_defaults(monkeypatch):
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    monkeypatch.delenv("KAFKA_TOPIC", raising=False)
    args = build_parser().parse_args(["publish-synthetic", "--checkpoint", "/ck", "--rows-per-second", "5"])
    assert (args.servers, args.topic, args.rows_per_second, args.sensors) == ("localhost:9092", "urban_sensors", 5, 5)


def test_checkpoint_is_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["land-raw", "--path", "/raw"])


def test_publish_readings_sends_the_stored_readings(spark, monkeypatch):
    calls = []
    monkeypatch.setattr("sensorflow.plans.topic.publish_readings", lambda spark, base, **to: calls.append((base, to)))
    cli.main(["publish-readings", "--base", "/tables", "--servers", "kafka:29092", "--topic", "t"])
    assert calls == [("/tables", {"servers": "kafka:29092", "topic": "t"})]
