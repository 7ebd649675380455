"""Structured Streaming: the windowed means kept current as records arrive."""

from sensorflow.streaming.sinks import last_snapshots, latest_snapshot, print_batches, snapshot_batches, upsert_batches
from sensorflow.streaming.queries import TRIGGER_AVAILABLE_NOW, start_console, start_metrics, start_result, start_typed_readings

__all__ = [
    "TRIGGER_AVAILABLE_NOW",
    "last_snapshots",
    "latest_snapshot",
    "print_batches",
    "snapshot_batches",
    "start_console",
    "start_metrics",
    "start_result",
    "start_typed_readings",
    "upsert_batches",
]
