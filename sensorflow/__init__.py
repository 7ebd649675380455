"""Sensor telemetry on Spark.

Decode keyed JSON readings from a broker topic, files or a raw-zone archive
into typed event-time tables, and compute per-sensor means over tumbling
event-time windows with the same DataFrame code in batch and in Structured
Streaming. Encode stored readings into keyed envelopes for publishing, land
and replay raw records, and generate synthetic load.
"""

__version__ = "0.1.0"
