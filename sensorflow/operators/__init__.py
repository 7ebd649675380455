"""DataFrame-to-DataFrame steps shared by batch and streaming jobs."""
from sensorflow.operators.decode import decode_envelopes, decode_lines, flatten_readings, parse_readings
from sensorflow.operators.encode import encode_envelopes, key_by_sensor, payload_json, round_measures
from sensorflow.operators.records import distinct_records
from sensorflow.operators.windows import assign_window, windowed_means

__all__ = [
    "assign_window",
    "decode_envelopes",
    "decode_lines",
    "distinct_records",
    "encode_envelopes",
    "flatten_readings",
    "key_by_sensor",
    "parse_readings",
    "payload_json",
    "round_measures",
    "windowed_means",
]
