"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation and work the same on tables and streams."""

from sensorflow.functions.payload import parse_payload, payload_text, strip_bom
from sensorflow.functions.rounding import round_half_even, round_settled
from sensorflow.functions.wire_time import format_wire_time, parse_wire_time

__all__ = [
    "format_wire_time",
    "parse_payload",
    "parse_wire_time",
    "payload_text",
    "round_half_even",
    "round_settled",
    "strip_bom",
]
