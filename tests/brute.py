"""Slow, obvious Python versions of the decoding and window rules, used to
check the Spark jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

WIRE = re.compile(r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
FIELDS = ("sensor_id", "temperature", "humidity", "air_quality_index", "timestamp")


def _as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return None


def _as_double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def _as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def parse_payload(text):
    """Five fields of a reading from payload text, permissive."""
    if text is None:
        return (None,) * 5
    try:
        obj = json.loads(text)
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5
    return (
        _as_text(obj.get("sensor_id")),
        _as_double(obj.get("temperature")),
        _as_double(obj.get("humidity")),
        _as_int(obj.get("air_quality_index")),
        _as_text(obj.get("timestamp")),
    )


def parse_time(text):
    """Day-first wall clock, strictly; naive datetime or None."""
    if text is None or not WIRE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d-%m-%Y %H:%M:%S")
    except ValueError:
        return None


def decode(value_bytes):
    text = None if value_bytes is None else bytes(value_bytes).decode("utf-8", errors="replace")
    fields = parse_payload(text)
    return fields, parse_time(fields[4])


def window_start(t: dt.datetime, seconds: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    s = int((t - epoch).total_seconds())
    return epoch + dt.timedelta(seconds=s - s % seconds)


def _mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(isinstance(v, float) and math.isnan(v) for v in vals):
        return float("nan")
    return sum(vals) / len(vals)


def windowed_means(rows, seconds: int):
    """rows: (event_time, sensor_id, temperature, air_quality_index)."""
    groups = defaultdict(lambda: ([], []))
    for t, sid, temp, aqi in rows:
        if t is None:
            continue
        g = groups[(window_start(t, seconds), sid)]
        g[0].append(temp)
        g[1].append(aqi)
    return {k: (_mean(v[0]), _mean(v[1])) for k, v in groups.items()}


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
