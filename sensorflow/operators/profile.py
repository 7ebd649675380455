"""Which fields payloads really carry, whatever the fixed schema expects."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAMES = {str: "string", bool: "boolean", type(None): "null", list: "array"}


def field_types(text: str) -> set[tuple[tuple[str, ...], str]]:
    """Path and type of every field of a JSON object, nested ones included but
    not those in arrays; nothing for any other text."""
    fraction = lambda digits: ("fraction", ())
    try:
        # Objects as pairs, so that a repeated field shows each of its types; numbers of any size as the way they are written.
        top = json.loads(text, object_pairs_hook=lambda pairs: ("object", pairs), parse_int=lambda digits: ("integer", ()), parse_float=fraction, parse_constant=fraction)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(top, tuple) or top[0] != "object":
        return set()
    found, inside = set(), [((), top)]
    while inside:
        path, value = inside.pop()
        kind, fields = value if isinstance(value, tuple) else (_NAMES[type(value)], ())
        if path:
            found.add((path, kind))
        inside += [((*path, name.encode(errors="replace").decode()), v) for name, v in fields]  # half a surrogate pair is no text
    return found


def profile_fields(records: DataFrame) -> DataFrame:
    """One row per field and type in the payloads of distinct `records` (value,
    timestamp): path, type, records, first_arrival and last_arrival.

    Each task sums up its own records, so that the shuffle carries a row a
    field and task. Spark's own JSON functions would lose how a number is written.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, list] = {}
        for batch in batches:
            for value, at in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.int64()).to_pylist()):
                for field in field_types(value.decode(errors="replace")):
                    n, first, last = total.get(field, (0, at, at))
                    total[field] = [n + 1, min(first, at), max(last, at)]
        rows = [(list(path), kind, *counts) for (path, kind), counts in total.items()]
        columns = zip(*rows) if rows else [[]] * 5
        types = (pa.list_(pa.string()), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "type", "records", "first", "last"])

    parts = records.where("value is not null").select("value", "timestamp").mapInArrow(profile, "path array<string>, type string, records long, first long, last long")
    return parts.groupBy("path", "type").agg(
        F.sum("records").alias("records"), F.timestamp_micros(F.min("first")).alias("first_arrival"), F.timestamp_micros(F.max("last")).alias("last_arrival")
    )
