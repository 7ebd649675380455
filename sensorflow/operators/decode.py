"""Decode broker records or text lines into typed readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorflow.functions import parse_payload, parse_wire_time, payload_text, strip_bom
from sensorflow.functions.wire_time import LABEL_ZONE, check_wire_time
from sensorflow.schema import READING_FIELDS, READING_SCHEMA, RECORD_ID


def _schema_for(fields: Sequence[str] | None) -> StructType:
    if fields is None:
        return READING_SCHEMA
    unknown = set(fields) - set(READING_FIELDS)
    if unknown:
        raise ValueError(f"not reading fields: {sorted(unknown)}")
    return StructType([f for f in READING_SCHEMA.fields if f.name in fields])


def parse_readings(df: DataFrame, text: Column, keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """Columns `keep` plus one `data` struct parsed from `text` per row."""
    return df.select(*keep, parse_payload(text).alias("data"))


def flatten_readings(
    df: DataFrame,
    text: Column,
    keep: Sequence[str] = RECORD_ID,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Columns `keep` plus the payload fields as top-level columns.

    The JSON is parsed once per row: the struct goes through an inline of a
    one-element array, which keeps Catalyst from copying the parse into a
    pushed-down filter or into each field. Broken or null payloads still give
    one row, with the fields null. `fields` narrows the parse to the fields a
    job needs.
    """
    schema = _schema_for(fields)
    names = [f.name for f in schema.fields]
    parsed = parse_payload(text, schema)
    # A null struct (null payload) must still yield a row of nulls.
    filled = F.coalesce(parsed, F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]))
    return df.select(*keep, F.inline(F.array(filled))).select(*keep, *names)


def with_event_time(
    df: DataFrame,
    zone: str = LABEL_ZONE,
    on_bad_time: str = "null",
    text_col: str = "timestamp",
) -> DataFrame:
    """Add `event_time` parsed from the payload's time text, keeping the text."""
    if on_bad_time == "fail":  # in a filter, which stays even if nothing reads the event time
        df = df.where(check_wire_time(F.col(text_col), zone))
    return df.withColumn("event_time", parse_wire_time(F.col(text_col), zone, on_bad_time))


def decode_envelopes(
    envelopes: DataFrame,
    keep: Sequence[str] = RECORD_ID,
    zone: str = LABEL_ZONE,
    on_bad_time: str = "null",
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Broker records to readings: `keep`, the payload fields and `event_time`.

    One row per record; no row is dropped. With the default zone the event
    time keeps the payload's wall-clock labels; pass the producers' zone to get
    true instants. on_bad_time="fail" stops the job at the first time text
    that does not parse.
    """
    flat = flatten_readings(envelopes, payload_text("value"), keep, fields)
    if fields is not None and "timestamp" not in fields:
        return flat
    return with_event_time(flat, zone, on_bad_time)


def decode_lines(
    lines: DataFrame,
    text_col: str = "value",
    keep: Sequence[str] = ("file_path",),
    zone: str = LABEL_ZONE,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """JSON-lines text to readings, one row per line.

    One leading byte-order mark is removed; surrounding spaces are allowed;
    blank, comment and other non-JSON lines give all fields null.
    """
    flat = flatten_readings(lines, strip_bom(F.col(text_col)), keep, fields)
    return with_event_time(flat, zone)
