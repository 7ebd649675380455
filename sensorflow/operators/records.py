"""Broker-record identity: one row per (topic, partition, offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.schema import RECORD_ID


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per broker record. Producer retries have their own
    offsets and all stay.

    Copies of a record are equal in every column (the same record landed or
    delivered twice, or decoded from identical bytes), so on a table this is a
    plain `distinct`: a hash aggregate that drops copies map-side before the
    shuffle and lets filters on any column move below it. Keeping one row per
    identity with `dropDuplicates` would plan a sort aggregate over `first()`
    of every other column. On a stream the state is keyed by the identity
    alone, so it holds three small values per record seen.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(RECORD_ID))
    return df.distinct()
