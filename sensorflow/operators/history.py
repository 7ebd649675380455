"""One history of readings out of several sources that overlap."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.dates import utc_date
from sensorflow.operators.audit import quarantine_reason
from sensorflow.operators.decode import flatten_readings, with_event_time
from sensorflow.schema import READING_FIELDS

_BLANKS = " \t\r\n"


def distinct_payloads(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Each different payload once: payload, and `sources`, the names of the
    inputs that hold it, in their order.

    Each input has one text column `payload`. White space around a payload does
    not count, and empty ones are left out. Copies combine map-side, so a
    payload repeated in a third of all rows is one row a task in the shuffle.
    """
    names = list(sources)
    texts = None
    for place, df in enumerate(sources.values()):
        one = df.select(F.trim("payload", F.lit(_BLANKS)).alias("payload"), F.lit(1 << place).alias("held"))
        texts = one if texts is None else texts.unionByName(one)
    held = texts.where(F.length("payload") > 0).groupBy("payload").agg(F.bit_or("held").alias("held"))
    origin = F.array_compact(F.array(*(F.when(F.col("held").bitwiseAND(1 << place) != 0, F.lit(name)) for place, name in enumerate(names))))
    return held.select("payload", origin.alias("sources"))


def typed_history(payloads: DataFrame) -> DataFrame:
    """`distinct_payloads` decoded: the reading's fields, event_time and
    event_date, sources, and for payloads that no window can use the payload
    and a reason."""
    decoded = with_event_time(flatten_readings(payloads, F.col("payload"), keep=("payload", "sources")))
    reason = quarantine_reason()
    return decoded.select(
        *READING_FIELDS,
        "event_time",
        utc_date(F.col("event_time")).alias("event_date"),
        "sources",
        F.when(reason.isNotNull(), F.col("payload")).alias("payload"),
        reason.alias("reason"),
    )
