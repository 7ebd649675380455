"""The payload's wall-clock time: day-first text without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorflow.schema import SOURCE_ZONE, WIRE_TIME_PATTERN

# Zone used when the wall-clock labels should be kept as written: the text is
# read as a UTC clock, so windows over the result carry the payload's labels.
LABEL_ZONE = "UTC"


def parse_wire_time(text: Column, zone: str = LABEL_ZONE, on_bad: str = "null") -> Column:
    """Parse `dd-MM-yyyy HH:mm:ss` strictly into a timestamp.

    The result is the instant at which clocks in `zone` showed the text. With
    the default zone the instant carries the wall-clock labels as written.
    Parsing is strict: two-digit day, month and 24-hour fields, a four-digit
    year, a real date and nothing more; anything else is null.

    on_bad="fail" raises instead of nulling a non-null text that does not
    parse; a null text stays null either way.
    """
    if on_bad not in ("null", "fail"):
        raise ValueError("on_bad must be 'null' or 'fail'")
    zoned = F.when(F.length(text) == len("dd-MM-yyyy HH:mm:ss"), F.concat(text, F.lit(" " + zone)))
    parsed = F.try_to_timestamp(zoned, F.lit(WIRE_TIME_PATTERN + " VV"))
    if on_bad == "null":
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(
            F.concat(
                F.lit("CANNOT_PARSE_TIMESTAMP: time text '"),
                text,
                F.lit("' does not match " + WIRE_TIME_PATTERN),
            )
        ).cast("timestamp"),
    ).otherwise(parsed)


def check_wire_time(text: Column, zone: str = LABEL_ZONE) -> Column:
    """True for null text and text that parses; any other raises."""
    return text.isNull() | parse_wire_time(text, zone, on_bad="fail").isNotNull()


def format_wire_time(instant: Column, zone: str = SOURCE_ZONE) -> Column:
    """Write an instant as `dd-MM-yyyy HH:mm:ss` wall clock in `zone`.

    The fraction of a second is dropped, not rounded. The result does not
    depend on the session time zone.
    """
    local = F.convert_timezone(None, F.lit(zone), instant.cast("timestamp_ntz"))
    return F.date_format(local, WIRE_TIME_PATTERN)
