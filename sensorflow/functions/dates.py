"""Calendar dates of instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), instant.cast("timestamp_ntz")))


def utc_hour(instant: Column) -> Column:
    """The UTC hour of an instant as text, yyyy-MM-ddTHH, whatever the
    session time zone; usable as a partition value."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), instant.cast("timestamp_ntz")), "yyyy-MM-dd'T'HH")
