"""The register of sensors: which spellings of an id mean the same one."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sensor_name(spelling: str) -> str | None:
    """The id that a spelling means: Unicode form NFKC, A to Z in lower case,
    white space and repeated underscores as one underscore, none at the ends.
    None if nothing is left."""
    name = unicodedata.normalize("NFKC", spelling).translate(_LOWER)
    return re.sub(r"_+", "_", re.sub(r"\s+", "_", name)).strip("_") or None


def register_sensors(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per sensor: sensor, spellings (in code point order), sources
    (the inputs that hold it, in their order), first_seen and last_seen.

    Each input has columns sensor_id and seen_at. Readings come down to one row
    per spelling before anything else, so names are worked out once for each.
    """
    seen = None
    for place, df in enumerate(sources.values()):
        one = df.select("sensor_id", "seen_at", F.lit(1 << place).alias("held"))
        seen = one if seen is None else seen.unionByName(one)
    times = (F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    spelled = seen.where("sensor_id is not null").groupBy("sensor_id").agg(F.bit_or("held").alias("held"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))

    # Spark has no function for Unicode normal forms.
    @F.pandas_udf("string")
    def name(spellings: pd.Series) -> pd.Series:
        return spellings.map(sensor_name)

    sensors = spelled.withColumn("sensor", name("sensor_id")).where("sensor is not null").groupBy("sensor").agg(F.sort_array(F.collect_set("sensor_id")).alias("spellings"), F.bit_or("held").alias("held"), *times)
    origin = F.array_compact(F.array(*(F.when(F.col("held").bitwiseAND(1 << place) != 0, F.lit(source)) for place, source in enumerate(sources))))
    return sensors.select("sensor", "spellings", origin.alias("sources"), "first_seen", "last_seen")
