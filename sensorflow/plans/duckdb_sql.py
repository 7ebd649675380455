"""DuckDB SQL that states what the jobs compute, over the tables registered
as views under their names. The tests run it beside the Spark jobs.

The pieces restate the decoding rules in DuckDB's own JSON functions:
a payload counts only when it is valid JSON and an object; a field of the
wrong JSON type is null; numbers given for strings keep their text.
"""

from __future__ import annotations

WIRE_TIME_REGEX = "[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def json_object(text: str) -> str:
    """The text when it is a JSON object, else null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def text_field(obj: str, name: str) -> str:
    return (
        f"CASE WHEN coalesce(json_type({obj}, '$.{name}'), 'NULL') <> 'NULL' "
        f"THEN json_extract_string({obj}, '$.{name}') END"
    )


def double_field(obj: str, name: str) -> str:
    return (
        f"CASE WHEN json_type({obj}, '$.{name}') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
        f"THEN CAST(json_extract({obj}, '$.{name}') AS DOUBLE) END"
    )


def int_field(obj: str, name: str) -> str:
    return (
        f"CASE WHEN json_type({obj}, '$.{name}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string({obj}, '$.{name}') AS INTEGER) END"
    )


def reading_fields(obj: str) -> str:
    """Select list of the five payload fields from a JSON object column."""
    return ",\n       ".join(
        [
            f"{text_field(obj, 'sensor_id')} AS sensor_id",
            f"{double_field(obj, 'temperature')} AS temperature",
            f"{double_field(obj, 'humidity')} AS humidity",
            f"{int_field(obj, 'air_quality_index')} AS air_quality_index",
            f"{text_field(obj, 'timestamp')} AS timestamp",
        ]
    )


def wire_time(text: str, zone: str | None = None) -> str:
    """Strict day-first parse; with `zone`, the UTC instant of that wall clock."""
    parsed = f"CASE WHEN regexp_full_match({text}, '{WIRE_TIME_REGEX}') THEN try_strptime({text}, '%d-%m-%Y %H:%M:%S') END"
    if zone is None:
        return parsed
    return f"timezone('UTC', timezone('{zone}', {parsed}))"


def decoded(source: str, keep: str, text: str = "decode(value)", zone: str | None = None) -> str:
    """Rows of `source` with `keep` columns, the five fields and event_time."""
    return f"""
SELECT {keep}, f.*, {wire_time('f.timestamp', zone)} AS event_time
FROM (SELECT {keep}, {json_object('t')} AS o FROM (SELECT *, {text} AS t FROM {source}) s) d,
LATERAL (SELECT {reading_fields('d.o')}) f
"""


def means(readings: str, unit: str, exact: bool = False, temperature: bool = True, air_quality: bool = True) -> str:
    """Per-sensor means over epoch-aligned windows of one `unit`."""
    cols = [
        f"date_trunc('{unit}', event_time) AS window_start",
        f"date_trunc('{unit}', event_time) + INTERVAL 1 {unit.upper()} AS window_end",
        "sensor_id",
    ]
    if temperature:
        if exact:
            cols.append(
                "CASE WHEN bool_or(isnan(temperature) OR isinf(temperature)) THEN 'NaN'::DOUBLE "
                "ELSE sum(CASE WHEN isfinite(temperature) THEN round(temperature * 100)::BIGINT END)::DOUBLE "
                "/ (100 * count(temperature)) END AS avg_temperature"
            )
        else:
            cols.append("avg(temperature) AS avg_temperature")
    if air_quality:
        cols.append("avg(air_quality_index) AS avg_air_quality")
    select = ",\n       ".join(cols)
    return f"""
SELECT {select}
FROM ({readings}) r
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
"""
