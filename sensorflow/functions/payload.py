"""Payload text and permissive JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from sensorflow.schema import READING_SCHEMA

# Field that marks the end of a payload while it is parsed.
_END = "end of payload"


def payload_text(value: Column | str = "value") -> Column:
    """Binary payload read as UTF-8 text: null stays null, empty stays empty."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF), as some files start with one."""
    return F.regexp_replace(text, "^\\ufeff", "")


def parse_payload(text: Column, schema: StructType = READING_SCHEMA) -> Column:
    """Parse JSON text permissively against a fixed schema.

    Field names match case-sensitively and unknown fields are ignored. A field
    that is absent, JSON null or of the wrong type is null while its siblings
    keep their values: integers are accepted as doubles, quoted numbers are not,
    fractions and values beyond 32 bits are not ints, a number given for a
    string keeps its JSON text, and NaN is a double. Broken, empty or
    non-object text, and text that goes on after the object, gives all fields
    null (or a null struct).
    """
    # The parser ignores what follows a value. So the text stands in a list before an object with the text's own hash: where
    # more follows the payload, or the text itself closes the list, that object is not the second and last one.
    end = F.xxhash64(text).cast("string")
    padded = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), end, F.lit('"}]'))
    wide = ArrayType(StructType([*schema.fields, StructField(_END, StringType())]))
    parsed = F.from_json(padded, wide, {"allowSingleQuotes": "false"})

    def payload(values: Column) -> Column:
        whole = (F.size(values) == 2) & (F.get(values, F.lit(1))[_END] == end)
        first = F.get(values, F.lit(0))
        return F.when(whole & first.isNotNull(), F.struct(*(first[f.name].alias(f.name) for f in schema.fields)))

    return F.get(F.transform(F.array(parsed), payload), F.lit(0))  # names the parse once, so it runs once
