"""JSON text parsing with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT = "_corrupt_text"
#: Text such as "NaN" or "Infinity" is not a number.
NUMBERS = {"allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a complete JSON object; truncated, non-object or blank text is false."""
    # The parser stops at the object's end, so what follows it must be looked at too.
    return F.coalesce(F.json_object_keys(text).isNotNull() & text.rlike(r"\}\s*$"), F.lit(False))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``; null unless the text is a complete JSON object.

    A wrong-typed value nulls only its own field.  Spark keeps the fields it
    parsed before a truncation, so text flagged as corrupt is checked once
    more and nulled as a whole unless it is a complete object (then the flag
    came from a wrong-typed field).  Well-formed text is parsed only once.
    """
    flagged = StructType([*schema.fields, StructField(_CORRUPT, StringType())])
    parsed = F.from_json(text, flagged, {"columnNameOfCorruptRecord": _CORRUPT, **NUMBERS})
    complete = text.rlike(r"\}\s*$") & (parsed.getField(_CORRUPT).isNull() | is_json_object(text))
    return F.when(parsed.isNotNull() & complete, parsed)


def with_parsed(df: DataFrame, text: Column, schema: StructType, name: str) -> DataFrame:
    """Add the parsed struct as column ``name``, computed exactly once per row.

    The parse is produced by a one-element ``explode``.  Later filters on its
    fields then stay above it instead of being pushed down with the parse
    inlined into them (which would parse the text again, and before any
    repartition meant to spread the work).
    """
    return df.select("*", F.explode(F.array(parse_object(text, schema))).alias(name))
