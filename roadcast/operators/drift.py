"""What fields the provider sends, to notice new, renamed or retyped ones before their data is lost."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roadcast.functions.schemas import TRAFFIC_RESPONSE, TRAFFIC_ROAD, TRAFFIC_SECTION, WEATHER_RESPONSE

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
_FIELDS = ArrayType(StructType().add("path", "string").add("json_type", "string"))
_FIELDS_ARROW = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())]))


def _paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema.fields:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _paths(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, ArrayType):
            yield f"{prefix}{field.name}[]"


#: The paths that ingestion knows, by kind of response.
KNOWN = {
    "traffic": [*_paths(TRAFFIC_RESPONSE), *_paths(TRAFFIC_ROAD, "road_traffic[]."),
                *_paths(TRAFFIC_SECTION, "road_traffic[].congestion_sections[].")],
    "weather": [*_paths(WEATHER_RESPONSE)],
}


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers matter by their notation only, so none is too long to read.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_number)


def fields_of(text: str | None) -> list[tuple[str, str]]:
    """Sorted distinct (path, type) of all values inside a JSON object; none for any other text.

    A path joins keys by '.', with '[]' for each step into an array.
    """
    try:
        whole = _DECODER.decode(text or "")
    except (ValueError, RecursionError):  # not JSON, or nested deeper than any reader follows
        return []
    found, left = set(), list(whole.items()) if isinstance(whole, dict) else []
    while left:
        path, value = left.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            left += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
    # Half a surrogate pair, which JSON can escape, is no text.
    return sorted({(path.encode(errors="replace").decode(), kind) for path, kind in found})


@F.arrow_udf(_FIELDS)
def _fields(texts: pa.Array) -> pa.Array:
    return pa.array([[{"path": p, "json_type": t} for p, t in fields_of(x)] for x in texts.to_pylist()], _FIELDS_ARROW)


def payload_schema_drift(landed: DataFrame) -> DataFrame:
    """Each field and type found in landed responses: in how many, when first and last, and whether ingestion knows it.

    The same response landed twice counts once.  Most responses have one of a few
    sets of fields, so these are counted before they are taken apart.  Texts that
    are no JSON object have no fields.
    """
    others = [c for c in landed.columns if c != "payload"]
    once = (landed.select(*others, F.sha2("payload", 256).alias("digest"), _fields("payload").alias("fields"))
            .groupBy(*others, "digest").agg(F.first("fields").alias("fields")))
    span = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    shapes = once.groupBy("kind", "fields").agg(
        F.count("*").alias("n"), F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"))
    found = (shapes.select("kind", F.explode("fields").alias("field"), "n", "first_seen", "last_seen")
             .groupBy("kind", "field.path", "field.json_type").agg(F.sum("n").alias("payloads"), *span))
    known = F.lit(False)
    for kind, paths in KNOWN.items():
        known = known | (F.col("kind").eqNullSafe(kind) & F.col("path").isin(paths))
    return found.withColumn("known", known)
