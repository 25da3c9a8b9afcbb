"""Topic messages to typed records, and the batch forms of the detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadcast.functions.json import with_parsed
from roadcast.functions.schemas import (
    TRAFFIC_DETAIL_COLUMNS, TRAFFIC_RECORD, WEATHER_DETAIL_COLUMNS, WEATHER_RECORD,
)


def _decode(messages: DataFrame, schema: StructType, keep: list[str], fields) -> DataFrame:
    keep = [c for c in keep if c != "value"] + (["value"] if "value" in keep else [])
    if fields is not None:
        wanted = set(fields)
        schema = StructType([f for f in schema.fields if f.name in wanted])
    parsed = with_parsed(messages.select(*keep, "value"), F.col("value").cast("string"), schema, "_m")
    return parsed.select(*keep, *[F.col(f"_m.{f.name}").alias(f.name) for f in schema.fields])


def traffic_decode(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",), fields=None) -> DataFrame:
    """Parse each traffic message's JSON text into the 25-field traffic record.

    A wrong-typed value nulls only its own field; text that is not a JSON object
    gives a row of nulls.  Nested objects in text fields become JSON text.
    ``fields`` limits parsing to the record fields a job reads; the raw JSON
    copies are large, so jobs that do not need them should leave them out.
    """
    return _decode(messages, TRAFFIC_RECORD, [c for c in keep if c in messages.columns], fields)


def weather_decode(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",), fields=None) -> DataFrame:
    """Parse each weather message's JSON text into the 26-field weather record."""
    return _decode(messages, WEATHER_RECORD, [c for c in keep if c in messages.columns], fields)


def traffic_detail(records: DataFrame) -> DataFrame:
    """Decoded traffic records with a road name, collection time and day, as 15 columns.

    Blank text passes, ``road_id`` may be null, and speed is not checked.
    """
    kept = records.filter(F.col("road_name").isNotNull() & F.col("collect_time").isNotNull()
                          & F.col("dt").isNotNull())
    return kept.select(*TRAFFIC_DETAIL_COLUMNS)


def weather_detail(records: DataFrame) -> DataFrame:
    """Decoded weather records with a city, collection time and day, as 20 columns in file order."""
    kept = records.filter(F.col("city").isNotNull() & F.col("collect_time").isNotNull()
                          & F.col("dt").isNotNull())
    return kept.select(*WEATHER_DETAIL_COLUMNS)
