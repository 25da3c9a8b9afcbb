"""What is stored comes back unchanged, and stored tables are found wherever they lie."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcast.functions.json import parse_object
from roadcast.functions.schemas import MINUTE_SPEED, WEATHER_DETAIL
from roadcast.operators.sarima import SarimaOrder, fit_css
from roadcast.sinks import files as sinks
from roadcast.sources.topics import table_stream

ODD_TEXTS = [" Ring ", "Ring", "a\tb ", "two\nlines", "carriage\r\nreturn", 'say "hi", ok', "back\\slash\\", "", None]


@pytest.mark.parametrize("schema,column,write,read", [
    (MINUTE_SPEED, "road_name", sinks.write_minute_speed, sinks.read_minute_speed),
    (WEATHER_DETAIL, "weather_text", sinks.write_weather_detail, sinks.read_weather_detail)])
def test_text_survives_csv(spark, scratch, schema, column, write, read):
    rows = [tuple({"dt": "" if i % 2 else "2025-01-01", column: text}.get(f.name) for f in schema.fields)
            for i, text in enumerate(ODD_TEXTS)]
    write(spark.createDataFrame(rows, schema), str(scratch / "t"))
    found = read(spark, str(scratch / "t")).select("dt", column).collect()
    key = lambda r: (r[0], r[1] is None, r[1] or "")
    assert sorted(map(tuple, found), key=key) == sorted(
        (("" if i % 2 else "2025-01-01", text) for i, text in enumerate(ODD_TEXTS)), key=key)


@pytest.mark.parametrize("prefix", ["", "file://"])
@pytest.mark.parametrize("single", [False, True])
def test_stream_finds_a_file_or_a_folder(spark, scratch, prefix, single):
    spark.range(7).coalesce(1).write.parquet(str(scratch / "t.parquet"))
    path = next((scratch / "t.parquet").glob("part-*.parquet")) if single else scratch / "t.parquet"
    q = (table_stream(spark, f"{prefix}{path}", spark.range(1).schema).writeStream.format("parquet")
         .option("checkpointLocation", str(scratch / "c")).trigger(availableNow=True).start(str(scratch / "o")))
    q.awaitTermination()
    assert spark.read.parquet(str(scratch / "o")).count() == 7


def test_json_accepts_only_numbers_and_whole_objects(spark):
    schema = spark.createDataFrame([], "speed double").schema
    texts = ['{"speed": 1.5}', '{"speed": "NaN"}', '{"speed": "Infinity"}', '{"speed": 1} junk', '{"speed": 1} ']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.p and r.p.speed for r in df.select("i", parse_object(F.col("t"), schema).alias("p")).orderBy("i").collect()]
    assert found == [1.5, None, None, None, 1.0]


def test_short_history_gets_a_seasonal_model():
    y = np.sin(np.arange(150) * 2 * np.pi / 96) + np.random.default_rng(1).normal(0, 0.1, 150)
    assert np.isfinite(fit_css(y, SarimaOrder.of((1, 1, 1), (1, 1, 1, 96)))["sigma2"])
