"""Row-multiset comparison of a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["road_catalog", "landed_payloads", "traffic_messages", "weather_messages", "minute_speed_log"]


def duck(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame, digits: int = 9):
    cols = [F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd HH:mm:ss").alias(f.name)
            if f.dataType.typeName() in ("timestamp", "timestamp_ntz") else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    return [tuple(_norm(v, digits) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, digits: int = 9):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con, sql: str, digits: int = 9):
    names, expected = duck_rows(con, sql, digits)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df, digits)
    cg, ce = Counter(got), Counter(expected)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
