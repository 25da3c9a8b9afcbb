"""The road catalog: active roads, one row per road for joins, and catalog free-flow speeds.

The catalog is a CSV kept by hand, so every value is text that may carry
spaces, tabs or junk.  It is a dimension table (one row per road); Spark decides by its
size how to join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcast.functions.schemas import CATALOG_TEXT_COLUMNS
from roadcast.functions.text import lenient_decimal, strip_or_empty, strip_ws


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog CSV (UTF-8, optional byte-order mark) with every column as text."""
    df = (spark.read.option("header", True).option("encoding", "UTF-8")
          .option("inferSchema", False).csv(path))
    return df.toDF(*[c.lstrip("\ufeff").strip() for c in df.columns])


def active_roads(catalog: DataFrame) -> DataFrame:
    """Active catalog rows with trimmed text and a leniently parsed free-flow speed.

    A row is active when its trimmed ``is_active`` is '1'; a null or blank value
    is inactive, and a catalog without the column counts every row as active.
    Text columns are trimmed with null read as ''.  Repeated rows are kept.
    """
    cols = set(catalog.columns)
    active = (strip_ws(F.col("is_active")) == "1") if "is_active" in cols else F.lit(True)
    out = [strip_or_empty(F.col(c)).alias(c) if c in cols else F.lit("").alias(c) for c in CATALOG_TEXT_COLUMNS]
    ff = (lenient_decimal(F.col("free_flow_speed").cast("string")) if "free_flow_speed" in cols
          else F.lit(None).cast("double"))
    return catalog.filter(F.coalesce(active, F.lit(False))).select(*out, ff.alias("free_flow_speed"))


def road_lookup(catalog: DataFrame) -> DataFrame:
    """One active, named road per id, for attaching catalog attributes to requests.

    An id listed more than once keeps the row with the greatest free-flow speed
    (null lowest), then the smallest name and the smallest other attributes.
    """
    roads = active_roads(catalog).filter(F.col("road_name") != "")
    w = Window.partitionBy("road_id").orderBy(F.col("free_flow_speed").desc_nulls_last(), F.col("road_name").asc(),
                                                *[c for c in CATALOG_TEXT_COLUMNS if c not in ("road_id", "road_name")])
    return (roads.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank"))


def catalog_free_flow(catalog: DataFrame) -> DataFrame:
    """Greatest positive free-flow speed per trimmed road id over all rows, active or not."""
    ff = lenient_decimal(F.col("free_flow_speed").cast("string"))
    return (catalog.select(strip_ws(F.col("road_id")).alias("road_id"), ff.alias("ff"))
            .filter(F.col("road_id").isNotNull() & (F.col("ff") > 0))
            .groupBy("road_id").agg(F.max("ff").alias("catalog_free_flow")))
