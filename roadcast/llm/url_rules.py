"""Allow or block urls by host and path rules.

A rule fits its host and all subdomains, for paths that start with its path;
the longest rule wins, then the one with more host labels.  Of two rules for the
same host and path, blocking wins.

Hosts are written backwards (``com.example.www``), so a rule covers one interval
of sorted paths below each backward host, and intervals nest or are apart.  Urls
and interval ends are merged in one sorted sweep per host: entering an interval
puts its rule on top, leaving it brings back the rule around it.  Urls of one
host are dealt to ``salts`` sweeps, each with all of the host's rules.

A null url, or one without ``://``, has an empty host and path and gets the
default verdict.  Rows repeat freely; only ``page_id`` and ``url`` are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64
_PAGE = ["page_id", "host", "path"]


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, "\\.", -1))


def rule_edges(rules: DataFrame) -> DataFrame:
    """Where the rule in force changes along each host's sorted paths.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows with a null are ignored.
    """
    own = (rules.dropna(subset=["host", "path", "verdict"])
           .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
           .select(F.concat_ws(".", _labels(F.col("host"))).alias("place"), "path",
                   F.struct((F.length("host") + F.length("path")).alias("size"), F.size(_labels(F.col("host"))).alias("labels"),
                            F.concat("host", "path").alias("rule"), "verdict").alias("top")))
    outer = own.select("place", F.col("path").alias("prefix"), F.col("top").alias("around"))
    inside = own.filter(F.length("path") > 0).select("place", "path", F.explode(
        F.transform(F.sequence(F.lit(0), F.length("path") - 1), lambda n: F.substring("path", F.lit(1), n))).alias("prefix"))
    around = (inside.join(outer, ["place", "prefix"]).groupBy("place", "path")
              .agg(F.max_by("around", F.length("prefix")).alias("around")))
    none = F.struct(*[F.lit(None).cast(t).alias(n) for n, t in
                      (("size", "int"), ("labels", "int"), ("rule", "string"), ("verdict", "string"))])
    # No text holds the byte FF, so it sorts after everything that begins with the path.
    leave = F.concat(F.col("path").cast("binary"), F.lit(b"\xff"))
    return own.join(around, ["place", "path"], "left").select("place", F.explode(F.array(
        F.struct(F.col("path").cast("binary").alias("at"), F.col("top")),
        F.struct(leave.alias("at"), F.coalesce("around", none).alias("top")))).alias("edge")).select("place", "edge.*")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", salts: int = SALTS) -> DataFrame:
    """``page_id``, ``host``, ``path``, the winning ``rule`` (or null) and the ``verdict`` of every page."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = _labels(F.col("host"))
    urls = urls.select(*_PAGE, F.pmod(F.xxhash64(*_PAGE), F.lit(salts)).alias("salt"), F.posexplode(
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, 1, n)))
    ).alias("level", "place"))
    edges = rule_edges(rules)
    salt = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint")))
    events = (urls.withColumn("at", F.col("path").cast("binary")).withColumn("is_url", F.lit(True))
              .unionByName(edges.withColumn("salt", salt).withColumn("is_url", F.lit(False)), allowMissingColumns=True))
    sweep = Window.partitionBy("place", "salt").orderBy("at", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("top", F.last("top", ignorenulls=True).over(sweep)).filter("is_url")
    best = swept.groupBy(*_PAGE).agg(
        F.max(F.when(F.col("top.rule").isNotNull(), F.col("top"))).alias("top"),
        F.count_if(F.col("level") == 0).cast("int").alias("times"))
    return best.select(*_PAGE, F.col("top.rule").alias("rule"),
                       F.coalesce("top.verdict", F.lit(default)).alias("verdict"),
                       F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("_")).drop("_")
