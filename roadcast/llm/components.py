"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (smallest node reachable) for every node in ``links`` (``a``, ``b``).

    In turn, every node's larger neighbours and then its smaller ones are hooked
    to the smallest node nearby.  Paths shorten until each component is a star
    around its smallest node, in a number of steps that grows with the logarithm
    of the longest path.  Each step sums up neighbourhoods before it shuffles.
    """
    def oriented(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = materialize(oriented(links))
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = oriented(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = materialize(oriented(small.unionByName(least.select("a", F.col("m").alias("b")))))
        before, now = now, state(pairs)
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
