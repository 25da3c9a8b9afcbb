"""Group documents whose sets of word shingles are nearly the same.

Each document gets a min-max signature: one hash function per pair of values,
the smallest and the largest hash of its set.  ``BANDS`` bands of ``ROWS`` values
bring similar documents together: at similarity 0.8 a pair meets in no band five
times in a million.  Meeting documents are then compared on their full sets.

Documents with equal sets count as one from the start.  A bucket of many
documents is not compared pair by pair: each is compared with the bucket's
*hub*, of which a group has several in its different bands, and what that links
is one component.  Members still outside the bucket's largest component are then
searched in it, and compared with each other.  So no link that joins two
components is lost, and a large group costs a few comparisons per member.

A document with fewer words than a shingle has its whole sequence as one.  Null
texts and texts without words are linked with nothing.  Rows with the same id are
one document; rows without an id are alone.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.chunks import pack_sorted, unpack_sorted
from roadcast.llm.components import connected_components
from roadcast.llm.words import mix, slices, words
from roadcast.session import materialize, scratch_path

BANDS, ROWS = 40, 6
SIMILARITY = 80  # per cent
HUBS = 8
#: Documents of a component that one task compares with others.
BLOCK = 2000

SKETCH = "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>"
_SKETCH_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()),
                           ("bands", pa.list_(pa.int64()))])
_STEP = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = mix(np.arange(1, BANDS * ROWS // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    found, at = words(texts)
    joined = found.copy()
    for k in range(1, width):
        joined[:-k] = mix(joined[:-k] * _STEP + found[k:])
    sets = []
    for i, j in zip(at[:-1].tolist(), at[1:].tolist()):
        if j - i >= width:
            sets.append(np.unique(joined[i:j - width + 1]))
        else:
            code = np.full(min(1, j - i), j - i, dtype=np.uint64)
            for word in found[i:j]:
                code = mix(code * _STEP + word)
            sets.append(code)
    return sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` keys per (non-empty) set, from its smallest and largest hash under each function."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    members = np.concatenate(sets)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), 1))
    for i, factor in enumerate(_FACTORS):
        band = i // (ROWS // 2)
        hashed = members * factor
        hashed ^= hashed >> np.uint64(32)
        for pick in (np.minimum, np.maximum):
            keys[:, band] = mix(keys[:, band] * _STEP + pick.reduceat(hashed, starts))
    return keys.view(np.int64)


def _sketches(batches, width: int):
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            sets = shingle_sets(part.column("text"), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            if full:
                for i, row in zip(full, band_keys([sets[i] for i in full])):
                    bands[i] = row
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": [len(s) for s in sets], "bands": bands,
                "same": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]},
                schema=_SKETCH_ARROW)


def _similar(pairs: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    def compare(batches):
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("one"), batch.column("two")):
                one, two = unpack_sorted(one.as_py()), unpack_sorted(two.as_py())
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * both >= per_cent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (sets.select(F.col("doc_id").alias(k), F.col("members").alias(v)) for k, v in (("a", "one"), ("b", "two")))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(compare, "a bigint, b bigint")


def _between(held: DataFrame, asking: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """Links from ``asking`` to ``held`` documents with the same ``place`` but another ``component``.

    Each asking document gets one link to every component that it has any with.
    Both sides come in blocks of about ``BLOCK`` documents, and a block's sets are
    searched through one index of their shingles, so no pair becomes a row.
    """
    counts = (held.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
              .join(asking.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).alias("m")), "place"))

    def dealt(df: DataFrame, own: str, own_n: str, other: str, other_n: str):
        blocks = df.join(counts, "place").join(sets, "doc_id").select(
            "place", F.pmod(F.xxhash64("doc_id"), F.col(own_n)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_n) - 1)).alias(other), "doc_id", "component", "members")
        # New aliases, since both sides stem from the same tables.
        return blocks.select(*[F.col(c).alias(c) for c in ("place", "i", "j", "doc_id", "component", "members")]).groupBy("place", "i", "j")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = _first_links(left, right, per_cent) if left.num_rows and right.num_rows else []
        return pa.Table.from_pydict({"a": [min(p) for p in pairs], "b": [max(p) for p in pairs]},
                                    schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return (dealt(held, "i", "n", "j", "m").cogroup(dealt(asking, "j", "m", "i", "n"))
            .applyInArrow(search, "a bigint, b bigint"))


def _first_links(held: pa.Table, asking: pa.Table, per_cent: int) -> list[tuple[int, int]]:
    ids, labels = held["doc_id"].to_numpy(), held["component"].to_numpy()
    sets = [unpack_sorted(x.as_py()) for x in held["members"]]
    sizes = np.array([len(x) for x in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    links = []
    for doc, label, packed in zip(*(asking[c].to_pylist() for c in ("doc_id", "component", "members"))):
        own = unpack_sorted(packed)
        low, high = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        both = np.bincount(np.concatenate([owner[i:j] for i, j in zip(low, high)]), minlength=len(sets))
        near = np.flatnonzero((100 * both >= per_cent * (sizes + len(own) - both)) & (labels != label))
        links.extend((doc, int(ids[near[k]])) for k in np.unique(labels[near], return_index=True)[1])
    return links


def _pair(x: str, y: str):
    return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")


def group(docs: DataFrame, width: int = 5, per_cent: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept`` for every row of ``docs``."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = scratch_path(spark, "near-copies")
    texts.mapInArrow(lambda batches: _sketches(batches, width), SKETCH).write.parquet(f"{path}/sketches")
    sketches = spark.read.schema(SKETCH).parquet(f"{path}/sketches")

    full = sketches.filter("same is not null and doc_id is not null")
    distinct = full.groupBy("same").agg(F.min("doc_id").alias("first"))
    firsts = full.join(distinct.select("same", F.col("first").alias("doc_id")), ["same", "doc_id"], "left_semi")
    bands = firsts.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("member"), F.posexplode("bands").alias("band", "bucket"))
    order = F.xxhash64("member", F.col("band") % HUBS)
    hubs = (bands.groupBy("bucket").agg(F.min_by("member", order).alias("hub"), F.count("*").alias("n"))
            .filter("n > 1").drop("n"))
    # Everything below concerns only documents that meet another one.
    met = materialize(bands.join(hubs, "bucket").select("bucket", "member", "hub"))
    checked = met.filter("member != hub").select(*_pair("member", "hub")).distinct()

    wanted = met.select(F.col("member").alias("doc_id")).distinct()

    def members(batches):
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                packed = [pack_sorted(s) for s in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "members"])

    (texts.join(wanted, "doc_id", "left_semi").mapInArrow(members, "doc_id bigint, members binary")
     .dropDuplicates(["doc_id"]).write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")

    links = materialize(_similar(checked, sets, per_cent))
    found = connected_components(links)
    placed = (met.join(found.withColumnRenamed("node", "member"), "member", "left")
              .select("bucket", "member", F.coalesce("component", "member").alias("component")))
    main = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
            .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("several"))
            .filter("several > 1").drop("several"))
    others = materialize(placed.join(main, "bucket").filter("component != main"))

    # Members outside a bucket's main component look for a link into it.  If that is one document, they may have met it.
    asking = others.select(F.col("member").alias("doc_id"), "component", F.col("main").alias("place")).distinct()
    several = found.select(F.col("component").alias("place")).distinct().withColumn("several", F.lit(True))
    met_it = checked.unionByName(checked.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("doc_id", "place")
    asking = asking.join(several, "place", "left")
    asking = asking.filter("several").unionByName(asking.filter("several is null").join(met_it, ["doc_id", "place"], "left_anti"))
    places = asking.select("place").distinct()
    held = places.join(found.select(F.col("node").alias("doc_id"), "component", F.col("component").alias("place")), "place", "left")
    held = held.select("place", *[F.coalesce(c, "place").alias(c) for c in ("doc_id", "component")])
    more = materialize(_between(held, asking.drop("several"), sets, per_cent))
    if not more.isEmpty():
        links = materialize(links.unionByName(more))
        found = connected_components(links)

    # They have not met each other yet.
    others = (others.select(F.col("bucket").alias("place"), F.col("member").alias("doc_id"))
              .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    apart = others.groupBy("place").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("place")
    others = materialize(others.join(apart, "place", "left_semi"))
    more = materialize(_between(others, others, sets, per_cent))
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    named = distinct.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "same", F.coalesce("component", "first").alias("component_id"))
    return (sketches.join(named, "same", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
