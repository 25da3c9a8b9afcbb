"""Join documents whose sets of word shingles overlap, through a matrix of tokens and groups.

Comparing a document with every other one is out of reach, so similar documents
are put into *groups*, and each group keeps the union of its members' shingles.
A document can only be similar to a member if it shares enough with the union:

1. Documents with equal sets count as one.
2. Min-max signatures place similar documents in common buckets.  A document's
   group is named after the smallest id in any of its buckets, its *leader*.
   (A pair at similarity 0.85 shares no bucket six times in a thousand million.)
3. Each document is compared with its leader.  That settles most copies.
4. The matrix is stored: one row for each block of a group, with the union of
   its shingles and the members' own sets.
5. A document looks up the groups that it shares buckets with.  Those whose
   union holds too few of its shingles stay closed.  In the others it is compared
   with every member.  Where both sides already belong to the main component of
   their groups, there is nothing left to find.

Blocks bound what one task holds, however large a group is.  No pair of one
group becomes a row; a document reports one link to each component it finds.

A document with fewer words than a shingle has its whole sequence as one.  Null
texts and texts without words are linked with nothing.  Rows with the same id are
one document, taken to have the same text; rows without an id are alone.  Other
columns are ignored.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.chunks import pack_sorted, unpack_sorted
from roadcast.llm.components import connected_components
from roadcast.llm.near_copies import band_keys, shingle_sets
from roadcast.llm.words import slices
from roadcast.session import materialize, scratch_path

WIDTH, SIMILARITY = 5, 80  # words of a shingle, per cent
#: Shingles that a block of members, or of documents looking them up, holds at most (but one document at least).
BLOCK_SHINGLES = 500_000

SKETCH = "doc_id bigint, n_shingles bigint, same binary, bands array<bigint>"
SETS = "doc_id bigint, size bigint, shingles binary"
MATRIX = "place bigint, block bigint, shared binary, ids array<bigint>, components array<bigint>, members array<binary>"
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_SLICE = 1 << 20


def _sketches(batches, width: int):
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            sets = shingle_sets(part.column("text"), width)
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full)) if full else iter(())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "same": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))})


def _shingles(batches, width: int):
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            sets = shingle_sets(part.column("text"), width)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "size": pa.array([len(s) for s in sets], pa.int64()),
                "shingles": pa.array([pack_sorted(s) for s in sets], pa.binary())})


def _row(table: pa.Table) -> pa.Table:
    """A block of a group as one row of the matrix."""
    sets = [unpack_sorted(x.as_py()) for x in table["shingles"]]
    return pa.Table.from_pydict({
        "place": table["place"][:1], "block": table["block"][:1],
        "shared": pa.array([pack_sorted(np.unique(np.concatenate(sets)))], pa.binary()),
        **{k: pa.array([table[c].to_pylist()], t) for k, c, t in (
            ("ids", "doc_id", pa.list_(pa.int64())), ("components", "component", pa.list_(pa.int64())),
            ("members", "shingles", pa.list_(pa.binary())))}})


class Block:
    """A row of the matrix; its members' sets are unpacked when it is opened."""

    def __init__(self, row: dict):
        self.row, self.shared, self.index = row, unpack_sorted(row["shared"]), None

    def bound(self, own: np.ndarray) -> int:
        """How many of the sorted shingles ``own`` any member has."""
        at = np.minimum(np.searchsorted(self.shared, own), len(self.shared) - 1)
        return int((self.shared[at] == own).sum())

    def open(self) -> tuple[np.ndarray, ...]:
        if self.index is None:
            sets = [unpack_sorted(x) for x in self.row["members"]]
            sizes = np.array([len(s) for s in sets])
            shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles, kind="stable")
            bounds = np.append(np.searchsorted(shingles[order], self.shared), len(shingles))
            self.index = owner[order], bounds, sizes, np.array(self.row["ids"]), np.array(self.row["components"])
        return self.index

    def links(self, doc: int, component: int, own: np.ndarray, per_cent: int) -> list[int]:
        """One similar member of every component but the document's own."""
        if 100 * self.bound(own) < per_cent * len(own):
            return []
        owner, bounds, sizes, ids, components = self.open()
        at = np.searchsorted(self.shared, own)
        at = at[self.shared[np.minimum(at, len(self.shared) - 1)] == own]
        lengths = bounds[at + 1] - bounds[at]
        places = np.repeat(bounds[at] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(owner[places], minlength=len(sizes))
        near = np.flatnonzero((100 * both >= per_cent * (sizes + len(own) - both)) & (components != component))
        return ids[near[np.unique(components[near], return_index=True)[1]]].tolist()


def _blocks(df: DataFrame, name: str) -> DataFrame:
    """For every ``place``, the number of blocks that its shingles make."""
    return df.groupBy("place").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias(name))


def _look_up(held: DataFrame, asking: DataFrame, sets: DataFrame, per_cent: int, path: str) -> DataFrame:
    """Links from ``asking`` to ``held`` documents of the same ``place`` and another ``component`` (both: ``place``, ``doc_id``, ``component``)."""
    spark = held.sparkSession
    held, asking = held.join(sets, "doc_id"), asking.join(sets, "doc_id")
    counts = _blocks(held, "n")
    (held.join(counts, "place").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n")))
     .select("place", "block", "doc_id", "component", "shingles")
     .repartition("place", "block")  # else the blocks of a group would stay in the task of the join
     .groupBy("place", "block").applyInArrow(_row, MATRIX)
     .write.parquet(path))
    parts = _blocks(asking, "parts")
    matrix = (spark.read.schema(MATRIX).parquet(path).join(parts, "place")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts"))
    dealt = (asking.join(counts, "place").join(parts, "place")
             .select("place", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("block"),
                     F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"), "doc_id", "component", "shingles"))

    def search(blocks: pa.Table, docs: pa.Table) -> pa.Table:
        pairs = []
        for row in blocks.to_pylist():
            block = Block(row)
            for doc, component, packed in zip(*(docs[c] for c in ("doc_id", "component", "shingles"))):
                doc = doc.as_py()
                pairs.extend((doc, other) for other in block.links(doc, component.as_py(), unpack_sorted(packed.as_py()), per_cent))
        return pa.Table.from_pydict({"a": [a for a, _ in pairs], "b": [b for _, b in pairs]}, schema=_LINKS)

    keys = ("place", "block", "part")
    return matrix.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(search, "a bigint, b bigint")


def _labelled(df: DataFrame, found: DataFrame) -> DataFrame:
    """``df`` with the ``component`` of each ``doc_id``: itself, if it has no link."""
    return df.join(found.toDF("doc_id", "found"), "doc_id", "left").withColumn("component", F.coalesce("found", "doc_id")).drop("found")


def join(docs: DataFrame, width: int = WIDTH, per_cent: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row of ``docs``."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "token-groups")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(lambda batches: _sketches(batches, width), SKETCH).write.parquet(f"{path}/sketches")
    sketches = spark.read.schema(SKETCH).parquet(f"{path}/sketches")

    full = sketches.filter("same is not null and doc_id is not null")
    distinct = full.groupBy("same").agg(F.min("doc_id").alias("first"))
    firsts = full.join(distinct.select("same", F.col("first").alias("doc_id")), ["same", "doc_id"], "left_semi")
    placed = firsts.dropDuplicates(["doc_id"]).select("doc_id", F.posexplode("bands").alias("band", "bucket")).drop("band")
    leaders = placed.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    met = materialize(placed.join(leaders, "bucket"))
    # Everything below concerns only documents that share a bucket with another one.
    groups = materialize(met.groupBy("doc_id").agg(F.min("leader").alias("place")))
    (texts.join(groups.select("doc_id"), "doc_id", "left_semi").mapInArrow(lambda batches: _shingles(batches, width), SETS)
     .dropDuplicates(["doc_id"]).write.parquet(f"{path}/sets"))
    sets = spark.read.schema(SETS).parquet(f"{path}/sets")

    alone = groups.withColumn("component", F.col("doc_id"))
    first = groups.select("place").distinct().select("place", F.col("place").alias("doc_id"), F.col("place").alias("component"))
    links = materialize(_look_up(first, alone.filter("doc_id != place"), sets, per_cent, f"{path}/leaders"))
    found = connected_components(links)

    members = materialize(_labelled(groups, found))
    main = (members.groupBy("place", "component").agg(F.count("*").alias("n"))
            .groupBy("place").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    members = members.join(main, "place").withColumn("central", F.expr("component = main")).drop("main")
    buckets = met.select("bucket", "doc_id").join(members, "doc_id")
    unsettled = buckets.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("bucket")
    buckets = materialize(buckets.join(unsettled, "bucket", "left_semi"))
    nearby = buckets.select("bucket", F.col("place").alias("other")).distinct().join(main.toDF("other", "main"), "other")
    asking = (buckets.join(nearby, "bucket").filter("not (central and component = main)")
              .select(F.col("other").alias("place"), "doc_id", "component").distinct())
    asking = materialize(asking)
    held = members.drop("central").join(asking.select("place").distinct(), "place", "left_semi")
    more = materialize(_look_up(held.select("place", "doc_id", "component"), asking, sets, per_cent, f"{path}/matrix"))
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    named = distinct.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "same", F.coalesce("component", "first").alias("component_id"))
    return sketches.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
