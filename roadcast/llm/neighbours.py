"""Nearest neighbours by cosine, found by counting collisions along random lines.

Vectors are scaled to length one and projected on ``LINES`` random lines, each
kept as one sorted array.  A query opens a window around its own place on every
line and counts in how many windows each vector lies.  Vectors within distance R
lie in a window of half width R on about two thirds of the lines, so those above
the threshold are compared exactly.  Windows widen step by step (virtual
rehashing: no table is built for any width) until the k-th nearest found is no
farther than R, or all vectors are in.

Vectors and queries are dealt to blocks of bounded size, each block of queries
meets each block of vectors once, and only a block's best ``k`` go on.

Null and zero vectors, and those with a null or non-finite component, take no part.
Vectors are compared with those of their own length only.  Rows repeating an id
count as one candidate, the nearest.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
THRESHOLD = 0.55
#: Half widths of the windows, as distances between unit vectors; the last holds everything.
WIDTHS = tuple(0.1 * 1.25 ** i for i in range(14)) + (np.inf,)
BLOCK_VECTORS, BLOCK_QUERIES = 10_000, 2_000

FOUND = "query_id bigint, vec_id bigint, score double"
_FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


class Lines:
    """A block of vectors and their ids, sorted along random lines."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.ids, self.repeated = ids, len(np.unique(ids)) < len(ids)
        self.vectors, self.norms = vectors, np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = np.random.default_rng(17).standard_normal((vectors.shape[1], LINES))
        places = (vectors / self.norms[:, None]) @ self.directions
        self.order = np.ascontiguousarray(places.argsort(axis=0).T)
        self.places = np.take_along_axis(places.T, self.order, axis=1)

    def search(self, queries: np.ndarray, skip: list[np.ndarray], k: int):
        """For each query, the indices and cosines of about ``k`` nearest vectors, without those to skip."""
        norms = np.sqrt((queries * queries).sum(axis=1))
        centres = (queries / norms[:, None]) @ self.directions
        edges = np.stack([[np.searchsorted(line, centres[:, i] - w) for w in WIDTHS] +
                          [np.searchsorted(line, centres[:, i] + w, side="right") for w in WIDTHS]
                          for i, line in enumerate(self.places)])
        low, high = edges[:, :len(WIDTHS)], edges[:, len(WIDTHS):]
        for q, query in enumerate(queries):
            yield self._nearest(query, norms[q], low[:, :, q], high[:, :, q], skip[q], k)

    def _nearest(self, query, norm, low, high, skip, k):
        n = len(self.vectors)
        count, seen = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
        seen[skip] = True
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        a = b = low[:, 0]
        for step, width in enumerate(WIDTHS):
            # Only what the wider window adds on either side is counted.
            new = [x for line, i, j, m, o in zip(self.order, low[:, step], a, b, high[:, step]) for x in (line[i:j], line[m:o])]
            count += np.bincount(np.concatenate(new), minlength=n)
            a, b = low[:, step], high[:, step]
            near = np.flatnonzero((count >= THRESHOLD * LINES) & ~seen)
            seen[near] = True
            found = np.append(found, near)
            scores = np.append(scores, (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * norm))
            if self.repeated:
                found, scores = self._merged(found, scores)
            if len(found) >= k:
                best = np.argpartition(-scores, k - 1)[:k]
                if 2 - 2 * scores[best].min() <= width * width:
                    break
        keep = scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
        return found[keep], scores[keep]

    def _merged(self, found: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each id once, with its best score."""
        order = np.argsort(-scores, kind="stable")
        best = order[np.unique(self.ids[found[order]], return_index=True)[1]]
        return found[best], scores[best]


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest ``vectors`` of each of ``queries``.

    Both have ``vec_id`` and ``embedding``; a vector with the query's own id is left out.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
                         ).filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())

    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    blocks, parts = -(-vectors.count() // BLOCK_VECTORS), -(-queries.count() // BLOCK_QUERIES)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other."""
        return df.select(F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).alias(own),
                         F.explode(F.sequence(*(F.lit(i).cast("bigint") for i in (0, max(1, m) - 1)))).alias(other), "vec_id", "embedding")

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND_ARROW.empty_table()
        ids, asked = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        own = np.argsort(ids, kind="stable")
        first, last = (np.searchsorted(ids[own], asked, side=s) for s in ("left", "right"))
        hits = list(Lines(_matrix(left["embedding"]), ids).search(
            _matrix(right["embedding"]), [own[i:j] for i, j in zip(first, last)], k))
        return pa.Table.from_pydict({
            "query_id": np.repeat(asked, [len(i) for i, _ in hits]), "vec_id": ids[np.concatenate([i for i, _ in hits])],
            "score": np.concatenate([s for _, s in hits])}, schema=_FOUND_ARROW)

    keys = ["length", "block", "part"]
    found = (dealt(vectors, "block", blocks, "part", parts).groupBy(*keys)
             .cogroup(dealt(queries, "part", parts, "block", blocks).select("length", "block", "part", "vec_id", "embedding").groupBy(*keys))
             .applyInArrow(meet, FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank)
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
