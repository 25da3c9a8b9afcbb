"""A stored index of passages, so that new documents are matched without reading old ones again.

``PassageIndex`` holds the fingerprint of every window of ``length`` bytes of all
documents added so far, each with the smallest id that has it, in *levels*: sorted
tables that hold 1, 2, 4, ... batches.  A new batch becomes a level; levels of
equal size merge into one of twice the size, so a window is rewritten only
log2(batches) times.  A batch is scanned along all levels, its own among them.

An index is a small value that names its tables.  ``add`` returns the next one and
leaves the old one usable, so a batch that failed is simply added to the old one
again.  Tables that no index in use names can be deleted.

Added in order of id, batches lose exactly what ``repeats.cut_texts`` would take
from all of them together.  A document never loses what only later ids have.
Nulls, short texts and repeated ids are treated as there.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadcast.llm import chunks as C
from roadcast.llm.repeats import CHUNK_BYTES, LENGTH, Segments, cut_chunk, earliest
from roadcast.session import scratch_path

LEVEL = "bucket bigint, keys binary, ids binary"
_LEVEL_ARROW = pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary())])
_KIND = 1


class Windows:
    """All windows of a chunk: where they start, and the distinct ones with their smallest document id."""

    def __init__(self, chunk: C.Chunk, length: int):
        found = Segments(chunk, length)
        hashes, owners = found.window_hashes(np.arange(len(found.first)))
        self.length, self.n_bytes, self.doc = length, len(chunk.data), found.doc[owners]
        self.starts = found.first[owners] + np.arange(len(owners)) - np.searchsorted(owners, owners)
        self.keys, self.ids = earliest(hashes, self.doc)
        self.at = np.searchsorted(self.keys, hashes)

    def covered(self, earlier: np.ndarray) -> np.ndarray:
        """A mark for every byte in a window that an earlier document has, here or (``earlier``, by key) elsewhere."""
        begins = np.zeros(self.n_bytes + self.length, dtype=np.int64)
        begins[self.starts[earlier[self.at] | (self.doc > self.ids[self.at])] + self.length] = 1
        begun = np.cumsum(begins)
        # Entry i + length counts the windows that start at byte i or before.
        return begun[self.length:] > begun[:self.n_bytes]


def _arrays(levels: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    keys = [C.unpack_sorted(x) for x in levels["keys"].to_pylist()]
    return [(k, C.unpack(x, len(k)).view(np.int64)) for k, x in zip(keys, levels["ids"].to_pylist())]


def _merged(pieces: pa.Table, levels: pa.Table) -> pa.Table:
    """One sorted array of a bucket's new windows and those of the levels that merge with them."""
    parts, bucket = _arrays(levels), (pieces if pieces.num_rows else levels)["bucket"][0].as_py()
    if pieces.num_rows:
        _, _, keys, (ids,) = C.gathered(pieces)
        parts.append((keys, ids.view(np.int64)))
    keys, ids = earliest(*(np.concatenate(x) for x in zip(*parts)))
    return pa.Table.from_pylist([{"bucket": bucket, "keys": C.pack_sorted(keys), "ids": C.pack(ids.view(np.uint64))}], _LEVEL_ARROW)


def _scanned(pieces: pa.Table, levels: pa.Table) -> pa.Table:
    """For each window that a chunk asks about: does a document with a smaller id have it?"""
    if not pieces.num_rows:
        return C.REPLY_ARROW.empty_table()
    rows, at, keys, (ids,) = C.gathered(pieces)
    earlier = np.zeros(len(keys), dtype=bool)
    for level, first in _arrays(levels):
        place = np.minimum(np.searchsorted(level, keys), len(level) - 1)
        earlier |= (level[place] == keys) & (first[place] < ids.view(np.int64))
    return C.replies(rows, at, earlier)


@dataclass(frozen=True)
class PassageIndex:
    """``levels`` names each table with its number of batches, largest first.

    ``bits`` leading bits of a fingerprint name its bucket.  One task holds one
    bucket, 16 bytes for each distinct window, so choose them for the text that
    the index is to hold: 2 ** bits buckets of about 12 MB of text each.
    """

    levels: tuple[tuple[int, str], ...] = ()
    length: int = LENGTH
    bits: int = 8

    def add(self, docs: DataFrame) -> tuple[DataFrame, PassageIndex]:
        """``docs`` without the passages that earlier documents have, and the index with these documents too."""
        spark, length, bits, columns = docs.sparkSession, self.length, self.bits, docs.columns
        chunks, _ = C.write_chunks(docs, "indexed-documents", chunk_bytes=CHUNK_BYTES, with_rest=True)

        def windows_of(chunk):
            found = Windows(chunk, length)
            yield C.pieces(chunk.number, _KIND, found.keys, bits, found.ids.view(np.uint64))

        def stored(levels):
            paths = [path for _, path in levels]
            return (spark.read.schema(LEVEL).parquet(*paths) if paths else spark.createDataFrame([], LEVEL)).groupBy("bucket")

        pieces = C.ask(chunks, windows_of).groupBy("bucket")
        kept, size = self.levels, 1
        while kept and kept[-1][0] == size:
            kept, size = kept[:-1], 2 * size
        path = scratch_path(spark, "passage-level")
        pieces.cogroup(stored(self.levels[len(kept):])).applyInArrow(_merged, LEVEL).write.parquet(path)
        index = replace(self, levels=(*kept, (size, path)))

        def cut(chunk, told):
            found = Windows(chunk, length)
            return cut_chunk(chunk, found.covered(C.answers(told, _KIND, found.keys, bits) > 0), columns)

        told = pieces.cogroup(stored(index.levels)).applyInArrow(_scanned, C.REPLY)
        return C.with_replies(chunks, told, cut, docs.schema), index
