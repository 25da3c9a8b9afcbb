"""Remove long passages that an earlier document already holds.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Every such string (*window*) is a suffix cut to
``length`` bytes.  Batches of documents send sorted arrays of suffix
fingerprints to buckets.  A bucket keeps them in a family of *levels*: a new
array becomes a level, equal-sized levels merge into one of twice the size, and
a batch is matched by scanning its array along the levels.  (Fingerprint order
stands in for alphabetical order: both bring equal suffixes together.)

Not every suffix is sent.  All windows with the same smallest inner string of
``SEED`` bytes form a *segment*, about a dozen windows long, and equal windows
have equal smallest strings wherever they stand:

1. Smallest strings: which occur in more than one document?
2. Segments with such a string: which also start in an earlier document?  Those
   are repeats as a whole.  Only where one string has several different
   segments, which happens at the edges of copied passages,
3. the windows of the earliest copy of each segment are compared one by one.

Texts are UTF-8 bytes; null is empty.  Texts shorter than ``length`` are kept.
A null id counts as later than all others.  Rows with the same id do not repeat
each other.  Only ``doc_id`` and ``text`` are used.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadcast.llm import chunks as C
from roadcast.llm.words import BLOCK, mix, running_hash, span_hash

LENGTH = 50
SEED = 24
#: Smaller than for words: there is a fingerprint per byte, not per word.
CHUNK_BYTES = 4 << 20

REMOVED = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
_NO_ID = np.iinfo(np.int64).max
_SEEDS, _SEGMENTS, _WINDOWS = 1, 2, 3


class Levels:
    """Sorted fingerprint arrays of geometrically growing size, each entry with the smallest document id."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, ids: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(keys):
            older = self.levels.pop()
            keys, ids = earliest(np.concatenate([older[0], keys]), np.concatenate([older[1], ids]))
        self.levels.append((keys, ids))

    def scan(self, keys: np.ndarray) -> np.ndarray:
        """The smallest document id that holds each of the sorted ``keys``."""
        found = np.full(len(keys), _NO_ID)
        for level, ids in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            np.minimum(found, np.where(level[at] == keys, ids[at], _NO_ID), out=found)
        return found


def earliest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, each with its smallest id."""
    if not len(keys):
        return keys, ids
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.minimum.reduceat(ids[order], starts)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Segments:
    """The segments of a chunk: first window, number of windows, smallest inner string, own hash, document."""

    def __init__(self, chunk: C.Chunk, length: int):
        self.chunk, self.length = chunk, length
        data, bounds = chunk.data, chunk.bounds
        parts = [self._block(data, bounds, i, min(i + BLOCK, len(data) - length + 1))
                 for i in range(0, len(data) - length + 1, BLOCK)]
        self.first, self.windows, self.seed, self.own = (
            np.concatenate(x) if parts else np.zeros(0, t)
            for x, t in zip(zip(*parts) if parts else [()] * 4, (np.int64, np.int64, np.uint64, np.uint64)))
        ids = np.array([_NO_ID if x is None else x for x in chunk.ids], dtype=np.int64)
        self.doc = ids[np.searchsorted(bounds, self.first, side="right") - 1] if len(self.first) else np.zeros(0, np.int64)

    def _block(self, data, bounds, i, j):
        """Segments of the windows that start in ``i`` .. ``j`` - 1."""
        length, seed = self.length, min(SEED, self.length)
        part = data[i:j + length - 1]
        sums = running_hash(part)
        starts = np.arange(len(part) - seed + 1)
        least = _sliding_min(span_hash(sums, starts, starts + seed), length - seed + 1)
        # A window that runs over its document's end is none.
        step = np.zeros(j - i + 1, dtype=np.int32)
        near = slice(max(0, np.searchsorted(bounds, i) - 1), np.searchsorted(bounds, j + length) + 1)
        ends, begins = bounds[1:][near], bounds[:-1][near]
        n = min(len(ends), len(begins))
        np.add.at(step, np.clip(np.maximum(begins[:n], ends[:n] - length + 1) - i, 0, j - i), 1)
        np.add.at(step, np.clip(ends[:n] - i, 0, j - i), -1)
        whole = np.cumsum(step[:-1]) == 0
        new = np.ones(j - i, dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, j - i))
        first, windows = first[whole[first]], windows[whole[first]]
        # The smallest of many hashes is nearly always small; mixed, they spread over all buckets.
        return first + i, windows, mix(least[first]), span_hash(sums, first, first + windows + length - 1)

    def window_hashes(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of the segments ``which`` (their indices, in order), and each one's segment."""
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        at = 0
        while at < len(which):
            begin = self.first[which[at]]
            to = max(at + 1, int(np.searchsorted(self.first[which], begin + BLOCK)))
            some = which[at:to]
            counts = self.windows[some]
            places = np.repeat(self.first[some] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            sums = running_hash(self.chunk.data[begin:places[-1] + self.length])
            hashes.append(span_hash(sums, places - begin, places - begin + self.length))
            owners.append(np.repeat(some, counts))
            at = to
        return np.concatenate(hashes), np.concatenate(owners)


class Search:
    """What a chunk knows about its repeats after the replies that have come."""

    def __init__(self, chunk: C.Chunk, told: pa.Table | None, bits: int, length: int):
        self.segments, self.told, self.bits, self.number = Segments(chunk, length), told, bits, chunk.number

    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct smallest strings, each segment's among them, and whether two documents here share it."""
        s = self.segments
        keys, inverse = np.unique(s.seed, return_inverse=True)
        low, high = np.full(len(keys), _NO_ID), np.full(len(keys), np.iinfo(np.int64).min)
        np.minimum.at(low, inverse, s.doc)
        np.maximum.at(high, inverse, s.doc)
        return keys, inverse, low != high

    def shared(self) -> tuple[np.ndarray, ...]:
        """Segments whose smallest string other documents have too, distinct: seed, own hash, first id; and each one's."""
        s = self.segments
        keys, inverse, _ = self.seeds()
        which = np.flatnonzero(C.answers(self.told, _SEEDS, keys, self.bits)[inverse] > 0)
        order = which[np.lexsort((s.doc[which], s.own[which], s.seed[which]))]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (s.seed[order][1:] != s.seed[order][:-1]) | (s.own[order][1:] != s.own[order][:-1])
        return s.seed[order][new], s.own[order][new], s.doc[order][new], order, np.cumsum(new) - 1

    def unclear(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which segments are repeats as a whole, and the distinct windows of those to be compared one by one."""
        s = self.segments
        seed, _, first, order, distinct = self.shared()
        vals = C.answers(self.told, _SEGMENTS, seed, self.bits)[distinct]
        whole = np.zeros(len(s.first), dtype=bool)
        whole[order] = ((vals & np.uint64(1)) > 0) | (s.doc[order] > first[distinct])
        check = np.zeros(len(s.first), dtype=bool)
        check[order] = (vals & np.uint64(2)) > 0
        hashes, owners = s.window_hashes(np.flatnonzero(check & ~whole))
        return whole, hashes, owners

    def removed(self) -> np.ndarray:
        """A mark for every byte of the chunk that an earlier document's window covers."""
        s = self.segments
        whole, hashes, owners = self.unclear()
        keys, ids = earliest(hashes, s.doc[owners])
        at = np.searchsorted(keys, hashes)
        repeated = (C.answers(self.told, _WINDOWS, keys, self.bits)[at] > 0) | (s.doc[owners] > ids[at])
        within = np.arange(len(owners)) - np.searchsorted(owners, owners)
        starts = np.concatenate([s.first[whole], (s.first[owners] + within)[repeated]])
        ends = np.concatenate([(s.first + s.windows)[whole], (s.first[owners] + within)[repeated] + 1]) + s.length - 1
        cover = np.zeros(len(s.chunk.data) + 1, dtype=np.int32)
        np.add.at(cover, starts, 1)
        np.subtract.at(cover, ends, 1)
        return np.cumsum(cover, dtype=np.int32, out=cover)[:-1] > 0


def _answer_seeds(table: pa.Table) -> pa.Table:
    rows, at, keys, (several,) = C.gathered(table)
    _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    shared = (times > 1) | (np.bincount(inverse, several.astype(np.float64)) > 0)
    return C.replies(rows, at, shared[inverse])


def _in_levels(rows, at, keys, ids) -> np.ndarray:
    """Whether an earlier document has each key: batches enter the levels one by one, then all are scanned."""
    levels = Levels()
    for i, j in zip(at, at[1:]):
        levels.add(*earliest(keys[i:j], ids[i:j]))
    order = np.argsort(keys, kind="stable")
    earlier = np.empty(len(keys), dtype=bool)
    earlier[order] = levels.scan(keys[order]) < ids[order]
    return earlier


def _answer_segments(table: pa.Table) -> pa.Table:
    """1: an earlier document has the segment; 2: the smallest string has other segments too."""
    rows, at, seeds, (own, ids) = C.gathered(table)
    earlier = _in_levels(rows, at, own, ids.view(np.int64))
    order = np.lexsort((own, seeds))
    _, inverse = np.unique(seeds, return_inverse=True)
    differs = (np.diff(seeds[order]) == 0) & (np.diff(own[order]) != 0)
    mixed = np.bincount(inverse[order][1:], differs, inverse.max() + 1 if len(inverse) else 0) > 0
    return C.replies(rows, at, earlier + 2 * mixed[inverse])


def _answer_windows(table: pa.Table) -> pa.Table:
    rows, at, keys, (ids,) = C.gathered(table)
    return C.replies(rows, at, _in_levels(rows, at, keys, ids.view(np.int64)))


def _spans(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of runs of marked bytes in each document."""
    begins = marks.copy()
    begins[1:] &= ~marks[:-1]
    inner = bounds[:-1][bounds[:-1] < len(marks)]
    begins[inner] = marks[inner]
    return np.diff(np.append(0, np.cumsum(begins))[bounds])


def _searched(docs: DataFrame, length: int, with_rest: bool, schema: str | StructType,
              kept: Callable[[C.Chunk, np.ndarray], pa.Table]) -> DataFrame:
    """``kept`` of every chunk and the marks of its repeated bytes."""
    chunks, n_bytes = C.write_chunks(docs, "repeats-documents", chunk_bytes=CHUNK_BYTES, with_rest=with_rest)
    bits = C.bucket_bits(n_bytes)

    def ask_seeds(chunk):
        keys, _, several = Search(chunk, None, bits, length).seeds()
        yield C.pieces(chunk.number, _SEEDS, keys, bits, several)

    def ask_segments(chunk, told):
        seed, own, ids, *_ = Search(chunk, told, bits, length).shared()
        return pa.Table.from_batches([C.pieces(chunk.number, _SEGMENTS, seed, bits, own, ids.view(np.uint64))])

    def ask_windows(chunk, told):
        search = Search(chunk, told, bits, length)
        _, hashes, owners = search.unclear()
        keys, ids = earliest(hashes, search.segments.doc[owners])
        return pa.Table.from_batches([C.pieces(chunk.number, _WINDOWS, keys, bits, ids.view(np.uint64))])

    def answered(pieces: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
        return pieces.groupBy("bucket").applyInArrow(answer, C.REPLY)

    told = answered(C.ask(chunks, ask_seeds), _answer_seeds)
    for question, answer in ((ask_segments, _answer_segments), (ask_windows, _answer_windows)):
        told = told.unionByName(answered(C.with_replies(chunks, told, question, C.PIECE), answer))
    return C.with_replies(chunks, told, lambda chunk, replies: kept(chunk, Search(chunk, replies, bits, length).removed()), schema)


def _kept_texts(chunk: C.Chunk, marks: np.ndarray) -> list[bytes]:
    return [chunk.data[i:j][~marks[i:j]].tobytes() for i, j in zip(chunk.bounds, chunk.bounds[1:])]


def cut_chunk(chunk: C.Chunk, marks: np.ndarray, columns: list[str]) -> pa.Table:
    """A chunk's documents without their marked bytes; see ``cut_texts``."""
    texts = [x.decode(errors="ignore") for x in _kept_texts(chunk, marks)]
    cut = np.diff(np.append(0, np.cumsum(marks))[chunk.bounds]) > 0
    table = chunk.rest().append_column("text", pa.array(texts, pa.string()))
    return table.select(columns).filter(pa.array([bool(x.strip()) or not c for x, c in zip(texts, cut)], pa.bool_()))


def report_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What ``REMOVED`` says of every document of ``docs`` (``doc_id``, ``text``): how much goes, and a digest of the rest."""
    def kept(chunk, marks):
        texts, sizes = _kept_texts(chunk, marks), np.diff(chunk.bounds)
        return pa.Table.from_pydict({
            "doc_id": pa.array(chunk.ids, pa.int64()), "n_bytes": sizes,
            "n_removed": sizes - np.array([len(x) for x in texts], dtype=np.int64),
            "n_spans": _spans(marks, chunk.bounds).astype(np.int64),
            "kept_sha256": [sha256(x).hexdigest() for x in texts]})

    return _searched(docs, length, False, REMOVED, kept)


def cut_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with all columns, their texts without the repeated passages.

    A character that is cut through goes as a whole.  Documents of which only
    white space is left go; those that had nothing to cut stay as they are.
    """
    columns = docs.columns
    return _searched(docs, length, True, docs.schema, lambda chunk, marks: cut_chunk(chunk, marks, columns))
