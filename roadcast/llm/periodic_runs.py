"""Find stretches of text that repeat with a period, and collapse each to one period.

A *run* is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are the same) that covers it at least twice and that no neighbouring word
extends.  Every run holds a *Lyndon root*: a word sequence of length ``q`` that is
the longest Lyndon word at its place, under an order of the words or under the
reverse order.  So three steps find all runs:

1. Group the suffixes as the first phase of Baier's suffix sorting does.  When a
   group is final, its suffixes' longest Lyndon prefix is known.  No suffix array
   is needed.
2. Do the same with the order of the words reversed.
3. Extend each such root to both sides as far as its period holds.

A run of ``shortest`` words repeats a sequence of half as many within its
document.  Only stretches covered by such repeated sequences enter the grouping;
ordinary prose has few.

Words are runs of anything but ASCII white space, compared by 64-bit hash, case
included.  Null and empty texts have no words.  Rows are handled one by one, so
repeated rows and null ids pass through.  Memory grows with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.words import NOT_SPACE, mix, powers, slices, text_bytes, word_hashes, word_spans

SHORTEST = 12
#: Text bytes handled at once.
SLICE_BYTES = 1 << 20

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``ranks``; 0 at places of rank 0.

    Rank 0 separates sequences.  Groups are taken from the highest to the lowest.
    Each member of the current group hands its Lyndon word to the nearest suffix
    on its left that lies in a lower group.  Suffixes of one group that were
    handed equally many form a new group just above their old one.
    """
    n = len(ranks)
    group, lengths = [0, *ranks], [0] * (n + 1)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=0) + 1)]
    for place, rank in enumerate(ranks, 1):
        members[rank].append(place)
    size = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n)), list(range(1, n + 2))
    current = len(members) - 1
    while current > 0:
        long = size[current]
        handed: dict[tuple[int, int], list[int]] = {}
        last, times = 0, 0
        for place in members[current]:
            if group[place] != current:
                continue  # moved to a higher group since
            lengths[place] = long
            # Smaller members have left the chain, so this neighbour is in a lower group.
            before, after = left[place], right[place]
            right[before] = after
            if after <= n:
                left[after] = before
            if before == last:
                times += 1
                continue
            if group[last]:
                handed.setdefault((times, group[last]), []).append(last)
            last, times = before, 1
        if group[last]:
            handed.setdefault((times, group[last]), []).append(last)
        for times, old in sorted(handed, reverse=True) if len(handed) > 1 else handed:
            new, moved = len(members), handed[times, old]
            members.append(moved)
            size.append(size[old] + times * long)
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for place in moved:
                group[place] = new
        current = below[current]
    return lengths[1:]


class Extensions:
    """How far two places of a sequence of codes agree, to the right and to the left."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.sums = np.zeros(self.n + 1, dtype=np.uint64)
        np.cumsum((mix(codes) | np.uint64(1)) * powers(_BASE, self.n), out=self.sums[1:])
        self.scale = powers(_INVERSE, self.n + 1)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.scale[starts]

    def search(self, first: np.ndarray, second: np.ndarray, longest: int, step: int) -> np.ndarray:
        """Equal codes from ``first`` < ``second`` on (``step`` 1), or before them (``step`` -1), ``longest`` at most."""
        found = np.zeros(len(first), dtype=np.int64)
        room = self.n - second if step > 0 else first
        for bit in reversed(range(int(longest).bit_length())):
            more = found + (1 << bit)
            some = np.flatnonzero(more <= room)
            i, j, k = first[some], second[some], more[some]
            same = (self._hash(i, i + k) == self._hash(j, j + k)) if step > 0 else (self._hash(i - k, i) == self._hash(j - k, j))
            found[some[same]] = k[same]
        return found


def runs_of(codes: np.ndarray, pieces: np.ndarray, shortest: int) -> np.ndarray:
    """All runs inside the stretches ``pieces`` (rows of start and end): start, length and period, in order."""
    lengths = pieces[:, 1] - pieces[:, 0]
    if not len(pieces):
        return np.zeros((0, 3), np.int64)
    # The stretches one after the other, each followed by a separator that equals nothing else.
    begins = np.cumsum(lengths + 1) - lengths - 1
    ends = begins + lengths
    place = np.arange(ends[-1] + 1)
    origin = place + np.repeat(pieces[:, 0] - begins, lengths + 1)
    inside = np.ones(len(place), dtype=bool)
    inside[ends] = False
    ranks = np.zeros(len(place), dtype=np.int64)
    ranks[inside] = np.unique(codes[origin[inside]], return_inverse=True)[1] + 1
    names = np.where(inside, ranks, -1 - place).astype(np.int64)
    extensions, found = Extensions(names.view(np.uint64)), []
    for order in (ranks, np.where(inside, ranks.max() + 1 - ranks, 0)):
        period = np.array(lyndon_lengths(order.tolist()), dtype=np.int64)
        # A root that neither neighbour repeats belongs to no run.
        after = np.minimum(place + period, len(place) - 1)
        repeated = (names[place] == names[after]) | (names[place - 1] == names[after - 1]) & (place > 0)
        first = np.flatnonzero(inside & repeated)
        period = period[first]
        right = extensions.search(first, first + period, lengths.max(), 1)
        left = extensions.search(first, first + period, lengths.max(), -1)
        length = left + period + right
        whole = (left + right >= period) & (length >= shortest)
        found.append(np.stack([origin[first - left], length, period], axis=1)[whole])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_stretches(codes: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Stretches covered by ``width`` codes that occur twice in one document; rows of start and end."""
    n = len(codes)
    starts = np.arange(max(0, n - width + 1))
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    starts = starts[doc[starts] == doc[starts + width - 1]] if len(starts) else starts
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    grams = mix(doc[starts].astype(np.uint64))
    for k in range(width):
        grams = mix(grams * _BASE + codes[starts + k])
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    twice = np.zeros(len(starts), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts[twice], 1)
    np.add.at(change, starts[twice] + width, -1)
    covered = np.append(np.cumsum(change[:-1]) > 0, False)
    edge = np.diff(covered, prepend=False)
    edge[at] |= covered[at] & np.append(False, covered[:-1])[at]  # neighbours in two documents
    cuts = np.flatnonzero(edge)
    return np.stack([cuts, np.append(cuts, n)[1:]], axis=1)[covered[cuts]]


def _slice_runs(part: pa.RecordBatch, shortest: int) -> pa.RecordBatch:
    data, bounds = text_bytes(part.column("text"))
    starts, ends = word_spans(data, bounds, NOT_SPACE)
    codes, at = word_hashes(data, starts, ends), np.searchsorted(starts, bounds)
    runs = runs_of(codes, repeated_stretches(codes, at, (shortest + 1) // 2), shortest)
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    text, offsets = _joined(data, bounds, starts[kept], ends[kept])
    per_doc = np.searchsorted(runs[:, 0], at).astype(np.int32)
    doc_start = np.repeat(at[:-1], np.diff(per_doc))
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"), pa.array(np.diff(at), pa.int64()),
        pa.ListArray.from_arrays(pa.array(per_doc), pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - doc_start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))),
        pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())],
        schema=_ARROW)


def _joined(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The words ``starts`` .. ``ends`` of each text with one space between, end to end, and the texts' bounds."""
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts] = 1
    change[ends] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) > 0
    # A word that another one of its text follows has white space behind it.
    doc = np.searchsorted(bounds, starts, side="right")
    spaces = ends[:-1][doc[:-1] == doc[1:]]
    data = data.copy()
    data[spaces], keep[spaces] = 0x20, True
    return data[keep].tobytes(), np.append(0, np.cumsum(keep))[bounds].astype(np.int64)


def find(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``RUNS`` for every row of ``docs`` (``doc_id``, ``text``): its runs of ``shortest`` words or more, and its text without repeats.

    Runs come in order of their start (a word number from 0), then period.  Of the
    words that runs contain, only those in a run's first period stay, unless
    another run drops them.  Other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield _slice_runs(part, shortest)

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, RUNS))


def report(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one (the first of equals), and digests, for every row of ``find``."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("length"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.length")).alias("length"),
        F.col("top.period").alias("period"), F.floor(-1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
