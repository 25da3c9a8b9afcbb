"""Katz backoff language model: train on some documents, score all of them.

For every order up to ``order`` the model keeps each n-gram's count.  Counts up
to ``GT_MAX`` are discounted by Good-Turing; the mass saved goes to the
followers a context was never seen with, in proportion to the lower order, by a
backoff weight that makes each context's probabilities sum to exactly one.  The
lowest order keeps its saved mass for one *unknown word*.

Words are hashed; a chunk of documents asks buckets about its distinct n-grams
(see ``roadcast.llm.chunks``).  The counts are stored as a table partitioned by
order.  One chunk *owns* each n-gram: it knows the words behind the hash, so it
adds the n-gram to its context's tally, from which the backoff weight follows.
A context is itself a shorter n-gram, so its bucket has numbered it already, and
tallies are whole numbers: both travel in far fewer bytes than hashes and sums.

Null and empty texts consist of the end token only.  A null flag means that the
document is not trained on.  Every row counts, repeated or not; other columns
are ignored.  With nothing to train on, every word is unknown with probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.llm import chunks as C
from roadcast.llm.words import mix, words_of_bytes
from roadcast.session import scratch_path

#: Counts above this are kept as they are, as in Katz's paper.
GT_MAX = 5

_BEGIN, _END = np.uint64(0x5E0FBE6100000001), np.uint64(0x5E0FE4D000000003)
_STEP = np.uint64(0xD6E8FEB86659FD93)
SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")
COUNTS = "order int, part string, keys binary, counts binary, stats array<bigint>, " + C.REPLY
#: Added to a kind of piece (an order) for what is asked about its n-grams as contexts.
_TALLY = 100
#: Rows of a tally: how many followers have each count up to ``GT_MAX``, and the sum of the greater counts.
_ROWS = GT_MAX + 1


@dataclass(frozen=True)
class Totals:
    """One order's counts taken together: tokens, distinct n-grams, and how many n-grams have each small count."""

    tokens: int
    distinct: int
    often: tuple[int, ...]

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        kept = np.array([0.0, *discounts(self.often), 1.0])
        return counts * kept[np.minimum(counts, GT_MAX + 1).astype(np.int64)]

    def saved(self, often: np.ndarray | tuple[int, ...]) -> np.ndarray | float:
        """What discounting takes off n-grams, of which ``often[r - 1]`` have count r."""
        return sum((1 - d) * r * n for r, (d, n) in enumerate(zip(discounts(self.often), often), 1))

    def unknown(self) -> tuple[float, float]:
        """Counts kept for the unknown word, and what divides the counts of single words."""
        saved = self.saved(self.often)
        extra = 0.0 if saved > 0 else 0.5
        return saved + extra, self.tokens + extra

    def words(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of single words with these counts; a count of 0 is the unknown word."""
        unseen, size = self.unknown()
        return np.where(counts > 0, self.discounted(counts), unseen) / size


def discounts(n: tuple[int, ...]) -> list[float]:
    """Share of a count r = 1..GT_MAX that its n-grams keep, from how many n-grams have each count (n[0]: once).

    Where copied text makes these numbers too irregular for Good-Turing, a
    constant part of one count is taken off instead.
    """
    if n[0]:
        top = (GT_MAX + 1) * n[GT_MAX] / n[0]
        turing = [((r + 1) * n[r] / (r * n[r - 1]) - top) / (1 - top) if n[r - 1] and top < 1 else -1.0
                  for r in range(1, GT_MAX + 1)]
        if all(0 < d < 1 for d in turing):
            return turing
    off = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    return [(r - off) / r for r in range(1, GT_MAX + 1)]


class Grams:
    """All n-grams of a chunk: per order, a hash for each token's n-gram, where its text is long enough before it."""

    def __init__(self, chunk: C.Chunk, order: int):
        found, at = words_of_bytes(chunk.data, chunk.bounds)
        lengths = np.diff(at)
        self.ends = np.cumsum(lengths + 1)
        token = np.empty(len(found) + len(lengths), dtype=np.uint64)
        last = np.zeros(len(token), dtype=bool)
        last[self.ends - 1] = True
        token[last], token[~last] = _END, found
        self.lengths = lengths + 1
        self.first = self.ends - self.lengths
        self.train = np.repeat(chunk.flags, self.lengths)
        place = np.arange(len(token)) - np.repeat(self.first, self.lengths)
        self.gram, self.here = [token], [np.arange(len(token))]
        before = np.roll(token, 1)
        before[self.first] = _BEGIN
        for k in range(2, order + 1):
            # The token at place p of its text has p + 1 tokens before it, the begin mark included.
            gram = mix(mix(before + np.uint64(k)) * _STEP + token)
            self.here.append(np.flatnonzero(place >= k - 2))
            self.gram.append(gram[self.here[-1]])
            before = np.roll(gram, 1)

    def distinct(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct n-grams of the order at ``k``, and the place of each token's n-gram among them.

        The begin mark is among the single words, since it is a context like them; its place comes last.
        """
        return np.unique(self.gram[k] if k else np.append(self.gram[0], _BEGIN), return_inverse=True)

    def trained(self, k: int, inverse: np.ndarray, n: int) -> np.ndarray:
        """Training counts of the ``n`` distinct n-grams."""
        here = self.here[k]
        return np.bincount(inverse[:len(here)][self.train[here]], minlength=n)

    def contexts(self, k: int, inverse: np.ndarray) -> np.ndarray:
        """For each n-gram of the order at ``k``, the place of its context among the distinct n-grams one word shorter."""
        shorter = self.here[k - 1]
        before = np.zeros(len(self.train), dtype=np.int64)
        before[shorter] = inverse[:len(shorter)]
        before = np.roll(before, 1)
        if k == 1:
            before[self.first] = inverse[-1]
        return before[self.here[k]]


def _count(table: pa.Table, longest: int) -> pa.Table:
    """A bucket's n-grams with their total counts: one model row, and a reply to each chunk.

    A reply is four times the count, plus two if no other chunk has the n-gram, plus one for the first
    chunk that trained on it (its owner), and the n-gram's number in this bucket, as the step from the chunk's n-gram before it.  The longest n-grams
    are no contexts and need no numbers.
    """
    rows, at, keys, (counts,) = C.gathered(table)
    order = np.argsort(keys, kind="stable")
    starts, group = groups(keys[order])
    ranked = counts[order]
    total = np.add.reduceat(ranked, starts)
    trained = np.cumsum(ranked > 0)
    before = (trained - (ranked > 0))[starts]
    vals = np.zeros((2, len(keys)), dtype=np.uint64)
    alone = np.diff(starts, append=len(keys)) == 1
    vals[0, order] = total[group] * np.uint64(4) + alone[group] * np.uint64(2) + ((ranked > 0) & (trained - before[group] == 1))
    if rows[0]["kind"] < longest:
        vals[1, order] = group
        first = vals[1, at[:-1]]
        vals[1, 1:] -= vals[1, :-1].copy()
        vals[1, at[:-1]] = first
    seen = total > 0
    often = np.bincount(np.minimum(total, GT_MAX + 2).astype(np.int64), minlength=GT_MAX + 3)[1:GT_MAX + 2]
    told, schema = C.replies(rows, at, vals), pa.schema(
        [("order", pa.int32()), ("part", pa.string()), ("keys", pa.binary()), ("counts", pa.binary()),
         ("stats", pa.list_(pa.int64())), *C.REPLY_ARROW])
    model = {"keys": C.pack_sorted(keys[order][starts][seen]), "counts": C.pack(total[seen]), "part": "grams",
             "stats": [int(total.sum()), int(seen.sum()), *often.tolist()], "bucket": rows[0]["bucket"]}
    out = [model, *({"part": "replies", **r} for r in told.to_pylist())]
    return pa.Table.from_pylist([{"order": rows[0]["kind"], **r} for r in out], schema=schema)


def groups(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins in a sorted array, and every element's run."""
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def tally(counts: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` groups, how many counts are 1 .. GT_MAX, and the sum of greater ones (one row each)."""
    out = np.bincount((np.minimum(counts, _ROWS).astype(np.int64) - 1) * n + group,
                      np.where(counts > GT_MAX, counts, 1), n * _ROWS)
    return out.astype(np.uint64).reshape(_ROWS, n)


def tallied(found: np.ndarray) -> np.ndarray:
    """The sum of the counts in each group of a tally."""
    return sum(row * np.uint64(r) for r, row in enumerate(found[:-1], 1)) + found[-1]


def _add_tallies(table: pa.Table) -> pa.Table:
    """The tallies of a bucket's contexts, summed over all chunks, for each chunk that asked.

    They are left out where the chunk does not back off, unless every follower is frequent, which changes the divisor.
    """
    rows = table.select(["chunk", "kind", "bucket"]).to_pylist()
    places = [C.unpack_sorted(x).astype(np.int64) for x in table.column("keys").to_pylist()]
    total, wanted = np.zeros((2 * _ROWS, max(int(p[-1]) for p in places) + 1), dtype=np.uint64), []
    for at, (vals, backs_off) in zip(places, table.column("vals").to_pylist()):
        total[:, at] += C.unpack(vals, 2 * _ROWS * len(at)).reshape(2 * _ROWS, -1)
        wanted.append(C.unpack(backs_off, len(at)))
    frequent = ~total[:GT_MAX].any(axis=0)
    return pa.concat_tables([C.replies([r], np.array([0, len(at)]), total[:, at] * (w | frequent[at]))
                             for r, at, w in zip(rows, places, wanted)])


class Known:
    """A chunk's distinct n-grams of one order, with what their buckets replied."""

    def __init__(self, grams: Grams, k: int, told: pa.Table, bits: int):
        self.keys, self.inverse = grams.distinct(k)
        vals, self.steps = C.answers(told, k + 1, self.keys, bits, 2)
        self.counts = (vals >> np.uint64(2)).astype(np.int64)
        self.owned = (vals & np.uint64(1)) > 0
        #: Contexts that other chunks have too; the begin mark has no count of its own.
        self.shared = (vals & np.uint64(2)) == 0
        trained = self.counts > 0
        if k == 0:
            trained[self.inverse[-1]] = True
        self.shared &= trained

    def of_tokens(self, grams: Grams, k: int) -> np.ndarray:
        """Every token's count, 0 where its text is too short before it."""
        out = np.zeros(len(grams.train), dtype=np.int64)
        out[grams.here[k]] = self.counts[self.inverse[:len(grams.here[k])]]
        return out


def _tallies(grams: Grams, k: int, shorter: Known, known: Known) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram's context, and per context two tallies of what this chunk owns.

    The first is of the n-grams' counts, the second of the same n-grams' counts without their first word.
    """
    context = grams.contexts(k, shorter.inverse)
    token = np.empty(len(known.keys), dtype=np.int64)
    token[known.inverse] = np.arange(len(known.inverse))
    token = token[known.owned]
    lower = shorter.of_tokens(grams, k - 1)[grams.here[k][token]]
    return context, np.concatenate([tally(x, context[token], len(shorter.keys)) for x in (known.counts[known.owned], lower)])


def _ask_tallies(chunk: C.Chunk, told: pa.Table, order: int, bits: int) -> Iterator[pa.RecordBatch]:
    """What this chunk adds to the tallies of contexts that other chunks have too."""
    grams = Grams(chunk, order)
    shorter = Known(grams, 0, told, bits)
    for k in range(1, order):
        known = Known(grams, k, told, bits)
        context, found = _tallies(grams, k, shorter, known)
        backs_off = np.zeros(len(shorter.keys), dtype=np.uint64)
        backs_off[context[known.counts[known.inverse] == 0]] = 1
        if k == 1:
            backs_off[shorter.inverse[-1]] = 1
        some, numbers = shorter.shared, C.sums_by_bucket(shorter.steps, shorter.keys, bits)
        yield C.pieces(chunk.number, _TALLY + k + 1, shorter.keys[some], bits, found[:, some], backs_off[some],
                       names=numbers[some])
        shorter = known


def _probabilities(grams: Grams, told: pa.Table, totals: list[Totals], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's count as a single word, and its probability after the words before it."""
    shorter = Known(grams, 0, told, bits)
    single = shorter.of_tokens(grams, 0)
    probability, size = totals[0].words(single), np.full(len(single), totals[0].unknown()[1])
    for k in range(1, len(totals)):
        known, here = Known(grams, k, told, bits), grams.here[k]
        context, found = _tallies(grams, k, shorter, known)
        some = shorter.shared
        found[:, some] = C.answers(told, _TALLY + k + 1, shorter.keys[some], bits, 2 * _ROWS)
        followers, lower = found[:_ROWS], found[_ROWS:]
        seen, seen_lower = tallied(followers), tallied(lower)
        saved = totals[k].saved(followers[:-1])
        extra = (seen > 0) & (saved <= 0)  # every follower is frequent: keep one count for unseen ones
        # Each training count of a context has one follower, so the count stands in for a tally that was left out.
        divisor, saved = np.where(seen > 0, seen + extra, shorter.counts)[context], (saved + extra)[context]
        # Whatever follows a context also follows the shorter one, so its lower probability is a discounted count.
        rest = 1 - (seen_lower - totals[k - 1].saved(lower[:-1]))[context] / size[here]
        weight = np.divide(saved, divisor * rest, out=np.ones(len(here)), where=divisor > 0)
        counts = known.counts[known.inverse]
        size[here] = np.maximum(divisor, 1)
        probability[here] = np.where(counts > 0, totals[k].discounted(counts) / size[here], weight * probability[here])
        shorter = known
    return single, probability


def score(docs: DataFrame, train: Column, order: int = 2) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``) under a model of those that ``train`` marks.

    Returns ``SCORES``: ``base_score`` is that of an add-half unigram model of the same words.
    """
    spark = docs.sparkSession
    chunks, n_bytes = C.write_chunks(docs, "katz-documents", train)
    bits = C.bucket_bits(n_bytes)

    path = scratch_path(spark, "katz-counts")
    # The longest n-grams take as much room as all others: counted apart, both need not be on disk at once.
    for some in filter(None, (range(order - 1), range(order - 1, order))):
        def count_pieces(chunk, some=some):
            grams = Grams(chunk, some[-1] + 1)
            for k in some:
                keys, inverse = grams.distinct(k)
                yield C.pieces(chunk.number, k + 1, keys, bits, grams.trained(k, inverse, len(keys)))

        (C.ask(chunks, count_pieces).groupBy("kind", "bucket").applyInArrow(lambda table: _count(table, order), COUNTS)
         .write.mode("append").partitionBy("part", "order").parquet(path))
    counts = spark.read.schema(COUNTS).parquet(path)
    sums = (counts.filter("part = 'grams'").select("order", F.posexplode("stats"))
            .groupBy("order", "pos").agg(F.sum("col").alias("n")).collect())
    found = {(r["order"], r["pos"]): r["n"] for r in sums}
    totals = [Totals(*(found.get((k, i), 0) for i in (0, 1)), tuple(found.get((k, i), 0) for i in range(2, GT_MAX + 3)))
              for k in range(1, order + 1)]

    told = counts.filter("part = 'replies'").select("chunk", "kind", "bucket", "vals")
    if order > 1:
        def tallies(chunk, replies):
            return pa.Table.from_batches(_ask_tallies(chunk, replies, order, bits))

        asked = C.with_replies(chunks, told, tallies, C.PIECE)
        told = told.unionByName(asked.groupBy("kind", "bucket").applyInArrow(_add_tallies, C.REPLY))

    def scores(chunk, replies):
        grams = Grams(chunk, order)
        known, probability = _probabilities(grams, replies, totals, bits)
        one, first = totals[0], grams.first
        base = np.log10((known + 0.5) / (one.tokens + 0.5 * (one.distinct + 1)))
        return pa.Table.from_pydict({
            "doc_id": pa.array(chunk.ids, pa.int64()), "held_out": ~chunk.flags, "n_tokens": grams.lengths,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), one.tokens),
            "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(np.log10(probability), first)})

    return C.with_replies(chunks, told, scores, SCORES)
