"""Find and remove benchmark passages in training documents.

Test items become sequences of lower-case words.  Every ``WINDOW`` consecutive
words of an item are a window; an item with fewer words is one window.  A
generalised suffix automaton of all items reads each document once and tracks
the longest match that ends at each word, so every occurrence of every window
is found, whatever surrounds it.

Documents never move between machines.  The items do: they are sent to the
workers in blocks of at most ``BLOCK_WORDS`` words (one longer item is a block
of its own).  With several blocks the documents are read once per block, and
what was found so far is kept in a stored table.

``remove`` drops documents that consist of benchmark text to a large part, and
cuts long benchmark passages out of the others.

A null or empty text has no words and is clean; items without words or with a
null id match nothing.  Rows repeat freely, and other columns are not touched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from roadcast.llm.words import ALNUM, slices, word_spans, words
from roadcast.session import scratch_path

WINDOW = 13
BLOCK_WORDS = 200_000
#: A document is contaminated if at least one in so many of its words is hit.
SHARE = 20
#: Runs of at least so many hit words are cut out.  Shorter ones are whole items of a few words, which occur by chance.
CUT_WORDS = 8

_FOUND = [StructField("n_words", LongType()), StructField("hit_words", ArrayType(LongType())),
          StructField("item_ids", ArrayType(LongType()))]


class Automaton:
    """Suffix automaton of several word sequences, with the items that hold each window."""

    def __init__(self, items: list[tuple[int, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in items)]))
        coded = [(item, np.searchsorted(self.vocabulary, w).tolist()) for item, w in items if len(w)]
        self.shortest = min((min(window, len(w)) for _, w in coded), default=window)
        for _, sequence in coded:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        #: Items that hold the strings of a state, for strings of a full window.
        self.holders: list[set[int]] = [set() for _ in self.link]
        #: Items shorter than a window, at the state of their whole text.
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, sequence in coded:
            state = 0
            for word in sequence:
                state = up = self.next[state][word]
                while self.length[up] >= window and item not in self.holders[up]:
                    self.holders[up].add(item)
                    up = self.link[up]
            if len(sequence) < window:
                self.short.setdefault(state, []).append((len(sequence), item))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = self._state({}, self.length[last] + 1, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, known, word)
        return new

    def _split(self, last: int, known: int, word: int) -> int:
        """Give the shorter strings of ``known``, which now occur in more places, a state of their own."""
        twin = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = twin
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        return twin

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, set[int] | tuple[int]]]:
        """(last word, number of words, items) of every window that occurs in ``sequence``."""
        state = matched = 0
        for i, word in enumerate(sequence):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            up = state
            if matched >= self.window:
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                yield i, self.window, self.holders[up]
            if self.short:
                up = state
                while up > 0:
                    for n, item in self.short.get(up, ()):
                        if n <= matched:
                            yield i, n, (item,)
                    up = self.link[up]

    def search(self, hashes: np.ndarray, at: np.ndarray) -> dict[int, tuple[set[int], set[int]]]:
        """Hit word positions and items of each document that has any.

        Only runs of words that occur in items at all, and long enough for a window, are read.
        """
        found: dict[int, tuple[set[int], set[int]]] = {}
        if not len(hashes) or not len(self.vocabulary):
            return found
        code = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[code] == hashes
        edge = np.ones(len(hashes) + 1, dtype=bool)
        edge[1:-1] = known[1:] != known[:-1]
        edge[at] = True
        cuts = np.flatnonzero(edge)
        runs = np.flatnonzero(known[cuts[:-1]] & (np.diff(cuts) >= self.shortest))
        for i, j in zip(cuts[runs].tolist(), cuts[runs + 1].tolist()):
            doc = int(np.searchsorted(at, i, side="right")) - 1
            for last, n, items in self.matches(code[i:j].tolist()):
                hits, held = found.setdefault(doc, (set(), set()))
                end = i + last + 1 - int(at[doc])
                hits.update(range(end - n, end))
                held.update(items)
        return found


_built: dict[str, Automaton] = {}


def _automaton(shared, window: int) -> Automaton:
    """The automaton of a broadcast block, built once per worker."""
    if shared.value[0] not in _built:
        _built.clear()
        _built[shared.value[0]] = Automaton(shared.value[1], window)
    return _built[shared.value[0]]


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items as word hashes, in blocks; only one block is on the driver at a time."""
    schema = "item_id bigint, n bigint, words binary"

    def hashed(batches):
        for batch in batches:
            found, at = words(batch.column("text"), ALNUM)
            yield pa.RecordBatch.from_pydict({
                "item_id": batch.column("item_id"), "n": np.diff(at),
                "words": pa.array([found[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())})

    table = (items.filter("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"),
                                                         F.col("text").cast("string").alias("text"))
             .mapInArrow(hashed, schema).filter("n > 0"))
    blocks = -(-(table.agg(F.sum("n")).first()[0] or 0) // block_words)
    for b in range(max(1, blocks)):
        some = table if blocks < 2 else table.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b)
        yield [(r["item_id"], np.frombuffer(r["words"], np.uint64)) for r in some.collect()]


def find(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, the positions of ``hit_words`` and the ``item_ids`` whose windows occur."""
    found = [f.name for f in _FOUND]
    rows = docs.drop(*found)
    schema = StructType([*rows.schema.fields, *_FOUND])
    spark = docs.sparkSession
    for number, block in enumerate(_item_blocks(items, block_words)):
        shared = spark.sparkContext.broadcast((uuid4().hex, block))
        if number:
            path = scratch_path(spark, "decontaminate")
            rows.write.parquet(path)
            rows = spark.read.schema(schema).parquet(path)

        def mark(batches, shared=shared):
            automaton = _automaton(shared, window)
            for batch in batches:
                for part in slices(batch, "text"):
                    yield _marked(part, automaton)

        rows = rows.mapInArrow(mark, schema)
    return rows


def _marked(part: pa.RecordBatch, automaton: Automaton) -> pa.RecordBatch:
    hashes, at = words(part.column("text"), ALNUM)
    new = automaton.search(hashes, at)
    old = [part.column(c).to_pylist() if c in part.schema.names else [[]] * part.num_rows
           for c in ("hit_words", "item_ids")]
    merged = [[sorted({*was, *new[i][k]}) if i in new else was for i, was in enumerate(old[k])] for k in (0, 1)]
    kept = [(n, part.column(n)) for n in part.schema.names if n not in {f.name for f in _FOUND}]
    columns = dict(kept) | {"n_words": pa.array(np.diff(at), pa.int64()), "hit_words": pa.array(merged[0], pa.list_(pa.int64())),
                            "item_ids": pa.array(merged[1], pa.list_(pa.int64()))}
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else c.combine_chunks() for c in columns.values()],
                                      names=list(columns))


def contaminated(share: int = SHARE):
    """Whether a document found by ``find`` has enough hit words."""
    return (F.size("hit_words") > 0) & (share * F.size("hit_words") >= F.col("n_words"))


def report(found: DataFrame) -> DataFrame:
    """One row per document of ``find``: counts, a digest of the item ids, and the verdict."""
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
                        F.size("item_ids").cast("bigint").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def _has_long_run():
    """Whether ``CUT_WORDS`` hit words follow each other."""
    more = CUT_WORDS - 1
    runs = F.transform("hit_words", lambda word, i: F.get("hit_words", i + more) == word + more)
    return F.coalesce(F.exists(runs, lambda run: run), F.lit(False))


def _without_runs(text: str, hit_words: list[int]) -> str:
    """``text`` without its long runs of hit words and what stands between their words."""
    data, hits = text.encode(), np.array(hit_words)
    starts, ends = word_spans(np.frombuffer(data.lower(), np.uint8), np.array([0, len(data)]), ALNUM)
    kept, at = [], 0
    for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1):
        if len(run) >= CUT_WORDS:
            kept.append(data[at:starts[run[0]]])
            at = ends[run[-1]]
    return b"".join([*kept, data[at:]]).decode()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [_without_runs(*row) for row in zip(part.column("text").to_pylist(), part.column("hit_words").to_pylist())]
            place = part.schema.get_field_index("text")
            yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))


def remove(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, and without long benchmark passages in the texts of the others.

    A cut brings words together that stood apart, so what is left of a text is
    searched again, until nothing more is found.  Other columns stay as they were.
    """
    spark, done = docs.sparkSession, []
    # The other columns travel as one, whatever their names are.
    columns = [F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns]
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"), "text")
    while True:
        found, path = find(docs, items).filter(~contaminated()), scratch_path(spark, "decontaminated")
        found.write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        done.append(found.filter(~_has_long_run()).select(*columns))
        rest = found.filter(_has_long_run())
        if rest.isEmpty():
            return reduce(DataFrame.union, done)
        docs = rest.mapInArrow(_cut, rest.schema).select("rest", "text")
