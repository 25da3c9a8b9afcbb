"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of two rows of hashed tables, so two words share
an embedding only if both hashes agree.  Filters over one, two and three words
slide over the text, each keeps its largest value, and a logistic unit weighs
them.  Embeddings begin with the words' log odds, then all weights are trained.

The classifier is fitted on all labelled documents; copies count once.  Tasks
train copies of it on their own documents, and the copies are averaged after
each pass.  A fifth of the documents is kept apart to choose, per language, the
score from which documents are rejected.  The language never changes a score.

Null and empty texts get the score of a text without any signal.  Labels that
contradict each other count as toxic; null labels are ignored.  Without toxic or
without clean examples the score is their share for every text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roadcast.llm.words import ALNUM, mix, slices, words
from roadcast.session import materialize, scratch_path

TABLE_BITS, DIMENSIONS, WIDTHS, FILTERS = 18, 8, (1, 2, 3), 8
EPOCHS, RATE = 4, 0.05
#: Texts that a task learns from, on average at least, before the copies of the classifier are averaged.
TASK_TEXTS = 4000
#: Score from which a document counts as toxic where a language has too few examples to choose.
THRESHOLD, FEWEST = 0.7, 20
#: Scores that are tried as thresholds.
TRIED = np.concatenate([np.linspace(0.3, 0.95, 66), np.linspace(0.955, 0.995, 9)])


def rows_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two table rows of each word."""
    other = mix(hashes + np.uint64(1))
    return tuple((h >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for h in (hashes, other))


@dataclass
class Classifier:
    """Weights; ``tables`` has the two embedding tables one after the other."""

    tables: np.ndarray
    filters: list[np.ndarray]
    shift: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @staticmethod
    def untrained(seed: int = 5) -> Classifier:
        draw = np.random.default_rng(seed).standard_normal
        filters = [0.1 * draw((w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[0, 0] += 1  # begin by looking for words with high odds
        n = len(WIDTHS) * FILTERS
        return Classifier(np.zeros((2 << TABLE_BITS, DIMENSIONS), np.float32), filters,
                          np.full(n, -1, np.float32), np.full(n, 1 / n, np.float32))

    def responses(self, embedded: np.ndarray) -> np.ndarray:
        """Every filter at every word; ``embedded`` ends with empty words so that each filter fits."""
        n = len(embedded) - max(WIDTHS) + 1
        return np.concatenate([sum(embedded[o:o + n] @ f[o] for o in range(len(f))) for f in self.filters], axis=1)

    def embed(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        out = np.zeros((len(one) + max(WIDTHS), DIMENSIONS), np.float32)
        out[:len(one)] = self.tables[one] + self.tables[two + (1 << TABLE_BITS)]
        return out

    def score(self, hashes: np.ndarray) -> float:
        """Probability that a text with these words is toxic; long texts are read in blocks."""
        top = np.zeros(len(self.weights), np.float32)
        one, two = rows_of(hashes)
        for i in range(0, len(hashes), 1 << 15):
            part = slice(i, i + (1 << 15) + max(WIDTHS) - 1)
            np.maximum(top, self.responses(self.embed(one[part], two[part])).max(axis=0) + self.shift, out=top)
        return float(1 / (1 + np.exp(-(top @ self.weights + self.bias))))

    def learn(self, one: np.ndarray, two: np.ndarray, toxic: bool, rate: float) -> None:
        """One step of gradient descent on one document."""
        embedded = self.embed(one, two)
        found = self.responses(embedded)
        at = found.argmax(axis=0)
        top = np.maximum(found[at, np.arange(len(at))] + self.shift, 0)
        wrong = toxic - 1 / (1 + np.exp(-(top @ self.weights + self.bias)))
        back = np.clip(wrong * self.weights, -1, 1) * (top > 0)
        self.weights += rate * wrong * top
        self.bias += rate * wrong
        self.shift += rate * back
        for w, f in enumerate(self.filters):
            for k in range(FILTERS):
                b, place = back[w * FILTERS + k], at[w * FILTERS + k]
                if b:
                    seen = embedded[place:place + len(f)].copy()
                    for o in range(min(len(f), len(one) - place)):
                        self.tables[one[place + o]] += rate * b * f[o, :, k]
                        self.tables[two[place + o] + (1 << TABLE_BITS)] += rate * b * f[o, :, k]
                    f[:, :, k] += rate * b * seen


def _parameters(model: Classifier) -> np.ndarray:
    """All weights as rows of ``DIMENSIONS`` numbers, the embedding tables first."""
    small = np.concatenate([*(f.ravel() for f in model.filters), model.shift, model.weights, [model.bias]]).astype(np.float32)
    small = np.pad(small, (0, -len(small) % DIMENSIONS)).reshape(-1, DIMENSIONS)
    return np.concatenate([model.tables, small])


def _with_parameters(rows: np.ndarray) -> Classifier:
    """The classifier whose ``_parameters`` are ``rows``."""
    tables, small, filters = rows[:2 << TABLE_BITS].copy(), rows[2 << TABLE_BITS:].ravel(), []
    for w in WIDTHS:
        n = w * DIMENSIONS * FILTERS
        filters.append(small[:n].reshape(w, DIMENSIONS, FILTERS).copy())
        small = small[n:]
    n = len(WIDTHS) * FILTERS
    return Classifier(tables, filters, small[:n].copy(), small[n:2 * n].copy(), float(small[2 * n]))


def examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text with words once: ``key`` (a hash of its words), ``lang``, ``toxic`` and ``text``."""
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    only_words = F.trim(F.regexp_replace(F.lower(F.col("text").cast("string")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    texts = (docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
             .withColumn("words", only_words).filter("words != ''").withColumn("key", F.xxhash64("words")).drop("words"))
    # Copies are found by their hashes, so that texts are shuffled only once.
    first = (texts.select("doc_id", "key", "lang").join(known, "doc_id").groupBy("key")
             .agg(F.min(F.struct("doc_id", "lang")).alias("first"), F.max("toxic").alias("toxic"))
             .select("first.*", "key", "toxic"))
    return texts.drop("lang").join(first, ["doc_id", "key"]).dropDuplicates(["doc_id", "key"]).select("key", "lang", "toxic", "text")


def _coded(batches):
    """The table rows of each text's words, and whether it is toxic."""
    for batch in batches:
        for part in slices(batch, "text"):
            found, at = words(part.column("text"), ALNUM)
            for i, j, toxic in zip(at, at[1:], part.column("toxic").to_pylist()):
                yield *rows_of(found[i:j]), toxic


def _first_tables(texts: DataFrame, clean: int, toxic: int) -> np.ndarray:
    """Embedding tables that hold the log odds of their words over all ``texts``."""
    def count(batches):
        seen = np.zeros((2, 2 << TABLE_BITS), np.int64)
        for one, two, marked in _coded(batches):
            seen[marked, np.unique(one)] += 1
            seen[marked, np.unique(two) + (1 << TABLE_BITS)] += 1
        rows = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(s[rows]) for s in seen)], names=["row", "clean", "toxic"])

    found = (texts.mapInArrow(count, "row bigint, clean bigint, toxic bigint")
             .groupBy("row").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    odds = np.log((found["toxic"] + 1) / (toxic + 2)) - np.log((found["clean"] + 1) / (clean + 2))
    tables = np.zeros((2 << TABLE_BITS, DIMENSIONS), np.float32)
    tables[found["row"], 0] = np.where(found["clean"] + found["toxic"] > 1, np.clip(odds / 4, -0.5, 1), 0)
    return tables


def _learn_all(texts: DataFrame, model: Classifier, rate: float) -> Classifier:
    """One pass over ``texts``: each task trains a copy of ``model``, and every row of weights becomes the mean of the copies that changed it."""
    shared = texts.sparkSession.sparkContext.broadcast(_parameters(model))
    names = [f"w{i}" for i in range(DIMENSIONS)]

    def learn(batches):
        own = _with_parameters(shared.value)
        for one, two, toxic in _coded(batches):
            own.learn(one, two, toxic == 1, rate)
        after = _parameters(own)
        rows = np.flatnonzero((after != shared.value).any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(after[rows, i]) for i in range(DIMENSIONS))], names=["row", *names])

    means = (texts.mapInArrow(learn, "row bigint, " + ", ".join(f"{n} float" for n in names))
             .groupBy("row").agg(*[F.avg(n).cast("float").alias(n) for n in names]).toPandas())
    after = shared.value.copy()
    after[means["row"]] = means[names]
    shared.destroy()
    return _with_parameters(after)


def fit(texts: DataFrame) -> Classifier:
    """Train on all ``texts`` (``toxic``, ``text``), in parallel."""
    counts = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = counts.get(0, 0), counts.get(1, 0)
    model = Classifier.untrained()
    if not clean or not toxic:
        share = (toxic + 0.5) / (clean + toxic + 1)
        model.weights[:] = 0
        model.bias = float(np.log(share / (1 - share)))
        return model
    # A task with few texts would learn little between two means.
    texts = texts.coalesce(max(1, (clean + toxic) // TASK_TEXTS))
    model.tables = _first_tables(texts, clean, toxic)
    for epoch in range(EPOCHS):
        model = _learn_all(texts, model, RATE / (1 + epoch))
    return model


def threshold(reached: np.ndarray, toxic: np.ndarray) -> float:
    """The score that separates the classes best (by F1); of equally good ones the middle.

    Both count texts by how many of the scores ``TRIED`` they reach; ``toxic`` only toxic ones.
    """
    hits, marked = (x[::-1].cumsum()[::-1][1:] for x in (toxic, reached))
    f1 = 2 * hits / (toxic.sum() + marked)
    best = TRIED[f1 == f1.max()]
    return float(best[len(best) // 2])


def _reached(scored: DataFrame, shift: float = 0.0) -> dict[str | None, np.ndarray]:
    """Per language, how many clean and toxic texts reach how many of the scores ``TRIED``, with ``shift`` added to the log odds."""
    odds = F.col("score") / (1 - F.col("score")) * float(np.exp(shift))
    reached = F.size(F.filter(F.array(*[F.lit(float(t / (1 - t))) for t in TRIED]), lambda t: t <= odds))
    found: dict[str | None, np.ndarray] = {}
    for r in scored.groupBy("lang", "toxic", reached.alias("reached")).count().collect():
        found.setdefault(r["lang"], np.zeros((2, len(TRIED) + 1), np.int64))[r["toxic"], r["reached"]] += r["count"]
    return found


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on all ``docs`` (``doc_id``, ``text``, ``lang``) that ``labels`` (``doc_id``, ``toxic``) marks."""
    spark = docs.sparkSession
    path = scratch_path(spark, "toxicity")
    examples(docs, labels).withColumn("apart", F.expr("pmod(key, 5) = 0")).write.option("compression", "zstd").parquet(path)
    texts = spark.read.parquet(path)
    model = fit(texts.filter("not apart").select("toxic", "text"))
    scored = materialize(add_scores(texts.filter("apart").select("lang", "toxic", "text"), model).select("lang", "toxic", "score"))
    shift, (clean, toxic) = 0.0, sum(_reached(scored).values(), np.zeros((2, len(TRIED) + 1), np.int64))
    if min(clean.sum(), toxic.sum()) >= FEWEST:
        # Shift the scale so that the score which separates the classes best is THRESHOLD.
        best = threshold(clean + toxic, toxic)
        shift = float(np.log(THRESHOLD / (1 - THRESHOLD)) - np.log(best / (1 - best)))
        model.bias += shift
    for language, (clean, toxic) in _reached(scored, shift).items():
        if min(clean.sum(), toxic.sum()) >= FEWEST:
            model.thresholds[language] = threshold(clean + toxic, toxic)
    return model


def add_scores(docs: DataFrame, model: Classifier, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of ``text`` in column ``name``, which is replaced if it exists."""
    rows = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found, at = words(part.column("text"), ALNUM)
                scores = [shared.value.score(found[i:j]) for i, j in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*part.schema.names, name])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(name, DoubleType())]))


def rejected(model: Classifier, score: str = "score", language: str = "lang"):
    """Whether a scored document reaches the threshold of its language."""
    limit = F.lit(THRESHOLD)
    for name, value in model.thresholds.items():
        if name is not None:
            limit = F.when(F.col(language) == name, F.lit(value)).otherwise(limit)
    return F.col(score) >= limit
