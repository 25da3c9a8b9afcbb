"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with the columns of ``docs``; the last one adds their tokens.  ``run`` stores what
every stage returns and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import bpe, decontaminate, near_copies, repeats, toxicity
from roadcast.session import scratch_path
from roadcast.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones rejects."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.add_scores(docs, model, "_toxicity")
    return scored.filter(~toxicity.rejected(model, "_toxicity")).select(*_columns(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of each id."""
    docs = _one_row_each(docs)
    kept = near_copies.group(docs).filter("kept or doc_id is null").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds; documents of which nothing is left go."""
    return _counted(repeats.cut_texts(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that largely repeat benchmark items, and cut benchmark passages out of the others."""
    return _counted(decontaminate.remove(docs, read_table(spark, tables_dir, "benchmark")))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode_texts(docs, bpe.tokenizer_file()).drop("decoded", "decoded_sha256")


def _one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each id, which has a text if any has; rows without an id all stay."""
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    one = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
           .agg(F.max_by(F.struct(*_columns(docs)), F.struct("text")).alias("row")).select("row.*"))
    return docs.join(repeated, "doc_id", "left_anti").select(*_columns(docs)).unionByName(one)


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of their present texts in ``n_chars``, if they have that column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _columns(df: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in df.columns]


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, path = read_table(spark, tables_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
