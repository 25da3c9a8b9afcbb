"""The corpus operators applied to stored tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm import bpe, decontaminate, katz, near_copies, neighbours, repeats, token_groups, toxicity, warc
from roadcast.session import scratch_path
from roadcast.sources.tables import read_table


def _fold(column: str, parts: int):
    """Which of ``parts`` random parts of the rows a row belongs to."""
    return F.crc32(F.col(column).cast("string")) % parts


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as WARC records and read the archives back: size, digest and record type per page."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).drop("payload")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a backoff model of three words, learned from four fifths of them."""
    return katz.score(read_table(spark, tables_dir, "documents"), _fold("doc_id", 5) != 1, order=3)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to tokens and decode them again: counts and digests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (bpe.encode_texts(docs, bpe.tokenizer_file(), with_ids=False)
            .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier documents hold."""
    return repeats.report_repeats(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, and whether it counts as contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.report(decontaminate.find(docs, read_table(spark, tables_dir, "benchmark")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by nearly equal sets of word pairs."""
    return near_copies.group(read_table(spark, tables_dir, "documents"), width=2)


def overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined where their sets of four-word shingles overlap by 85% or more."""
    return token_groups.join(read_table(spark, tables_dir, "documents"), width=4, per_cent=85)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a classifier learned from two thirds of the labels."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold("doc_id", 3) == 1
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = toxicity.add_scores(docs.select("doc_id", "lang", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
                         toxicity.rejected(model).alias("rejected"))
