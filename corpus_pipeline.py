"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. ``run``
writes what a stage returns as Parquet, and the next stage reads it from there,
so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_pairs, decontamination, language, line_dedup, near_duplicates
from ledgerlens.llm.common import fold, read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in some known language: those without a letter, or too far from every language of the labelled documents, go."""
    profiles = language.learn_profiles(docs.where(fold("doc_id", 4) != 2))
    if not profiles:
        return docs
    identify = language.identifier(profiles)
    found = identify(docs["text"])
    known = found["score"] > 0
    for name, least in language.least_scores(docs.where(fold("doc_id", 4) == 2), identify).items():
        known = known & ((found["lang"] != name) | (found["score"] >= least))
    return docs.where(known)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without runs of lines seen before; documents that consist of such runs go."""
    found = line_dedup.without_repeated_lines(docs)
    left = found.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def _texts_before_cuts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Whole texts of the documents that have lost lines since they came: doc_id, text, and text_id, a hash of the text now."""
    came = read_table(spark, source_dir, "documents").select("doc_id", F.xxhash64("text").alias("was"), F.col("text").alias("whole"))
    now = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    changed = came.select("doc_id", "was").join(now.select("doc_id", "text_id"), "doc_id").where("was != text_id").distinct()
    both = changed.join(came, ["doc_id", "was"]).join(now, ["doc_id", "text_id"])
    cut = F.size(F.array_except(F.split("text", "\n", -1), F.split("whole", "\n", -1))) == 0
    return both.where(cut).select("doc_id", F.col("whole").alias("text"), "text_id").distinct()


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate class.

    A near copy may have lost most lines that it shares with its original, and
    the rest resembles nothing. So documents are compared both as they are and
    as they came, and no leftovers of copies stay.
    """
    return near_duplicates.one_of_each(spark, docs, before=stored(spark, _texts_before_cuts(spark, docs, source_dir)))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; documents that are mostly benchmark go."""
    return decontamination.decontaminated(docs, read_table(spark, source_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, ready for training: doc_id, n_tokens, ids."""
    encode, _ = byte_pairs.byte_bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", encode(docs["text"]).alias("ids")).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, source_dir))
    return docs
