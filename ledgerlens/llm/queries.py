"""The operators applied to the tables of a source folder, with production settings.

Each function takes (spark, source_dir) and returns one row for each document
or each result, from all rows and whole texts. Tokenizer files are read from
``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_pairs,
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    periodic_runs,
    quality,
    substring_dedup,
    token_counts,
    toxicity,
    vector_search,
    whitening,
)
from ledgerlens.llm.common import fold, is_held_out, read_table, stored
from ledgerlens.operators.sequence import sequenced

#: Scores from here on count as label 1.
CUTOFF = 0.3
TOKEN_LIMIT = 512
#: A mix has this many times the words of all sources, which have these weights by turns in the order of their names.
MIX_SHARE = 1.5
MIX_WEIGHTS = (3, 1, 2)


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score.

    Profiles come from the documents outside the held-out quarter.
    """
    docs = read_table(spark, source_dir, "documents")
    profiles = language.learn_profiles(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", language.identifier(profiles)(F.col("text")).alias("found"))
    return found.select("doc_id", is_held_out("doc_id", 4, 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without runs of lines seen before: doc_id, text, n_lines, n_removed."""
    found = line_dedup.without_repeated_lines(read_table(spark, source_dir, "documents"))
    return found.select("row.doc_id", "text", "n_lines", "n_removed")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is in the benchmark, and a digest of the items found."""
    docs = read_table(spark, source_dir, "documents")
    found = decontamination.contamination(docs.select("doc_id", "text"), read_table(spark, source_dir, "benchmark")).select("row.doc_id", "found")
    counted = found.select("doc_id", "found.n_words", decontamination.n_marked(F.col("found.runs")).alias("n_hit"), F.array_sort("found.items").alias("items"))
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id, n_links."""
    return near_duplicates.near_duplicate_classes(spark, read_table(spark, source_dir, "documents")).select("doc_id", "class_id", "n_links")


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that no earlier document has in a long passage, as counts and a digest."""
    kept = substring_dedup.without_repeated_passages(spark, read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector: query_id, rank, vec_id, score."""
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_search.search(rows.where(F.col("vec_id") % 100 == 0), rows)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic: doc_id, held_out, score, predicted.

    The network learns from labels outside the held-out quarter.
    """
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(fold("doc_id", 4) != 2).select("doc_id", F.col("toxic").alias("label"))
    net = toxicity.fit(*toxicity.training_sample(docs, labels))
    scored = docs.select("doc_id", is_held_out("doc_id", 4, 2).alias("held_out"), toxicity.scored(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def byte_pair_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    encode, decode = byte_pairs.byte_bpe(spark, _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    tokens = read_table(spark, source_dir, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is of good quality: doc_id, held_out, score, predicted.

    Labels of the held-out fifth are not used; one of the other folds shapes the curve.
    """
    stats = stored(spark, read_table(spark, source_dir, "documents").select("doc_id", quality.statistics("text").alias("stats")))
    labels = read_table(spark, source_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(stats.join(labels, "doc_id").select("stats", "label", (fold("doc_id", 5) == 1).alias("calibrate")))
    scored = stats.select("doc_id", is_held_out("doc_id", 5, 0).alias("held_out"), quality.scored(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The size of every document: doc_id, n_bytes, n_tokens, over_limit."""
    count = token_counts.token_counter(spark, _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    docs = read_table(spark, source_dir, "documents")
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count(docs["text"]).alias("n_tokens"))
    return sizes.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document (doc_id, text): their number, the longest, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs.periodic_runs()(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.text")
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    length, period = -F.col("longest.shortness"), F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def whitened_components(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """The whitened components of all complete ``vectors`` (vec_id, vector: array of long), a row for each.

    Also the number of vectors, each one's exact ``deviation`` (null if beyond a
    long), the share of the variance that a component explains, and how far the
    result is from uncorrelated components of variance one.
    """
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], columns)
    rows = stored(spark, whitening.whitened(vectors.select("vec_id", "vector"), model))
    explained = F.array(*[F.lit(float(part)) for part in model.variances / (model.variance or 1.0)])
    return rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(rows, model)).alias("identity_error"),
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document a mix of all sources by weight takes: doc_id, size, source_size, target, taken (in words)."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = sequenced(sources, [], [F.col("source").asc_nulls_last()], rank="place")
        return ranked.withColumn("weight", F.get(F.array(*map(F.lit, MIX_WEIGHTS)), (F.col("place") - 1) % len(MIX_WEIGHTS)))

    mix = mixing.mixture(spark, read_table(spark, source_dir, "documents"), weigh, share=MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", "taken")
