"""Mixes sources of text so that each gives a set share of the words.

The wanted words of a source, over the words it has, are the copies that each
of its documents is expected to give. Documents are laid out one after the other
with these expected copies as lengths, a random offset is added, and a document
is taken once for each whole number that its stretch crosses. So every document
comes the whole number of times just below or above what is expected, and a
source's words miss their target by no more than one document.

A document longer than a set share of its source's target is laid out in
passages instead, so that one long text cannot miss the target either.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

#: White space of ASCII parts words.
WORD = r"[^\x20\x09-\x0D]+"
#: The longest passage, as a share of its source's target.
PASSAGE = 0.01
#: Documents of a source that are laid out together.
STRETCH = 5_000
#: Offsets are fractions with this denominator, so that adding them is exact.
OFFSETS = 1024


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight): together ``share`` times all words, by weight.

    No target exceeds ``most`` times its source's size; what is over goes to the
    others by weight, until none is above.
    """
    limit = F.col("source_size") * most
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    part, full = 0.0, -1
    while True:
        # Sources that reach their limit stay there, as the part of the others only grows.
        at_limit = F.col("weight") * part >= limit
        now = sources.agg(
            F.count_if(at_limit), F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0))
        ).first()
        if now[0] == full or not now[2]:
            break
        full, part = now[0], (total - now[1]) / now[2]
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(part if now[2] else math.inf)))


def mixture(
    spark: SparkSession,
    docs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame],
    share: float = 1.0,
    most: float = 2.0,
    passage: float = PASSAGE,
    seed: int = 0,
) -> DataFrame:
    """A row for each row of ``docs`` (doc_id, source, text): size, source_size, target, copies and taken.

    ``weigh`` adds ``weight`` to the table of sources (source, source_size); a null
    source is one of its own. ``copies`` says how often each passage of the text is
    taken (one number for a text that stays whole; see ``taken_texts``), ``taken``
    how many words that makes. No passage is taken more than ``most`` times,
    rounded up. Texts without words, null ones included, are not taken. The same
    rows and ``seed`` give the same mix; rows alike in id, text size and source
    may swap places.
    """
    sizes = stored(spark, docs.select("doc_id", "source", n_words("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("version")))
    sources = stored(spark, sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")))
    weighted = with_targets(stored(spark, weigh(sources)), share, most).select(F.col("source").alias("name"), "source_size", "docs", "target")
    own = sizes.join(weighted, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    longest = F.greatest(F.lit(1.0), F.col("target") * passage)
    # A hot source is laid out in many stretches, one after the other.
    placed = own.select(
        "*",
        F.ceil(F.col("size") / longest).alias("passages"),
        F.pmod(F.xxhash64("version"), F.ceil(F.col("docs") / STRETCH)).alias("stretch"),
    )
    stretches = placed.groupBy("source", "stretch").agg(F.sum("passages").alias("all"))
    earlier = F.sum("all").over(Window.partitionBy("source").orderBy("stretch")) - F.col("all")
    offsets = stretches.select(F.col("source").alias("name"), F.col("stretch").alias("at"), earlier.alias("offset"))
    # Passages lie from short to long and back, so that neighbours are about alike, also where stretches meet.
    length = F.col("size") / F.greatest("passages", F.lit(1))
    order = Window.partitionBy("source", "stretch").orderBy(F.when(F.col("stretch") % 2 == 0, length).otherwise(-length), "version", "doc_id")
    laid = placed.withColumn("within", F.sum("passages").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("passages"))
    joined = laid.join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("stretch") == F.col("at")), "left")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shift = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSETS)) / OFFSETS
    crossed = lambda place: F.floor((F.col("before") + place) * F.col("rate") + F.col("shift"))
    steps = F.when(F.col("passages") > 0, F.sequence(F.lit(0).cast("long"), F.col("passages") - 1)).otherwise(F.array().cast("array<bigint>"))
    ready = joined.withColumns({"before": F.col("offset") + F.col("within"), "rate": rate, "shift": shift})
    mixed = ready.withColumn("copies", F.transform(steps, lambda k: crossed(k + 1) - crossed(k)))
    words = lambda k: passage_end(k + 1) - passage_end(k)
    taken = F.aggregate(F.transform("copies", lambda n, k: n * words(k)), F.lit(0).cast("long"), lambda a, b: a + b)
    return mixed.select("doc_id", "source", "version", "size", "source_size", "target", "copies", taken.alias("taken"))


def passage_end(k: Column) -> Column:
    """The number of words in the first ``k`` passages of a text: passages differ by one word at most."""
    return F.floor(k.cast("long") * F.col("size") / F.size("copies")).cast("long")


def taken_texts(docs: DataFrame, mix: DataFrame, seed: int = 0) -> DataFrame:
    """The texts of a ``mixture``, one row for each time that a passage is taken: doc_id, passage, text.

    A text that stays whole is unchanged; in others the words of a passage are
    joined by one space. Rows that repeat both doc_id and text count once.
    """
    texts = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("version")).dropDuplicates(["doc_id", "version"])
    plan = mix.where("taken > 0").dropDuplicates(["doc_id", "version"]).select(F.col("doc_id").alias("id"), F.col("version").alias("v"), "size", "copies")
    both = texts.join(plan, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v")))
    parts = both.select("doc_id", "text", "size", "copies", F.posexplode("copies").alias("passage", "times")).where("times > 0")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    start = passage_end(F.col("passage"))
    some = F.array_join(F.slice(words, start.cast("int") + 1, (passage_end(F.col("passage") + 1) - start).cast("int")), " ")
    cut = parts.select("doc_id", "passage", F.when(F.size("copies") == 1, F.col("text")).otherwise(some).alias("text"), "times")
    return cut.select("doc_id", "passage", "text", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).drop("col")
