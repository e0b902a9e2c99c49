"""Deletes runs of lines that an earlier document, or an earlier place, already has.

Winnowing: of every ``min_lines`` consecutive lines, the one with the least hash
is kept as a fingerprint, and all other lines are left out. Two equal windows keep
the same line, so a repeated run always shares a fingerprint. The places of the
fingerprints are joined, and only where one has several places is the match
extended both ways: to the windows around it, each compared with the first place
that has the same lines. Windows that are not the first of their kind join into
runs, and the runs are deleted.

A short line may repeat by chance, so fewer than ``min_lines`` lines count only
where they hold ``min_words`` words or are the whole text. Their least lines are
fingerprints too; other lines are looked at again only if a short text has them.

All of it is DataFrame code. Groups of equal windows are only ever reduced to
their first place, and these are written before they are joined, so that Spark
can split the rows of a passage that fills a third of all documents.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

MIN_LINES = 3
#: Runs of fewer lines count from this many words on; words are what stands between white space.
MIN_WORDS = 50


def _lines(text: str) -> Column:
    return F.split(text, "\n", -1)


def _places(docs: DataFrame, reach: int) -> DataFrame:
    """A row for each line: its hash as ``fingerprint``, its place, and ``around``: the lines up to ``reach`` before and after it, null beyond the text."""
    measured = F.transform(_lines("text"), lambda line: F.struct(F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "version", measured.alias("lines"))
    beyond = F.array_repeat(F.lit(None).cast("struct<hash:bigint,words:int>"), reach)
    padded = texts.select("doc_id", "version", F.size("lines").alias("n_lines"), F.concat(beyond, "lines", beyond).alias("lines"))
    around = F.arrays_zip(*[F.slice("lines", k + 1, F.col("n_lines")).alias(str(k)) for k in range(2 * reach + 1)])
    rows = padded.select("doc_id", "version", "n_lines", F.posexplode(around).alias("place", "around"))
    return rows.withColumn("fingerprint", F.col("around")[str(reach)]["hash"])


def _windows(min_lines: int, min_words: int) -> list[tuple[Column, Column, Column]]:
    """The windows that a line of ``_places`` may be the fingerprint of: whether it is (the last of the least), whether a repeat is deleted, and the window."""
    out = []
    for size in range(1, min_lines + 1):
        for before in range(size):
            lines = [F.col("around")[str(min_lines - 1 - before + k)] for k in range(size)]
            hashes = [line["hash"] for line in lines]
            least = [F.col("fingerprint") <= value for value in hashes[:before]] + [F.col("fingerprint") < value for value in hashes[before + 1 :]]
            some_text = reduce(or_, [value != F.xxhash64(F.lit("")) for value in hashes])
            counts = F.lit(True) if size == min_lines else (sum(line["words"] for line in lines) >= min_words) | (F.col("n_lines") == size)
            window = F.struct((F.col("place") - before).alias("start"), F.lit(size).alias("size"), F.xxhash64(F.lit(size), *hashes).alias("content"), counts.alias("counts"))
            out.append((F.coalesce(reduce(and_, least, some_text), F.lit(False)), counts, window))
    return out


def _fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The rows of ``_places`` that are fingerprints, and those whose line is the fingerprint of a text shorter than ``min_lines``."""
    chosen = reduce(or_, [least & counts for least, counts, _ in _windows(min_lines, min_words)])
    places = _places(docs, min_lines - 1)
    if min_lines == 1:
        return places.where(chosen)
    short_texts = _places(docs.where(F.size(_lines("text")) < min_lines), min_lines - 1).where(chosen).select("fingerprint").distinct()
    return places.where(chosen).unionByName(places.where(~chosen).join(stored(docs.sparkSession, short_texts), "fingerprint", "left_semi"))


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines in windows that occur at an earlier place: doc_id, version, places (sorted)."""
    spark = docs.sparkSession
    fingerprints = stored(spark, _fingerprints(docs, min_lines, min_words))
    at = F.xxhash64("doc_id", "version", "place")
    shared = stored(spark, fingerprints.groupBy("fingerprint").agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low != high").select("fingerprint"))
    extended = F.array_compact(F.array(*[F.when(least, window) for least, _, window in _windows(min_lines, min_words)]))
    windows = stored(spark, fingerprints.join(shared, "fingerprint").select("doc_id", "version", F.inline(extended)))
    start = F.struct("doc_id", "version", "start")
    firsts = windows.groupBy("content").agg(F.min(start).alias("first"), F.max(start).alias("last")).where(F.col("first") != F.col("last"))
    later = windows.where("counts").join(stored(spark, firsts.select("content", "first")), "content").where(start > F.col("first"))
    lines = later.select("doc_id", "version", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("line"))
    return lines.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("places"))


def without_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """A row for each row of ``docs``: its other columns as struct ``row``, the text that stays, ``n_lines`` and ``n_removed``.

    A line goes if it lies in a run that also occurs earlier, in the order of
    doc_id (null first), then of lines. The run must have ``min_lines`` lines
    or ``min_words`` words, or be the whole text. What occurs earlier is judged
    on the input. Runs of blank lines only are no repeats. A null text stays
    null and has 0 lines. Rows that repeat both doc_id and text get the same
    result.
    """
    found = repeated_lines(docs.select("doc_id", F.xxhash64("text").alias("version"), "text"), min_lines, min_words).select(F.col("doc_id").alias("id"), F.col("version").alias("v"), "places")
    others = [F.col(name) for name in docs.columns if name != "text"]
    lines = docs.select(F.struct(*others).alias("row"), F.xxhash64("text").alias("version"), _lines("text").alias("lines"))
    both = lines.join(found, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v")), "left")
    places, n = F.col("places"), F.size("lines")
    begins = F.filter(places, lambda p, i: (i == 0) | (p > F.get(places, i - 1) + 1))
    ends = F.transform(F.filter(places, lambda p, i: (i == F.size(places) - 1) | (F.get(places, i + 1) > p + 1)), lambda p: p + 1)
    kept = F.flatten(F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(begins, F.array(n)), lambda a, b: F.slice("lines", a + 1, b - a)))
    final = F.when(places.isNull(), F.col("lines")).otherwise(kept)
    return both.select("row", final.alias("kept"), F.when(F.col("lines").isNull(), 0).otherwise(n).alias("n_lines")).select(
        "row", F.array_join("kept", "\n").alias("text"), "n_lines", F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("n_removed")
    )
