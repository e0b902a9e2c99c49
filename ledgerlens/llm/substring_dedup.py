"""Removes long word sequences that a document with a smaller id already has.

Hashing every window of every document would cost many times the text. Instead,
short windows are hashed at chosen places only: those whose number modulo
``PERIOD`` is in ``COVER``. The differences of ``COVER`` take every value modulo
``PERIOD``, so two equal stretches of ``length`` words, wherever they lie, have
such an anchor at the same place in both. Only around anchors that another
document shares are the full windows hashed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.word_hashes import hashed_words, run_hashes, slices

LENGTH = 50
#: A perfect difference set: each remainder but 0 is the difference of one pair.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])


def _split(texts: list[str]) -> list[list[bytes]]:
    """Words between white space of ASCII."""
    return [text.encode("utf-8", "surrogatepass").split() for text in texts]


def _anchors(hashes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all texts with ``length`` words or more: hashes of the anchors, their places, and their texts."""
    span = length - PERIOD + 1
    n = np.diff(starts)
    place = np.arange(len(hashes)) - np.repeat(starts[:-1], n)
    room = np.repeat(n, n)
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (room >= length) & (place + span <= room))
    return run_hashes(hashes, at, span), at, np.repeat(np.arange(len(n)), n)[at]


def _texts(docs: DataFrame) -> DataFrame:
    """Documents with an id and a text, dealt out by id once for all steps that read them."""
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return rows.select("doc_id", "text", F.xxhash64("text").alias("version")).repartition("doc_id")


def _copies(docs: DataFrame) -> DataFrame:
    """Rows whose whole text a document with a smaller id has: doc_id, version."""
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("version"), F.xxhash64(F.lit(1), "text").alias("check"))
    firsts = rows.groupBy("version", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(firsts, ["version", "check"]).where("doc_id > first").select("doc_id", "version").distinct()


def _shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors that different texts have, by document: doc_id, shared, later (those that a smaller id has)."""
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("version"), "text")
    kind = dict(rows.dtypes)["doc_id"]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, bodies in slices(batch.column(2)):
                found, _, text = _anchors(*hashed_words(_split(bodies)), length)
                text = pa.array(text + start)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(text), batch.column(1).take(text), pa.array(found)], ["doc_id", "version", "anchor"])

    found = rows.mapInArrow(anchors, f"doc_id {kind}, version long, anchor long")
    sums = found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.min("version").alias("low"), F.max("version").alias("high"))
    both = found.select("doc_id", "anchor").join(sums.where("low != high").select("anchor", "first"), "anchor")
    return both.groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("first") < F.col("doc_id"), F.col("anchor"))).alias("later"))


def _windows(texts: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """Every full window around a shared anchor: doc_id, its hash in two parts, and whether a smaller id may have it."""
    kind = dict(texts.dtypes)["doc_id"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, later = batch.column(2), batch.column(3)
            for start, bodies in slices(batch.column(1)):
                hashes, starts = hashed_words(_split(bodies))
                found, at, text = _anchors(hashes, starts, length)
                bounds = np.searchsorted(text, np.arange(len(bodies) + 1))
                marks = np.zeros((2, len(hashes) + 1), np.int64)
                for k in range(len(bodies)):
                    own = slice(bounds[k], bounds[k + 1])
                    last = starts[k + 1] - length
                    for row, known in enumerate((shared, later)):
                        hit = at[own][np.isin(found[own], known[start + k].values.to_numpy())]
                        np.add.at(marks[row], np.maximum(hit - PERIOD + 1, starts[k]), 1)
                        np.add.at(marks[row], np.minimum(hit, last) + 1, -1)
                near, after = marks.cumsum(axis=1)[:, :-1] > 0
                place = np.flatnonzero(near)
                owner = np.searchsorted(starts, place, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner + start)), pa.array(run_hashes(hashes, place, length)), pa.array(run_hashes(hashes, place, length, 1)), pa.array(after[place])],
                    ["doc_id", "window", "check", "later"],
                )

    return texts.join(anchors, "doc_id").select("doc_id", "text", "shared", "later").mapInArrow(windows, f"doc_id {kind}, window long, check long, later boolean")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Words of each document that stay: doc_id, n_words, n_removed, text (words joined by one space).

    A word goes if it lies in a window of ``length`` words that also starts in a
    document with a smaller id; windows are judged on the input. Documents with
    the same id do not count against each other. A row without an id keeps all
    its words, and one without text has none. ``length`` is at least 36.
    """
    anchors, copies = stored(spark, _shared_anchors(docs, length)), stored(spark, _copies(docs))
    texts = _texts(docs)
    originals = texts.join(copies, ["doc_id", "version"], "left_anti")
    windows = _windows(originals, anchors, length)
    firsts = windows.groupBy("window", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("window", "check", "first")
    gone = windows.where("later").join(firsts, ["window", "check"]).where("first < doc_id").groupBy("doc_id").agg(F.collect_set("window").alias("gone"))

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def cut(bodies: pa.Array, gone: pa.Array, copy: pa.Array) -> pa.Array:
        out = []
        for body, windows, whole in zip(bodies, gone, copy.to_pylist(), strict=True):
            words = _split([body.as_py() or ""])[0]
            n = len(words)
            if n >= length and whole:
                words = []
            elif n >= length and windows.is_valid:
                hashes, _ = hashed_words([words])
                hit = np.isin(run_hashes(hashes, np.arange(n - length + 1), length), windows.values.to_numpy())
                edge = np.zeros(n + 1, np.int64)
                edge[: len(hit)] += hit
                edge[length:] -= hit
                words = [words[k] for k in np.flatnonzero(edge.cumsum()[:n] == 0)]
            out.append({"n_words": n, "n_removed": n - len(words), "text": b" ".join(words).decode("utf-8", "surrogatepass")})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    marked = texts.join(gone, "doc_id", "left").join(copies.withColumn("copy", F.lit(True)), ["doc_id", "version"], "left")
    rest = docs.where(F.col("doc_id").isNull() | F.col("text").isNull()).select("doc_id", "text", F.lit(None).cast("array<long>").alias("gone"), F.lit(None).cast("boolean").alias("copy"))
    return marked.select("doc_id", "text", "gone", "copy").union(rest).select("doc_id", cut("text", "gone", "copy").alias("cut")).select("doc_id", "cut.*")
