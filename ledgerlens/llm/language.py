"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters, word borders included), most frequent first. A document is
ranked the same way and given the language whose profile is nearest by
out-of-place distance: the sum, over the document's n-grams, of how far each
one's rank is from its rank in the profile, where an n-gram that the profile
lacks counts as far as can be.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Language given to a document without text or without a letter.
UNDETERMINED = "und"
PROFILE_SIZE = 400
#: A text is in a language if it scores this share of what all but a thousandth of the labelled texts score.
LEAST_SHARE = 0.7
SPACE = 32
#: N-grams that a task gathers before it counts them.
PENDING = 1 << 20
_SHIFT = 21  # bits of a Unicode code point


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter; packed to bits."""
    return np.packbits(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))


def gram_codes(text: str, letters: np.ndarray) -> np.ndarray:
    """The n-grams of a text as integers, in no order; empty without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    is_letter = letters[points]
    if not is_letter.any():
        return np.empty(0, np.int64)
    points = np.where(is_letter, points, SPACE)
    points = np.concatenate(([SPACE], points, [SPACE]))
    space = points == SPACE
    keep = np.ones(len(points), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    points, space = points[keep], space[keep]
    pairs = (points[:-1] << _SHIFT) | points[1:]
    triples = (pairs[:-1] << _SHIFT) | points[2:]
    return np.concatenate((points[~space], pairs, triples[~space[1:-1]]))


def ranked_grams(text: str, letters: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by code."""
    grams, counts = np.unique(gram_codes(text, letters), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _added(counted: tuple[np.ndarray, np.ndarray] | None, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their counts after some more of them."""
    grams, counts = np.unique(codes, return_counts=True)
    if counted is None:
        return grams, counts
    both, at = np.unique(np.concatenate((counted[0], grams)), return_inverse=True)
    total = np.zeros(len(both), np.int64)
    np.add.at(total, at, np.concatenate((counted[1], counts)))
    return both, total


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The profile of every language in ``docs``, counted over all its rows.

    Rows without a language or text teach nothing. What reaches the caller is
    bounded by ``size`` n-grams for each language.
    """
    packed = letter_table()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.unpackbits(packed).astype(bool)
        for batch in batches:
            counted: dict[str, tuple[np.ndarray, np.ndarray]] = {}
            pending: dict[str, list[np.ndarray]] = {}
            size = 0
            for at, (name, body) in enumerate(zip(batch.column(0), batch.column(1), strict=True), 1):
                codes = gram_codes(body.as_py(), letters)
                pending.setdefault(name.as_py(), []).append(codes)
                size += len(codes)
                if size >= PENDING or at == batch.num_rows:
                    for lang_name, some in pending.items():
                        counted[lang_name] = _added(counted.get(lang_name), np.concatenate(some))
                    pending, size = {}, 0
            for lang_name, (grams, counts) in counted.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang_name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in top.collect():
        profiles.setdefault(row["lang"], []).append((row["place"], row["gram"]))
    return {name: np.array([gram for _, gram in sorted(places)], np.int64) for name, places in sorted(profiles.items())}


def identifier(profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Callable[[Column], Column]:
    """A column function from text to struct(lang, score).

    ``score`` is 1 less the mean out-of-place distance as a share of the
    largest possible: 0 when the document shares no n-gram with any profile.
    A null text, one without letters, or any text when there are no profiles
    gives ``und`` and 0. Equal distances go to the first language by name.
    """
    names = list(profiles)
    grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
    places = np.full((len(grams), len(names)), -1, np.int32)
    for column, profile in enumerate(profiles.values()):
        places[np.searchsorted(grams, profile), column] = np.arange(len(profile))
    packed = letter_table()

    def nearest(text: str | None, letters: np.ndarray) -> tuple[str, float]:
        own = ranked_grams(text, letters, size) if text and names else grams[:0]
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        theirs = np.where((grams[at] == own)[:, None], places[at], -1)
        off = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(off.argmin())
        return names[best], 1 - float(off[best]) / (size * len(own))

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = np.unpackbits(packed).astype(bool)
        for batch in batches:
            found = [nearest(text.as_py(), letters) for text in batch]
            yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return identify


def least_scores(docs: DataFrame, identify: Callable[[Column], Column], text: str = "text", lang: str = "lang") -> dict[str, float]:
    """The least score of a text in each language, from labelled documents that the profiles were not learned from.

    It lies well below nearly all of their scores, so that unusual texts stay;
    other languages and random letters score lower still.
    """
    found = docs.where(F.col(lang).isNotNull()).select(identify(F.col(text)).alias("found")).select("found.lang", "found.score")
    low = found.groupBy("lang").agg(F.percentile_approx("score", 0.001, 100_000).alias("low")).collect()
    return {row["lang"]: LEAST_SHARE * row["low"] for row in low}
