"""N-gram Jaccard join with Bayesian pruning of MinHash candidates.

Texts are sets of runs of five words. Texts that agree on a band of their
MinHash signature are candidates. The signatures of a pair are compared a few
values at a time, and the pair is dropped as soon as the chance that its
similarity reaches the threshold, given the matches so far, falls below a
tolerance. Texts tied by the pairs that stay form small families, within which
every pair is verified exactly on the full sets.

Copies of one text count as one. Large groups are split into blocks that meet
each other in separate tasks, and only links to a group's first text leave a
task, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored
from ledgerlens.llm.components import components
from ledgerlens.llm.word_hashes import hashed_words, run_hashes, slices

WORDS = 5
THRESHOLD = 0.8
BANDS = 32
ROWS = 5
VALUES = BANDS * ROWS
#: Values compared before the next decision, and the chance below which a pair is dropped.
STEP = 32
TOLERANCE = 1e-6
#: Texts of one group that meet in a task.
BLOCK = 512


def shingles(texts: list[str]) -> list[np.ndarray]:
    """Distinct hashes of the runs of five words of each text; a shorter text is one run."""
    split = [text.lower().encode("utf-8", "surrogatepass").split() for text in texts]
    hashes, starts = hashed_words(split)
    n = np.diff(starts)
    full = np.arange(len(hashes)) + WORDS <= np.repeat(starts[1:], n)
    at = np.flatnonzero(full)
    runs = run_hashes(hashes, at, WORDS)
    bounds = np.searchsorted(at, starts)
    return [np.unique(runs[bounds[k] : bounds[k + 1]]) if size >= WORDS or not size else run_hashes(hashes, starts[k : k + 1], size) for k, size in enumerate(n.tolist())]


def signature(shingle: np.ndarray, factors: np.ndarray) -> bytes | None:
    """The MinHash values, 16 bits each; None for an empty set."""
    if not len(shingle):
        return None
    least = np.full(len(factors), 2**64 - 1, np.uint64)
    values = shingle.view(np.uint64)
    for at in range(0, len(values), 1024):
        mixed = factors[:, None] * values[at : at + 1024]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        least = np.minimum(least, mixed.min(axis=1))
    return (least >> np.uint64(7)).astype(np.uint16).tobytes()


def least_matches(threshold: float, tolerance: float, values: int, step: int) -> dict[int, int]:
    """After how many compared values a pair needs how many matches to stay.

    With all similarities equally likely beforehand, the chance of at least the
    threshold after m of n matches is that of at most m hits in n + 1 tries.
    """
    out = {}
    for n in range(step, values + 1, step):
        total, m = 0.0, 0
        while True:
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if total >= tolerance:
                break
            m += 1
        out[n] = m
    return out


def pairs(group: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of each group (rows are sorted by group); sides 1 and 2 only meet each other."""
    first = np.arange(len(group))
    for apart in range(1, len(group)):
        first = first[first + apart < len(group)]
        first = first[group[first] == group[first + apart]]
        if not len(first):
            return
        meet = (side[first] == 0) | (side[first] != side[first + apart])
        yield first[meet], first[meet] + apart


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row that links (a, b) tie it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches cut anew so that no group (first column) is divided."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (rest and rest[-1].column(0)[-1].as_py() != key[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)] if cut else rest)
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def in_blocks(rows: DataFrame, group: str, node: str, block: int) -> DataFrame:
    """Deal ``rows`` out so that every two rows of a group meet in some task, with at most about 2 * ``block`` rows of it.

    Adds ``meeting``, the key of such a group of rows, and ``side``: 0 where all
    rows meet, else the block (1 or 2) whose rows meet those of the other.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64(F.col(node), F.lit("block")), F.col("blocks")).cast("int")
    dealt = rows.join(sizes, group).withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    meeting = F.xxhash64(F.col(group), F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select("*", meeting.alias("meeting"), side.alias("side")).drop("members", "blocks", "own", "other")


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_id (a hash of the text) and the MinHash signature, null for a text without words."""
    factors = np.random.default_rng(1).integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.arrow_udf("binary")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array([signature(own, factors) for _, bodies in slices(texts) for own in shingles(bodies)], pa.binary())

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), sign("text").alias("signature"))


def candidate_links(signed: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links (a, b) that tie together all texts whose pairs survive the pruning."""
    width = 2 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)])
    banded = signed.where(F.col("signature").isNotNull()).select("text_id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low != high").select("band")
    members = banded.join(shared, "band").distinct()
    # Buckets with the same members need only one comparison.
    kinds = members.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("mix"), F.min("text_id").alias("low"))
    single = kinds.groupBy("n", "mix", "low").agg(F.min("band").alias("band")).select("band")
    texts = signed.where(F.col("signature").isNotNull()).groupBy("text_id").agg(F.min("signature").alias("signature"))
    rows = in_blocks(members.join(single, "band"), "band", "text_id", BLOCK).join(texts, "text_id")
    needed = least_matches(threshold, tolerance, VALUES, STEP)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            group, side, node = (table.column(k).to_numpy() for k in range(3))
            signs = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint16).reshape(len(group), VALUES)
            root = np.arange(len(group))
            for a, b in pairs(group, side):
                matches = np.zeros(len(a), np.int64)
                for n, least in needed.items():
                    matches += (signs[a, n - STEP : n] == signs[b, n - STEP : n]).sum(axis=1)
                    stays = matches >= least
                    a, b, matches = a[stays], b[stays], matches[stays]
                if len(a):
                    root = roots(len(group), np.concatenate((a, np.arange(len(group)))), np.concatenate((b, root)))
            tied = np.flatnonzero(root != np.arange(len(group)))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

    sorted_rows = rows.select("meeting", "side", "text_id", "signature").repartition("meeting").sortWithinPartitions("meeting")
    return sorted_rows.mapInArrow(prune, "a long, b long").where("a != b")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets."""
    sizes = [len(own) for own in sets]
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    out = np.zeros((len(sets), len(sets)))
    for start in range(0, int((count > 1).sum()), 4096):
        some = (column >= start) & (column < start + 4096)
        there = np.zeros((len(sets), 4096), np.float32)
        there[row[some], column[some] - start] = 1
        out += there @ there.T
    return out


def verified_links(docs: DataFrame, families: DataFrame, threshold: float) -> DataFrame:
    """Exact links within families (text_id, family): for each text and task a, its links n, and b, the first text it is tied to."""
    limit = Fraction(str(threshold))
    over, under = limit.numerator, limit.denominator

    @F.arrow_udf("binary")
    def to_sets(texts: pa.Array) -> pa.Array:
        return pa.array([own.tobytes() for _, bodies in slices(texts) for own in shingles(bodies)], pa.binary())

    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_id"), "text")
    # Families grow with the corpus: sort and merge from the start instead of broadcasting them while they are few.
    sets = texts.join(families.hint("merge"), "text_id").select("text_id", "family", to_sets("text").alias("elements")).dropDuplicates(["text_id"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            group, side, node = (table.column(k).to_numpy() for k in range(3))
            bounds = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
            out: list[tuple[int, int, int]] = []
            for start, end in zip(bounds, bounds[1:], strict=False):
                sets = [np.frombuffer(own, np.int64) for own in table.column(3)[start:end].to_pylist()]
                common, size = overlaps(sets), np.array([len(own) for own in sets])
                linked = common * under >= (size[:, None] + size - common) * over
                own = side[start:end]
                linked &= (own[:, None] == 0) | (own[:, None] != own)
                np.fill_diagonal(linked, False)
                root = roots(len(sets), *np.nonzero(linked))
                out += zip(node[start:end].tolist(), linked.sum(axis=1).tolist(), node[start:end][root].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], ["a", "n", "b"])

    rows = in_blocks(sets, "family", "text_id", BLOCK).select("meeting", "side", "text_id", "elements")
    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(verify, "a long, n long, b long").where("n > 0")


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """A row for each row of ``docs``: doc_id, text_id, class_id, n_links.

    Documents are in one class if a chain of links joins them: equal texts, or
    texts whose sets of five-word runs (words between white space, in lower
    case) have a Jaccard similarity of ``threshold`` or more. ``class_id`` is
    the least doc_id of the class; ``n_links`` counts the other texts that the
    document's text is linked to, however many copies they have. A text without
    words, or a null one, is a class of its own without links.
    """
    signed = stored(spark, signatures(docs))
    tied = components(spark, candidate_links(signed, threshold, tolerance))
    families = tied.select(F.col("node").alias("text_id"), F.col("root").alias("family")).union(tied.select("root", "root").distinct())
    links = stored(spark, verified_links(docs, families, threshold))
    classes = components(spark, links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("n").alias("n_links"))
    of_text = counted.join(classes.select(F.col("node").alias("text_id"), "root"), "text_id", "left")
    placed = signed.join(of_text, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    least = placed.where(F.col("signature").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("class_id"))
    own: Column = F.when(F.col("signature").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return placed.join(least, "root", "left").select("doc_id", "text_id", own.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, before: DataFrame | None = None) -> DataFrame:
    """``docs`` with one document of each class, that with the least id; all columns stay.

    Rows that repeat both id and text count as one. Documents without words, or
    without an id, all stay. ``before`` holds earlier texts of some documents
    (doc_id, text, and text_id: a hash of the text now): a document also goes if
    its earlier text is a near duplicate of any text of a document before it.
    """
    texts = docs.select("doc_id", "text")
    classes = near_duplicate_classes(spark, texts if before is None else texts.union(before.select("doc_id", "text")), threshold)
    later = classes.where("doc_id != class_id").select(F.col("doc_id").alias("id"), "text_id")
    if before is not None:
        later = stored(spark, later)
        changed = before.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("was"), F.col("text_id").alias("now"))
        later = later.union(later.join(changed.withColumnRenamed("was", "text_id"), ["id", "text_id"]).select("id", "now"))
    goes = later.distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_id"))
    stays = rows.join(goes, ["id", "text_id"], "left_anti")
    whole = stays.where(F.col("id").isNull() | (F.trim(F.coalesce("row.text", F.lit(""))) == ""))
    single = stays.where(F.col("id").isNotNull() & (F.trim(F.coalesce("row.text", F.lit(""))) != "")).dropDuplicates(["id", "text_id"])
    return single.select("row.*").union(whole.select("row.*"))
