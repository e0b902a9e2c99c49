"""Approximate nearest neighbours with randomly rotated one-bit codes.

Every vector is taken relative to a common centre, rotated at random and kept
as the signs of its coordinates, with two numbers: its length and how well the
signs stand for it. From these the distance to a query can be estimated, with a
bound on the error that holds with high probability. Only vectors whose lower
bound is below the distance of the neighbours found so far are measured exactly.

Codes are built in blocks of rows. Blocks of queries meet blocks of codes as
single rows, so that Spark spreads the work and no task holds a whole side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block of codes and in a block of queries.
BLOCK = 4096
QUERY_BLOCK = 512
#: Width of the error bound: how many standard deviations an estimate may be off.
BOUND = 3.0
#: The centre is the mean of at most this many vectors.
CENTER_ROWS = 10_000


def usable(vector: str) -> Column:
    """Neither null nor empty nor zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths from the centre, and the inner products of unit vectors with their signs."""
    turned = (vectors - center) @ turn
    length = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.where(length > 0, length, 1)
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def inner_products(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The query's inner product with each vector of signs, read from its packed bits byte by byte."""
    padded = np.zeros(codes.shape[1] * 8)
    padded[: len(query)] = query
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    table = padded.reshape(-1, 8) @ bits.T  # for each byte of the code, the sum for each of its values
    return table[np.arange(codes.shape[1]), codes].sum(axis=1)


def nearest(query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, code: tuple[np.ndarray, np.ndarray, np.ndarray], center: np.ndarray, turn: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The ``k`` nearest distinct ids of a block, with exact distances."""
    bits, length, fit = code
    own = (query - center) @ turn
    size = float(np.linalg.norm(own))
    root = np.sqrt(len(own))
    cosine = inner_products(bits, own / size if size else own) / root / fit
    error = BOUND * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, len(own) - 1))
    least = length**2 + size**2 - 2 * length * size * np.minimum(1, cosine + error)
    order = np.argsort(least, kind="stable")
    best: dict[int, float] = {}
    limit, at, step = np.inf, 0, max(64, 4 * k)
    while at < len(order) and least[order[at]] <= limit:
        some = order[at : at + step]
        exact = np.sqrt(((vectors[some].astype(np.float64) - query) ** 2).sum(axis=1))
        for distance, vec_id in zip(exact.tolist(), ids[some].tolist(), strict=True):
            if vec_id != query_id and distance < best.get(vec_id, np.inf):
                best[vec_id] = distance
        top = sorted((distance, vec_id) for vec_id, distance in best.items())[:k]
        best = {vec_id: distance for distance, vec_id in top}
        # A little slack, so that rounding never hides a tie.
        limit = top[-1][0] ** 2 * (1 + 1e-9) + 1e-12 if len(top) == k else np.inf
        at += step
    return [(distance, vec_id) for vec_id, distance in best.items()]


_INDEX = "size int, ids binary, vectors binary, bits binary, length binary, fit binary"


def build_index(rows: DataFrame, seed: int = 11, center_rows: int = CENTER_ROWS) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Blocks of codes for all ``rows`` (vec_id, vector), and the centre for each dimension.

    Vectors of different dimensions get blocks of their own. The centre only
    shifts the codes; it comes from at most ``center_rows`` vectors.
    """
    sample = rows.select("vector").limit(center_rows)
    sums = sample.select(F.size("vector").alias("size"), F.posexplode("vector")).groupBy("size", "pos").agg(F.avg("col").alias("mean")).collect()
    centers = {size: np.zeros(size) for size in {row["size"] for row in sums}}
    for row in sums:
        centers[row["size"]][row["pos"]] = row["mean"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                members = np.flatnonzero(sizes == size)
                for at in range(0, len(members), BLOCK):
                    some = batch.take(pa.array(members[at : at + BLOCK]))
                    vectors = some.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                    turn = turns.setdefault(size, rotation(size, seed))
                    bits, length, fit = encode(vectors.astype(np.float64), centers.get(size, np.zeros(size)), turn)
                    cells = [some.column(0).to_numpy(), vectors, bits, length, fit]
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in cells]], ["size", "ids", "vectors", "bits", "length", "fit"])

    return rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).mapInArrow(blocks, _INDEX), centers


def search(queries: DataFrame, rows: DataFrame, k: int = 10, seed: int = 11) -> DataFrame:
    """The ``k`` nearest rows of each query: query_id, rank from 1, vec_id, score (Euclidean distance).

    Both tables have vec_id and vector. Vectors that are null, empty or zero or
    that hold a null or non-finite component take no part, nor do rows without
    an id. Only vectors of one dimension are compared. A query never finds its
    own id. An id that repeats stands for the nearest of its vectors, as query
    and as neighbour. Ties go to the smaller id; with fewer than ``k``
    candidates all are returned.
    """
    able = lambda df: df.where(F.col("vec_id").isNotNull() & usable("vector")).select("vec_id", "vector")
    index, centers = build_index(able(rows), seed)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_BLOCK):
                some = batch.slice(at, QUERY_BLOCK)
                yield pa.RecordBatch.from_arrays([pa.array([some.column(k).to_pylist()], kind) for k, kind in enumerate((pa.list_(pa.int64()), pa.list_(pa.list_(pa.float64()))))], ["asked", "query"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
                code = np.frombuffer(row["bits"], np.uint8).reshape(len(ids), -1), np.frombuffer(row["length"]), np.frombuffer(row["fit"])
                turn = turns.setdefault(size, rotation(size, seed))
                found = [
                    (query_id, vec_id, distance)
                    for query_id, query in zip(row["asked"], row["query"], strict=True)
                    if len(query) == size
                    for distance, vec_id in nearest(np.array(query), query_id, ids, vectors, code, centers.get(size, np.zeros(size)), turn, k)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    asked = able(queries).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).mapInArrow(pack, "asked array<long>, query array<array<double>>")
    found = index.crossJoin(asked).mapInArrow(compare, "query_id long, vec_id long, score double")
    distinct = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
