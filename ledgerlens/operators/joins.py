"""Joins of a large table with a side that is usually, but not provably, small.

Repeated keys and orphan references are rare in billing exports, so the sets
that the loader joins back onto a raw table (repeated key values, missing
parent keys) are normally tiny. Such a set is materialized once (``measure``),
so Spark knows its size in bytes and picks the join: a broadcast under
``spark.sql.autoBroadcastJoinThreshold``, else a shuffled join, where adaptive
execution splits skewed keys.

For a few columns of a stored table Spark only has an estimate from the size of its
compressed files, which can be far too low; ``join_shuffled`` never broadcasts them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame


def measure(sides: list[DataFrame]) -> list[tuple[DataFrame, int]]:
    """Persist and count each side; the counts run as concurrent Spark jobs."""
    kept = [s.persist(StorageLevel.MEMORY_AND_DISK) for s in sides]
    if not kept:
        return []
    with ThreadPoolExecutor(max_workers=len(kept)) as pool:
        counts = list(pool.map(lambda s: s.count(), kept))
    return list(zip(kept, counts))


def join_measured(big: DataFrame, side: tuple[DataFrame, int], on: list[str] | Column, how: str = "left") -> DataFrame:
    """Join ``big`` with a measured side."""
    return big.join(side[0], on, how)


def join_shuffled(df: DataFrame, growing: DataFrame, on: list[str] | str, how: str = "inner") -> DataFrame:
    """Join ``df`` with columns of a stored table that grows with the data."""
    return df.join(growing.hint("merge"), on, how)
