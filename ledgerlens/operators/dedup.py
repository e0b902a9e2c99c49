"""Keep the first row of every repeated key, in stored order.

The source system inserts rows in file order and ignores any row whose key is
already taken, so a repeated key keeps its first stored row — even when a later
row is a newer version of the record.

Plan shape: for every key, one aggregation of (count, ``min(position)``) per
key value — partial aggregation on the map side, so a key repeated millions
of times collapses before the shuffle — keeping only values stored more than
once. That set is joined back to the rows; it is normally small and is then
broadcast (after its size is checked), so the rows are never shuffled. No
window over the key is used: a window would pull every copy of a hot key
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_measured
from ledgerlens.sources.raw import POSITION

DUPLICATE = "_is_duplicate"


def repeated_key_sets(rows: DataFrame, keys: tuple[tuple[str, ...], ...]) -> list[DataFrame]:
    """Per key: the values stored more than once, with their first position."""
    return [
        rows.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_copies"), F.min(POSITION).alias(f"_first_position_{i}"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
        for i, key in enumerate(keys)
    ]


def apply_repeated(
    rows: DataFrame, keys: tuple[tuple[str, ...], ...], measured: list[tuple[DataFrame, int]]
) -> DataFrame:
    """Join the measured repeated-key sets back and add ``_is_duplicate``."""
    out = rows
    flags = []
    for i, (key, side) in enumerate(zip(keys, measured)):
        out = join_measured(out, side, list(key), "left")
        flags.append(F.coalesce(F.col(POSITION) != F.col(f"_first_position_{i}"), F.lit(False)))
    flag = flags[0]
    for f in flags[1:]:
        flag = flag | f
    return out.withColumn(DUPLICATE, flag).drop(*[f"_first_position_{i}" for i in range(len(keys))])
