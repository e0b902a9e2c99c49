"""Row numbers and previous-row values per group, without one task per group.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task;
a reseller holding a third of all subscriptions would then be sorted by a
single task. ``sequenced`` gives the same ``row_number`` and ``lag`` results
with work spread over the cluster:

1. a global sort by (group, order) — range partitioning samples the data, so a
   hot group is cut into many partitions — checkpointed so that the partition
   layout is fixed for the next steps;
2. per (group, partition) chunk: its size, first row id and last values — an
   aggregation whose output has at most one row per partition for a group;
3. per group, a running sum of chunk sizes over the partitions it spans (a
   window whose rows per group are bounded by the partition count) gives each
   chunk's offset, and the previous chunk's last values;
4. inside a chunk, row ids are consecutive, so the row number is offset +
   (row id − first row id) + 1, and the previous value is a ``lag`` within the
   chunk, or the carried value for the chunk's first row.

A group key may be empty (``[]``): the whole table is then ranked, as for a
report ordered over all accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_shuffled

PID, RID, FIRST, OFFSET, GROUP = "_seq_pid", "_seq_rid", "_seq_first", "_seq_offset", "_seq_group"


def sequenced(
    df: DataFrame,
    group: list[str],
    order: list[Column | str],
    rank: str = "row_number",
    previous: dict[str, str] | None = None,
) -> DataFrame:
    """``df`` plus ``rank`` (1, 2, ... per group in ``order``) and, for each
    ``previous`` entry ``{column: alias}``, the previous row's value of ``column``.

    ``order`` must make rows unique within a group (add the key as a tie-break).
    """
    previous = previous or {}
    keyed = df.withColumn(GROUP, F.struct(*[F.col(g) for g in group]) if group else F.lit(0))
    ordered = keyed.orderBy(F.col(GROUP), *order).checkpoint(eager=True)
    rows = ordered.select("*", F.spark_partition_id().alias(PID), F.monotonically_increasing_id().alias(RID))

    carried = {c: f"_seq_last_{i}" for i, c in enumerate(previous)}
    chunks = rows.groupBy(GROUP, PID).agg(
        F.count(F.lit(1)).alias("_seq_n"),
        F.min(RID).alias(FIRST),
        *[F.max_by(F.col(c), F.col(RID)).alias(last) for c, last in carried.items()],
    )
    across = Window.partitionBy(GROUP).orderBy(PID)
    chunks = chunks.select(
        GROUP,
        PID,
        FIRST,
        F.coalesce(F.sum("_seq_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            OFFSET
        ),
        *[F.lag(last).over(across).alias(f"{last}_prev") for last in carried.values()],
    )
    # Without groups there is one chunk for each partition, else up to one for each group.
    joined = join_shuffled(rows, chunks, [GROUP, PID]) if group else rows.join(F.broadcast(chunks), [GROUP, PID])
    within = Window.partitionBy(GROUP, PID).orderBy(RID)
    first_in_chunk = F.col(RID) == F.col(FIRST)
    extra = [
        F.when(first_in_chunk, F.col(f"{last}_prev")).otherwise(F.lag(c).over(within)).alias(alias)
        for (c, alias), last in zip(previous.items(), carried.values())
    ]
    out = joined.select(
        *df.columns,
        (F.col(OFFSET) + F.col(RID) - F.col(FIRST) + 1).cast("int").alias(rank),
        *extra,
    )
    return out
