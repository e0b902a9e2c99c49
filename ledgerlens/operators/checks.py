"""Check results as rows: (check_name, violation_count).

Many checks over one table are computed in a single aggregation (one scan,
partial aggregation) and then turned into one row per check with ``inline`` of
an array of structs, which keeps the declared check order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Rows (check_name, violation_count): rows of ``df`` where each condition holds."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    pairs = [
        F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").cast("long").alias("violation_count"))
        for i, (name, _) in enumerate(checks)
    ]
    return agg.select(F.inline(F.array(*pairs)))


def single_check(name: str, count: DataFrame, column: str = "n") -> DataFrame:
    """A one-row count DataFrame as a check row."""
    return count.select(F.lit(name).alias("check_name"), F.col(column).cast("long").alias("violation_count"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def with_pass_flag(checks: DataFrame) -> DataFrame:
    return checks.withColumn("passed", F.col("violation_count") == 0)
