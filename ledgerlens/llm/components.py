"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to its least neighbour: the larger ones, or the others and the node itself."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = links.union(turned) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = both.join(least, "a")
    if larger:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) but the least of each component: node and root, that least node.

    Each round ties all nodes closer to the least one and writes the links to the
    shared folder; the number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = state(links)
    while True:
        links = stored(spark, _star(_star(links, True), False))
        now = state(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
