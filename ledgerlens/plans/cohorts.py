"""Acquisition cohorts and retention, and the reports that read them.

A customer's cohort is the month of its first core subscription start. A
customer is active in month M when any core subscription covers M — whatever
its MRR (0 counts) or status — so the covered (customer, month) pairs of the
monthly snapshot are exactly the activity rows. The snapshot is shared with the
ledger and stored once per run.

Plan: cohort per customer (``groupBy(customer) min(start)``), join to the
covered months on customer_id (both sides at most one row per customer-month),
then ``groupBy(cohort, period)`` counts. Sizes are one ``groupBy(cohort)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start, pct
from ledgerlens.operators.joins import join_shuffled
from ledgerlens.plans.ledger import core_subscriptions, shared_snapshot
from ledgerlens.warehouse import Warehouse


def month_distance(start: Column, end: Column) -> Column:
    """Calendar-month distance (year·12 + month difference)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def customer_cohorts(wh: Warehouse) -> DataFrame:
    return core_subscriptions(wh).groupBy("customer_id").agg(
        month_start(F.min("started_at")).alias("cohort_month")
    )


def _retention(active: DataFrame, cohorts: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (keys, cohort_month, period_number) with size, retained and pct."""
    sizes = cohorts.groupBy(*keys, "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = (
        active.join(cohorts, "customer_id")
        .withColumn("period_number", month_distance(F.col("cohort_month"), F.col("month")))
        .groupBy(*keys, "cohort_month", "period_number")
        .agg(
            F.count(F.lit(1)).alias("retained_customers"),
            F.first("month").alias("calendar_month"),
        )
    )
    return retained.join(sizes, [*keys, "cohort_month"]).withColumn(
        "retention_pct", pct(F.col("retained_customers"), F.col("cohort_size"), 2)
    )


def build_cohort_retention(wh: Warehouse) -> DataFrame:
    active = shared_snapshot(wh).select("customer_id", "month")
    out = _retention(active, customer_cohorts(wh), [])
    return out.select(
        "cohort_month",
        "cohort_size",
        "period_number",
        "retained_customers",
        "retention_pct",
        "calendar_month",
    )


def cohort_by_segment(wh: Warehouse) -> DataFrame:
    """Cohort retention with cohorts split by the customer's segment."""
    segments = wh.clean("customers").select("customer_id", "segment")
    cohorts = join_shuffled(customer_cohorts(wh), segments, "customer_id")
    active = shared_snapshot(wh).select("customer_id", "month")
    out = _retention(active, cohorts, ["segment"])
    return out.select(
        "segment",
        "cohort_month",
        "period_number",
        "cohort_size",
        "retained_customers",
        "retention_pct",
    )


# ------------------------------------------------------------------ reports


def cohort_triangle(wh: Warehouse) -> DataFrame:
    """One row per cohort, retention at periods 0..max as columns p0..pN."""
    n = wh.params.max_cohort_period
    cr = wh.model("cohort_retention")
    periods = list(range(n + 1))
    wide = (
        cr.where(F.col("period_number") <= n)
        .groupBy("cohort_month")
        .pivot("period_number", periods)
        .agg(F.first("retention_pct"))
    )
    sizes = cr.groupBy("cohort_month").agg(F.max("cohort_size").alias("cohort_size"))
    return sizes.join(wide, "cohort_month", "left").select(
        "cohort_month",
        "cohort_size",
        *[F.col(str(p)).cast("double").alias(f"p{p}") for p in periods],
    )


def cohort_kpis(wh: Warehouse) -> DataFrame:
    cr = wh.model("cohort_retention")
    p = F.col("period_number")

    def at(n: int) -> Column:
        return F.avg(F.when(p == n, F.col("retention_pct")))

    return cr.agg(
        F.count_if(p == 0).alias("total_cohorts"),
        F.avg(F.when(p == 0, F.col("cohort_size"))).alias("avg_cohort_size"),
        at(3).alias("avg_m3_pct"),
        at(6).alias("avg_m6_pct"),
        at(12).alias("avg_m12_pct"),
    )


def cohort_curve(wh: Warehouse) -> DataFrame:
    cr = wh.model("cohort_retention")
    return (
        cr.where(F.col("period_number") <= wh.params.max_cohort_period)
        .groupBy("period_number")
        .agg(
            F.avg("retention_pct").alias("avg_retention_pct"),
            F.count(F.lit(1)).alias("cohorts"),
        )
    )


def cohort_sizes(wh: Warehouse) -> DataFrame:
    cr = wh.model("cohort_retention").where(F.col("period_number") == 0)
    return cr.select(
        "cohort_month",
        "cohort_size",
        F.avg("cohort_size").over(Window.partitionBy()).alias("avg_cohort_size"),
    )


def cohort_snapshot(wh: Warehouse, period: int | None = None) -> DataFrame:
    p = wh.params.snapshot_period if period is None else period
    rows = wh.model("cohort_retention").where(F.col("period_number") == p)
    r = F.col("retention_pct")
    band = F.when(r >= 80, "strong").when(r >= 60, "moderate").otherwise("weak")
    return rows.select(
        "cohort_month",
        "retention_pct",
        band.alias("band"),
        F.avg("retention_pct").over(Window.partitionBy()).alias("period_mean_pct"),
    )


def cohort_sample(wh: Warehouse, cohorts: int = 6) -> DataFrame:
    """The earliest cohorts with retention at months 0, 3, 6 and 12."""
    cr = wh.model("cohort_retention")
    first = (
        cr.groupBy("cohort_month")
        .agg(F.max("cohort_size").alias("cohort_size"))
        .orderBy("cohort_month")
        .limit(cohorts)
    )
    p = F.col("period_number")
    wide = cr.groupBy("cohort_month").agg(
        *[F.max(F.when(p == n, F.col("retention_pct"))).alias(f"m{n}") for n in (0, 3, 6, 12)]
    )
    return first.join(wide, "cohort_month").select(
        "cohort_month", "cohort_size", "m0", "m3", "m6", "m12"
    )
