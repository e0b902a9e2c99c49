"""The monthly revenue ledger (MRR movement report) and its building blocks.

A core subscription covers calendar month M when it started before M + 1
month and was not canceled before M; status is ignored. The ledger runs from a
customer's first core month to the horizon H (month of the latest core
cancellation, or the default horizon when no core subscription was canceled).

Plan, without a month spine, cross join or range join:

1. ``active_months``: each core subscription explodes into the months it
   covers, ``sequence(month(start), min(month(cancel or H), H))`` — a narrow,
   map-only step whose output is bounded by the horizon.
2. ``monthly_snapshot``: ``groupBy(customer, month)`` keeps the covering
   subscription with the latest (started_at, subscription_id) via ``max_by``.
   The aggregation is partial on the map side, so a reseller with thousands of
   concurrent subscriptions collapses to one row per month before the shuffle.
3. The ledger: ``lag``/``lead`` per customer over the snapshot, whose rows per
   customer are bounded by the number of months, never by subscription count.
   Each snapshot row yields its own ledger row and, when the following month is
   not covered, a churned row for that month — one ``explode`` of a two-element
   array instead of a union, so the snapshot is scanned once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start, usd
from ledgerlens.operators.joins import join_shuffled
from ledgerlens.warehouse import Warehouse

LEDGER_COLUMNS = [
    "customer_id",
    "company_name",
    "segment",
    "industry",
    "month",
    "subscription_id",
    "plan_name",
    "current_mrr_cents",
    "current_mrr_usd",
    "prev_mrr_cents",
    "prev_mrr_usd",
    "mrr_change_cents",
    "mrr_change_usd",
    "movement_type",
    "seats",
]


def core_subscriptions(wh: Warehouse) -> DataFrame:
    return wh.clean("subscriptions").where(F.col("product_id") == wh.params.core_product_id)


def horizon_month(wh: Warehouse) -> dt.date:
    """Month of the latest core cancellation, or the default horizon."""

    full = wh.full

    def compute() -> dt.date:
        row = core_subscriptions(full).agg(F.max("canceled_at").alias("m")).first()
        latest = row["m"] if row is not None else None
        return latest.replace(day=1) if latest is not None else full.params.default_horizon

    return full.scalar("horizon_month", compute)


def covered_months(start: Column, cancel: Column, horizon: dt.date) -> Column:
    """Array of first-of-month dates a subscription covers, up to ``horizon``."""
    h = F.lit(horizon)
    last = F.least(month_start(F.coalesce(cancel, h)), h)
    return F.sequence(month_start(start), last, F.expr("interval 1 month"))


def active_months_of(subs: DataFrame, horizon: dt.date) -> DataFrame:
    """One row per (subscription, covered month); subscriptions starting after H have none."""
    return subs.where(month_start("started_at") <= F.lit(horizon)).select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "started_at",
        F.explode(covered_months(F.col("started_at"), F.col("canceled_at"), horizon)).alias(
            "month"
        ),
        "mrr_cents",
        "seats",
    )


def active_months(wh: Warehouse) -> DataFrame:
    return active_months_of(core_subscriptions(wh), horizon_month(wh)).select(
        "subscription_id", "customer_id", "month", "mrr_cents", "seats"
    )


def start_order() -> Column:
    """Subscriptions by start, then id, as one number.

    Spark can aggregate it by hash; a struct would make it sort all rows.
    """
    start = F.unix_date("started_at").cast("decimal(10,0)") * F.lit(Decimal(10**20))
    return start + F.col("subscription_id").cast("decimal(20,0)")


def latest_active(subscriptions: DataFrame) -> DataFrame:
    """The latest active subscription of each customer: customer_id, plan_id, billing_interval, mrr_cents."""
    annual = F.col("billing_interval") == "annual"
    chosen = [F.max_by(c, start_order()).alias(name) for name, c in (("plan_id", F.col("plan_id")), ("mrr_cents", F.col("mrr_cents")), ("annual", annual))]
    latest = subscriptions.where(F.col("status") == "active").groupBy("customer_id").agg(*chosen)
    # Clean subscriptions are billed by the month or by the year.
    return latest.select("customer_id", "plan_id", F.when(F.col("annual"), "annual").otherwise("monthly").alias("billing_interval"), "mrr_cents")


def snapshot_of(months: DataFrame) -> DataFrame:
    """Per (customer, month): the covering subscription with the latest start (the greater id on a tie)."""
    chosen = [F.max_by(c, start_order()).alias(c) for c in ("subscription_id", "plan_id", "mrr_cents", "seats")]
    return months.groupBy("customer_id", "month").agg(*chosen, F.count(F.lit(1)).alias("covering"))


def monthly_snapshot(wh: Warehouse) -> DataFrame:
    return snapshot_of(active_months_of(core_subscriptions(wh), horizon_month(wh)))


def shared_snapshot(wh: Warehouse) -> DataFrame:
    """The monthly snapshot, stored once per run for the ledger, cohorts and health history."""
    return wh.stored_or_build("intermediate/monthly_snapshot", lambda: monthly_snapshot(wh))


def classify(prev: Column, cur: Column) -> Column:
    """Movement type of a customer-month; NULL means the month has no ledger row."""
    return (
        F.when(prev.isNull(), F.when(cur > 0, F.lit("new")))
        .when(prev == 0, F.when(cur > 0, F.lit("reactivation")))
        .when(cur == 0, F.lit("churned"))
        .when(cur > prev, F.lit("expansion"))
        .when(cur < prev, F.lit("contraction"))
        .otherwise(F.lit("unchanged"))
    )


def ledger_rows(snapshot: DataFrame, horizon: dt.date) -> DataFrame:
    """Classified customer-months from the snapshot (no names yet)."""
    w = Window.partitionBy("customer_id").orderBy("month")
    s = snapshot.select(
        "customer_id",
        "month",
        "subscription_id",
        "plan_id",
        "mrr_cents",
        "seats",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("mrr_cents").over(w).alias("lag_mrr"),
        F.lead("month").over(w).alias("next_month"),
    )
    prev = (
        F.when(F.col("prev_month").isNull(), F.lit(None).cast("long"))
        .when(F.col("prev_month") == F.add_months("month", -1), F.col("lag_mrr"))
        .otherwise(F.lit(0).cast("long"))
    )
    following = F.add_months("month", 1)
    churn_next = (
        (F.col("mrr_cents") > 0)
        & (F.col("next_month").isNull() | (F.col("next_month") != following))
        & (following <= F.lit(horizon))
    )
    own = F.struct(
        F.col("month").alias("month"),
        F.col("subscription_id").alias("subscription_id"),
        F.col("plan_id").alias("plan_id"),
        F.col("seats").alias("seats"),
        F.col("mrr_cents").alias("cur"),
        prev.alias("prev"),
        F.lit(True).alias("keep"),
    )
    gap = F.struct(
        following.alias("month"),
        F.lit(None).cast("long").alias("subscription_id"),
        F.lit(None).cast("long").alias("plan_id"),
        F.lit(None).cast("int").alias("seats"),
        F.lit(0).cast("long").alias("cur"),
        F.col("mrr_cents").alias("prev"),
        churn_next.alias("keep"),
    )
    rows = s.select(
        "customer_id", F.inline(F.filter(F.array(own, gap), lambda r: r["keep"]))
    )
    typed = rows.withColumn("movement_type", classify(F.col("prev"), F.col("cur")))
    return typed.where(F.col("movement_type").isNotNull()).select(
        "customer_id",
        "month",
        "subscription_id",
        "plan_id",
        "seats",
        F.col("cur").alias("current_mrr_cents"),
        F.coalesce(F.col("prev"), F.lit(0).cast("long")).alias("prev_mrr_cents"),
        "movement_type",
    )


def with_names(rows: DataFrame, customers: DataFrame, plans: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Attach company, segment, industry and plan name; dollar columns. Columns named in ``keep`` stay."""
    names = customers.select("customer_id", "company_name", "segment", "industry")
    plan_names = plans.select("plan_id", "plan_name")
    joined = join_shuffled(rows, names, "customer_id", "left").join(plan_names, "plan_id", "left")
    change = F.col("current_mrr_cents") - F.col("prev_mrr_cents")
    return joined.select(
        "customer_id",
        "company_name",
        "segment",
        "industry",
        "month",
        "subscription_id",
        "plan_name",
        "current_mrr_cents",
        usd("current_mrr_cents").alias("current_mrr_usd"),
        "prev_mrr_cents",
        usd("prev_mrr_cents").alias("prev_mrr_usd"),
        change.alias("mrr_change_cents"),
        usd(change).alias("mrr_change_usd"),
        "movement_type",
        "seats",
        *(keep or []),
    )


def build_mrr_movement_report(wh: Warehouse) -> DataFrame:
    horizon = horizon_month(wh)
    rows = ledger_rows(shared_snapshot(wh), horizon)
    return with_names(rows, wh.clean("customers"), wh.clean("plans"))
