"""Operational reports: load health, payment recovery and discount cost.

``quarantine_summary`` counts rejected raw rows per table and reason — the
figure a data team watches after every load. ``payment_recovery`` measures
dunning: of the failed payment attempts of a month and method, how many were
followed by a successful attempt on the same invoice, and how fast. Both are
grouped aggregations; recovery joins each failed attempt to its invoice's
latest success (one row per invoice), so no attempt is paired with another.
``discount_cost_by_month`` sums the discounts granted on invoices per billing
month and discount type, joining each invoice to its subscription's discount
(one row per subscription, one per discount). ``seat_utilization`` compares,
per customer and covered month, the seats of the core subscription that
defines the month with the active users reported for the core product; both
sides have at most one row per customer-month, so the join is one-to-one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import pct, utc_date
from ledgerlens.operators.quarantine import REASON
from ledgerlens.operators.scalars import beside
from ledgerlens.sources.schemas import LOAD_ORDER
from ledgerlens.warehouse import Warehouse


def quarantine_summary(wh: Warehouse) -> DataFrame:
    """Rejected raw rows per (table, reason), with their share of the table's rows."""
    parts = []
    for spec in LOAD_ORDER:
        rows = wh.annotated(spec.name)
        per = rows.groupBy(F.col(REASON).alias("reason")).agg(F.count(F.lit(1)).alias("rows_rejected"))
        total = rows.agg(F.count(F.lit(1)).alias("rows_read"))
        parts.append(
            beside(per.where(F.col("reason").isNotNull()), total)
            .select(
                F.lit(spec.name).alias("table_name"),
                "reason",
                "rows_rejected",
                pct(F.col("rows_rejected"), F.col("rows_read"), 2).alias("pct_of_table"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def payment_recovery(wh: Warehouse) -> DataFrame:
    """Per month of the failed attempt and payment method: failed attempts, recovered ones, mean days to the first success after each."""
    payments = wh.clean("payments")
    success = (
        payments.where(F.col("status") == "succeeded")
        .groupBy("invoice_id")
        .agg(F.collect_list("attempted_at").alias("successes"))
    )
    failed = payments.where(F.col("status") == "failed").join(success, "invoice_id", "left")
    # the attempts on one invoice are few, so their times fit in a row
    failed = failed.withColumn("recovered_at", F.array_min(F.filter("successes", lambda s: s > F.col("attempted_at"))))
    recovered = F.col("recovered_at").isNotNull()
    days = (F.unix_micros(F.col("recovered_at")) - F.unix_micros(F.col("attempted_at"))) / 86_400_000_000
    per = failed.groupBy(F.trunc(utc_date(F.col("attempted_at")), "month").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.count_if(recovered).alias("recovered_attempts"),
        F.avg(F.when(recovered, days)).alias("avg_days_to_recover"),
    )
    return per.select(
        "month",
        "payment_method",
        "failed_attempts",
        "recovered_attempts",
        pct(F.col("recovered_attempts"), F.col("failed_attempts"), 1).alias("recovery_rate_pct"),
        "avg_days_to_recover",
    )


def discount_cost_by_month(wh: Warehouse) -> DataFrame:
    """Per billing month and discount type: discounted invoices, customers and discount given."""
    subs = wh.clean("subscriptions").select("subscription_id", "discount_id")
    discounts = wh.clean("discounts").select("discount_id", "discount_type")
    invoices = (
        wh.clean("invoices")
        .where(F.col("discount_amount_cents") > 0)
        .join(subs, "subscription_id")
        .join(discounts, "discount_id", "left")
    )
    per = invoices.groupBy(
        F.trunc(F.col("billing_period_start"), "month").alias("month"),
        F.coalesce(F.col("discount_type"), F.lit("unknown")).alias("discount_type"),
    ).agg(
        F.count(F.lit(1)).alias("discounted_invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("discount_amount_cents").alias("discount_c"),
        F.sum("subtotal_cents").alias("subtotal_c"),
    )
    return per.select(
        "month",
        "discount_type",
        "discounted_invoices",
        "customers",
        (F.col("discount_c").cast("double") / 100).alias("discount_usd"),
        pct(F.col("discount_c"), F.col("subtotal_c"), 2).alias("discount_pct_of_subtotal"),
    )


def seat_utilization(wh: Warehouse) -> DataFrame:
    """Per customer and covered month: seats paid for, active users, and their ratio."""
    from ledgerlens.plans.ledger import shared_snapshot

    usage = (
        wh.clean("product_usage")
        .where((F.col("product_id") == wh.params.core_product_id) & (F.dayofmonth("month") == 1))
        .select("customer_id", "month", "active_users")
    )
    months = shared_snapshot(wh).select("customer_id", "month", "subscription_id", "seats")
    joined = months.join(usage, ["customer_id", "month"], "left")
    return joined.select(
        "customer_id",
        "month",
        "subscription_id",
        "seats",
        "active_users",
        pct(F.col("active_users"), F.col("seats"), 1).alias("utilization_pct"),
    )
