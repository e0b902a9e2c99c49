"""Revenue that was never billed, or billed without cause.

Three issues are looked for: billing periods of a subscription that no invoice
covers, invoices for time after the cancellation, and invoices whose line items do
not add up to their subtotal.

Periods and invoices meet by subscription and month, not by a range of dates: an
invoice is put down for each month that its billing period touches, so a period's
start is compared with the few invoices of its own month only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start
from ledgerlens.plans.recognition import NOT_BILLED
from ledgerlens.warehouse import Warehouse

ISSUE_COLUMNS = ("issue", "subscription_id", "period_start", "customer_id", "amount_cents")


def billing_periods(subscriptions: DataFrame, until: dt.date) -> DataFrame:
    """The start of every period that a paid subscription is billed for, up to ``until``, with the subscription's columns.

    Periods start on the day of the month on which the subscription did, or on the
    last day of a shorter month. A canceled subscription without a date has none.
    """
    billed = subscriptions.where("mrr_cents > 0 AND status != 'trialing' AND (status != 'canceled' OR canceled_at IS NOT NULL)")
    end = F.least(F.col("canceled_at"), F.lit(until))
    step = F.when(F.col("billing_interval") == "annual", 12).otherwise(1)
    passed = F.months_between(month_start(end), month_start("started_at")).cast("int")
    starts = F.transform(F.sequence(F.lit(0), passed, step), lambda months: F.add_months("started_at", months))
    periods = billed.where(F.col("started_at") <= end).withColumn("period_start", F.explode(starts))
    return periods.where((F.col("period_start") <= F.lit(until)) & F.coalesce(F.col("period_start") < F.col("canceled_at"), F.lit(True)))


def not_invoiced(subscriptions: DataFrame, plans: DataFrame, invoices: DataFrame, until: dt.date) -> DataFrame:
    """Billing periods whose start is in no invoice of the subscription, whatever the invoice's status."""
    first, last = F.col("billing_period_start"), F.col("billing_period_end")
    covered = invoices.where(first <= last).select(
        "subscription_id", first, last, F.explode(F.sequence(month_start(first), month_start(last), F.expr("interval 1 month"))).alias("month")
    )
    periods = billing_periods(subscriptions, until).withColumn("month", month_start("period_start"))
    same = (periods["subscription_id"] == covered["subscription_id"]) & (periods["month"] == covered["month"])
    missing = periods.join(covered, same & periods["period_start"].between(first, last), "left_anti")
    price = F.when(F.col("billing_interval") == "annual", F.col("price_cents")).otherwise(F.col("mrr_cents"))
    return missing.join(plans.select("plan_id", "price_cents"), "plan_id", "left").select(
        F.lit("not_invoiced").alias("issue"), "subscription_id", "period_start", "customer_id", price.alias("amount_cents")
    )


def wrongly_invoiced(subscriptions: DataFrame, invoices: DataFrame, line_items: DataFrame) -> DataFrame:
    """Invoices for time after the cancellation, and invoices that differ from the sum of their line items."""
    items = line_items.groupBy("invoice_id").agg(F.sum("amount_cents").alias("items_cents"))
    owners = subscriptions.select("subscription_id", "customer_id", "canceled_at")
    billed = invoices.where(~F.col("status").isin(*NOT_BILLED)).drop("customer_id").join(items, "invoice_id", "left").join(owners, "subscription_id")

    def issue(name, found, amount):
        return F.struct(F.lit(name).alias("issue"), amount.alias("amount"), F.coalesce(found, F.lit(False)).alias("found"))

    late = issue("after_cancellation", F.col("billing_period_start") >= F.col("canceled_at"), F.col("discount_amount_cents") - F.col("subtotal_cents"))
    items_differ = issue("line_items", F.col("items_cents") != F.col("subtotal_cents"), F.col("items_cents") - F.col("subtotal_cents"))
    issues = billed.select("subscription_id", F.col("billing_period_start").alias("period_start"), "customer_id", F.inline(F.filter(F.array(late, items_differ), lambda i: i["found"])))
    # Several invoices may start on the same day.
    return issues.groupBy("issue", "subscription_id", "period_start", "customer_id").agg(F.sum("amount").alias("amount_cents"))


def revenue_leakage(wh: Warehouse) -> DataFrame:
    """Every billing issue with the cents to bill (positive) or to credit (negative)."""

    def build() -> DataFrame:
        subscriptions, invoices = wh.clean("subscriptions"), wh.clean("invoices")
        missing = not_invoiced(subscriptions, wh.clean("plans"), invoices, wh.params.as_of)
        return missing.select(*ISSUE_COLUMNS).union(wrongly_invoiced(subscriptions, invoices, wh.clean("invoice_line_items")).select(*ISSUE_COLUMNS))

    return wh.stored_or_build("reports/revenue_leakage", build)


def leakage_summary(wh: Warehouse) -> DataFrame:
    """Per issue and month: how often it occurs, at how many customers, and the dollars to bill or to credit."""
    return revenue_leakage(wh).groupBy("issue", month_start("period_start").alias("month")).agg(
        F.count("*").alias("issues"), F.countDistinct("customer_id").alias("customers"), (F.sum("amount_cents") / 100).alias("amount_usd")
    )
