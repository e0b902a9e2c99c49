"""Invoice repricing: recompute subtotal, discount and total and list differences.

Each clean invoice is priced from its subscription, the subscription's plan
and its optional discount:

* subtotal: the subscription's MRR for monthly billing, the plan's price for
  annual billing;
* discount: percentage → floor(subtotal · value / 100), fixed amount →
  min(subtotal, value in cents); it applies to the first invoice only
  ('once'), to the first ``duration_months`` invoices ('repeating'; none when
  that is missing) or to all ('forever');
* total: stored subtotal − stored discount + stored tax.

Invoices of a subscription are numbered 0, 1, ... by billing period start (ties
by invoice id) from a global sort, so that a subscription with very many invoices
is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import sequenced
from ledgerlens.warehouse import Warehouse


def invoice_reconcile(wh: Warehouse) -> DataFrame:
    subs = wh.clean("subscriptions").select(
        "subscription_id", "plan_id", "discount_id", "mrr_cents",
        F.col("billing_interval").alias("sub_interval"),
    )
    plans = wh.clean("plans").select("plan_id", "price_cents")
    discounts = wh.clean("discounts").select(
        "discount_id", "discount_type", "discount_value", "duration", "duration_months"
    )
    invoices = wh.clean("invoices").select(
        "invoice_id", "subscription_id", "billing_period_start",
        "subtotal_cents", "discount_amount_cents", "tax_cents", "total_cents",
    )
    inv = (
        sequenced(invoices, ["subscription_id"], ["billing_period_start", "invoice_id"], rank="place")
        .withColumn("n", F.col("place") - 1)
        .join(subs, "subscription_id")
        .join(plans, "plan_id", "left")
        .join(discounts, "discount_id", "left")
    )
    subtotal = F.when(F.col("sub_interval") == "annual", F.col("price_cents")).otherwise(F.col("mrr_cents"))
    value = F.col("discount_value")
    amount = (
        F.when(F.col("discount_type") == "percentage", F.floor(subtotal * value / 100))
        .when(F.col("discount_type") == "fixed_amount", F.least(subtotal, (value * 100).cast("long")))
    )
    applies = (
        F.when(F.col("duration") == "once", F.col("n") == 0)
        .when(F.col("duration") == "repeating", F.coalesce(F.col("n") < F.col("duration_months"), F.lit(False)))
        .when(F.col("duration") == "forever", F.lit(True))
        .otherwise(F.lit(False))
    )
    discount = F.when(F.col("discount_id").isNotNull() & applies, amount).otherwise(F.lit(0)).cast("long")
    total = F.col("subtotal_cents") - F.col("discount_amount_cents") + F.col("tax_cents")
    fields = F.array(
        F.struct(F.lit("subtotal").alias("field"), subtotal.cast("long").alias("expected_cents"),
                 F.col("subtotal_cents").alias("actual_cents")),
        F.struct(F.lit("discount").alias("field"), discount.alias("expected_cents"),
                 F.col("discount_amount_cents").alias("actual_cents")),
        F.struct(F.lit("total").alias("field"), total.cast("long").alias("expected_cents"),
                 F.col("total_cents").alias("actual_cents")),
    )
    rows = inv.select("invoice_id", F.inline(fields))
    return rows.where(~F.col("expected_cents").eqNullSafe(F.col("actual_cents"))).select(
        "invoice_id", "field", "expected_cents", "actual_cents",
        (F.col("actual_cents") - F.col("expected_cents")).alias("difference_cents"),
    )
