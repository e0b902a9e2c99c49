"""Profile views: one row per customer, per subscription and per invoice.

Each view joins one-row-per-key aggregates onto its driving table, so no join
multiplies rows: per-customer subscription history and billing totals are
``groupBy(customer_id)`` with partial aggregation (a customer holding a large
share of all invoices collapses on the map side), and per-invoice payment
attempts are ``groupBy(invoice_id)``. Small dimension tables (products, plans)
are joined by equi-join; adaptive execution broadcasts them after measuring
their size.

Durations that the source computed from the wall clock use the ``as_of``
parameter instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start, truncating_div, usd, whole_months
from ledgerlens.operators.joins import join_shuffled
from ledgerlens.operators.sequence import sequenced
from ledgerlens.plans.ledger import latest_active
from ledgerlens.warehouse import Warehouse


def build_customer_overview(wh: Warehouse) -> DataFrame:
    as_of = F.lit(wh.params.as_of)
    subs = wh.clean("subscriptions")
    plans = wh.clean("plans").select("plan_id", "plan_name")
    current = (
        latest_active(subs.where(F.col("product_id") == wh.params.core_product_id))
        .join(plans, "plan_id", "left")
        .select(
            "customer_id",
            F.col("plan_name").alias("current_plan"),
            F.col("billing_interval").alias("current_billing_interval"),
            F.col("mrr_cents").alias("current_mrr_cents"),
        )
    )
    history = subs.groupBy("customer_id").agg(
        month_start(F.min("started_at")).alias("first_subscription_month"),
        month_start(F.max("started_at")).alias("latest_subscription_month"),
        F.count(F.lit(1)).alias("total_subscription_records"),
        F.count_distinct("plan_id").alias("distinct_plans_used"),
        F.bool_or(F.col("status") == "canceled").alias("ever_churned"),
    )
    billing = wh.clean("invoices").groupBy("customer_id").agg(
        F.count("invoice_id").alias("total_invoices"),
        F.sum("total_cents").alias("invoiced_c"),
        F.sum("amount_paid_cents").alias("paid_c"),
        F.count_if(F.col("status") != "paid").alias("unpaid_invoices"),
        F.max("billing_period_start").alias("last_invoice_month"),
    )
    customers = wh.clean("customers").where(~F.col("is_deleted"))
    joined = (
        customers.join(current, "customer_id", "left")
        .join(history, "customer_id", "left")
        .join(billing, "customer_id", "left")
    )
    tenure = whole_months(F.col("first_subscription_month"), as_of)
    return joined.select(
        "customer_id",
        "company_name",
        "segment",
        "industry",
        "country",
        "employee_count",
        "signup_date",
        "acquired_channel",
        "first_subscription_month",
        "latest_subscription_month",
        "current_plan",
        "current_billing_interval",
        "current_mrr_cents",
        usd("current_mrr_cents").alias("current_mrr_usd"),
        F.col("current_mrr_cents").isNotNull().alias("is_active"),
        (tenure % 12).cast("int").alias("tenure_months"),
        tenure.alias("tenure_months_total"),
        "total_subscription_records",
        "distinct_plans_used",
        "ever_churned",
        "total_invoices",
        usd("invoiced_c").alias("total_invoiced_usd"),
        usd("paid_c").alias("total_paid_usd"),
        "unpaid_invoices",
        "last_invoice_month",
    )


def subscription_sequence(subs: DataFrame) -> DataFrame:
    """Add ``sub_rank`` and ``prev_mrr_cents``: order of a customer's subscriptions.

    Order is (started_at, subscription_id) over all products of the customer.
    Computed with ``sequenced`` so that a customer with a huge number of
    subscriptions is spread over many tasks.
    """
    return sequenced(
        subs,
        ["customer_id"],
        [F.col("started_at"), F.col("subscription_id")],
        rank="sub_rank",
        previous={"mrr_cents": "prev_mrr_cents"},
    )


def build_subscription_details(wh: Warehouse) -> DataFrame:
    as_of = F.lit(wh.params.as_of)
    seq = subscription_sequence(wh.clean("subscriptions"))
    customers = wh.clean("customers").select("customer_id", "company_name", "segment", "industry")
    products = wh.clean("products").select("product_id", "product_name", "product_type")
    plans = wh.clean("plans").select("plan_id", "plan_name")
    discounts = wh.clean("discounts").select(
        "discount_id",
        "discount_type",
        "discount_value",
        F.col("duration").alias("discount_duration"),
    )
    joined = (
        join_shuffled(seq, customers, "customer_id", "left")
        .join(products, "product_id", "left")
        .join(plans, "plan_id", "left")
        .join(discounts, "discount_id", "left")
    )
    end = F.coalesce(F.col("canceled_at"), as_of)
    months = whole_months(F.col("started_at"), end)
    mrr, prev = F.col("mrr_cents"), F.col("prev_mrr_cents")
    kind = (
        F.when((F.col("sub_rank") == 1) | prev.isNull(), "new_customer")
        .when(mrr > prev, "upgrade")
        .when(mrr < prev, "downgrade")
        .when(mrr == prev, "reactivation")
        .otherwise("other")
    )
    return joined.select(
        "subscription_id",
        "customer_id",
        "company_name",
        "segment",
        "industry",
        "product_name",
        "product_type",
        "plan_name",
        "billing_interval",
        "status",
        "started_at",
        "canceled_at",
        end.alias("effective_end_date"),
        (months % 12).cast("int").alias("duration_months"),
        months.alias("duration_months_total"),
        "mrr_cents",
        usd("mrr_cents").alias("mrr_usd"),
        "seats",
        "sub_rank",
        kind.alias("subscription_type"),
        "discount_id",
        "discount_type",
        "discount_value",
        "discount_duration",
    )


def build_invoice_details(wh: Warehouse) -> DataFrame:
    live = wh.clean("customers").where(~F.col("is_deleted")).select(
        "customer_id", "company_name", "segment"
    )
    subs = wh.clean("subscriptions").select("subscription_id", "plan_id", "billing_interval")
    plans = wh.clean("plans").select("plan_id", "plan_name")
    attempts = wh.clean("payments").groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("payment_attempts"),
        F.count_if(F.col("status") == "failed").alias("failed_payment_attempts"),
    )
    invoices = wh.clean("invoices")
    # Only keys are shuffled by customer and subscription; whole invoices just once, by their own key.
    keys = invoices.select("invoice_id", "customer_id", "subscription_id")
    context = join_shuffled(join_shuffled(keys, live, "customer_id"), subs, "subscription_id").join(plans, "plan_id")
    joined = join_shuffled(
        join_shuffled(invoices, context.drop("customer_id", "subscription_id"), "invoice_id"), attempts, "invoice_id", "left"
    )
    elapsed = F.unix_micros(F.col("paid_at")) - F.unix_micros(F.col("issued_at"))
    return joined.select(
        "invoice_id",
        "invoice_number",
        "customer_id",
        "company_name",
        "segment",
        "subscription_id",
        "plan_name",
        "billing_interval",
        F.col("status").alias("invoice_status"),
        "billing_period_start",
        "billing_period_end",
        "issued_at",
        "due_at",
        "paid_at",
        usd("subtotal_cents").alias("subtotal_usd"),
        usd("discount_amount_cents").alias("discount_usd"),
        usd("tax_cents").alias("tax_usd"),
        usd("total_cents").alias("total_usd"),
        usd("amount_paid_cents").alias("amount_paid_usd"),
        usd("amount_due_cents").alias("amount_due_usd"),
        (F.col("status") == "paid").alias("is_paid"),
        (F.col("amount_due_cents") > 0).alias("has_outstanding_balance"),
        truncating_div(elapsed, F.lit(86_400_000_000)).cast("int").alias("days_to_pay"),
        F.coalesce(F.col("payment_attempts"), F.lit(0)).cast("long").alias("payment_attempts"),
        F.coalesce(F.col("failed_payment_attempts"), F.lit(0))
        .cast("long")
        .alias("failed_payment_attempts"),
    )
