"""Data-quality checks: raw exports before load, models after a build.

Every check reports (check_name, violation_count); 0 means it passes. Checks of
one table share one aggregation pass. Raw checks run on the exports after the
dedup step only (first row per key in stored order), so they describe what the
load will have to reject; model checks read the stored models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.checks import count_checks, single_check, union_all, with_pass_flag
from ledgerlens.plans.health import TIER_ORDER
from ledgerlens.plans.ledger import core_subscriptions
from ledgerlens.plans.load import deduplicated
from ledgerlens.plans.raw_profile import payment_failure_by_churn, usage_by_churn
from ledgerlens.sources import schemas as S
from ledgerlens.warehouse import Warehouse

ACTIVE_TYPES = ("new", "reactivation", "expansion", "contraction", "unchanged")


# ------------------------------------------------------------- model checks


def dq_movement(wh: Warehouse) -> DataFrame:
    ledger = wh.model("mrr_movement_report")
    t, cur, change = F.col("movement_type"), F.col("current_mrr_cents"), F.col("mrr_change_cents")
    rows = count_checks(
        ledger,
        [
            ("null_movement_type", t.isNull()),
            ("negative_mrr", cur < 0),
            ("churned_nonzero_mrr", (t == "churned") & (cur != 0)),
            ("active_movement_zero_mrr", t.isin(*ACTIVE_TYPES) & (cur == 0)),
            ("expansion_nonpositive_delta", (t == "expansion") & (change <= 0)),
            ("contraction_nonnegative_delta", (t == "contraction") & (change >= 0)),
        ],
    )
    dup = (
        ledger.groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("k"))
        .agg(F.count_if(F.col("k") > 1).alias("n"))
    )
    return rows.unionByName(single_check("duplicate_customer_month", dup))


def dq_monthly(wh: Warehouse) -> DataFrame:
    o = wh.model("monthly_revenue_overview")
    cents = F.round(F.col("total_mrr_usd") * 100).cast("long")
    net = F.round(F.col("net_new_mrr_usd") * 100).cast("long")
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.when(prev_month == F.add_months("month", -1), F.lag(cents).over(w)).otherwise(F.lit(0))
    with_prev = o.select("*", cents.alias("total_c"), net.alias("net_c"), prev_total.alias("prev_c"))
    comps = ["new_mrr_usd", "expansion_mrr_usd", "contraction_mrr_usd", "churned_mrr_usd"]
    return count_checks(
        with_prev,
        [
            ("negative_mrr_component", F.greatest(*[F.col(c) < 0 for c in comps])),
            ("grr_exceeds_100", F.col("grr_pct") > 100.01),
            ("zero_active_customers", F.col("active_customers") == 0),
            ("mrr_bridge_break", F.col("total_c") != F.col("prev_c") + F.col("net_c")),
        ],
    )


def dq_cohort(wh: Warehouse) -> DataFrame:
    c = wh.model("cohort_retention")
    r = F.col("retention_pct")
    return count_checks(
        c,
        [
            ("period_zero_not_100pct", (F.col("period_number") == 0) & (r != 100)),
            ("retention_out_of_range", (r < 0) | (r > 100.01)),
            ("zero_cohort_size", F.col("cohort_size") <= 0),
        ],
    )


def dq_health(wh: Warehouse) -> DataFrame:
    h = wh.model("customer_health_scores")

    def out(c: str):
        return (F.col(c) < 0) | (F.col(c) > 100)

    rows = count_checks(
        h,
        [
            ("health_score_out_of_range", out("health_score")),
            (
                "component_score_out_of_range",
                out("usage_score")
                | out("payment_score")
                | out("support_score")
                | out("tenure_score")
                | out("feature_score"),
            ),
        ],
    )
    dup = (
        h.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("k"))
        .agg(F.count_if(F.col("k") > 1).alias("n"))
    )
    active = core_subscriptions(wh).where(F.col("status") == "active").select("customer_id").distinct()
    missing = active.join(h.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n")
    )
    return union_all(
        [
            rows,
            single_check("duplicate_customer_health", dup),
            single_check("active_customer_without_score", missing),
        ]
    )


def dq_risk(wh: Warehouse) -> DataFrame:
    r = wh.model("churn_risk_segments")
    tier, n = F.col("risk_tier"), F.col("risk_flag_count")
    return count_checks(
        r,
        [
            ("invalid_risk_tier", tier.isNull() | ~tier.isin(*TIER_ORDER)),
            ("invalid_flag_count", n.isNull() | (n < 0) | (n > 5)),
        ],
    )


def validate_analytics(wh: Warehouse) -> DataFrame:
    """All model checks with their model and a pass flag."""
    parts = [
        ("mrr_movement_report", dq_movement),
        ("monthly_revenue_overview", dq_monthly),
        ("cohort_retention", dq_cohort),
        ("customer_health_scores", dq_health),
        ("churn_risk_segments", dq_risk),
    ]
    rows = union_all([f(wh).select(F.lit(m).alias("model_name"), "*") for m, f in parts])
    return with_pass_flag(rows)


# --------------------------------------------------------------- raw checks


def dq_duplicates(wh: Warehouse) -> DataFrame:
    """Rows minus distinct primary keys, per raw table as received."""
    parts = [
        wh.raw(spec.name).agg(
            (F.count(F.lit(1)) - F.count_distinct(spec.primary_key)).alias("n")
        ).select(F.lit(f"duplicate_pk_{spec.name}").alias("check_name"), F.col("n").alias("violation_count"))
        for spec in S.LOAD_ORDER
    ]
    return union_all(parts)


FK_CHECKS = (
    ("fk_subscriptions_customers", "subscriptions", "customer_id", "customers", "customer_id"),
    ("fk_invoices_customers", "invoices", "customer_id", "customers", "customer_id"),
    ("fk_invoices_subscriptions", "invoices", "subscription_id", "subscriptions", "subscription_id"),
    ("fk_payments_invoices", "payments", "invoice_id", "invoices", "invoice_id"),
    ("fk_refunds_payments", "refunds", "payment_id", "payments", "payment_id"),
    ("fk_product_usage_customers", "product_usage", "customer_id", "customers", "customer_id"),
    ("fk_support_tickets_customers", "support_tickets", "customer_id", "customers", "customer_id"),
    ("fk_subscriptions_plans", "subscriptions", "plan_id", "plans", "plan_id"),
)


def dq_fk(wh: Warehouse) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (after dedup).

    The child's reference values are aggregated first (value → rows), so the
    anti join compares distinct values with the parent's keys instead of
    shuffling every child row; the orphan count is the sum over missing values.
    """
    parts = []
    for name, child, column, parent, key in FK_CHECKS:
        keys = deduplicated(wh, parent).select(F.col(key).alias(column))
        referenced = (
            deduplicated(wh, child)
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        orphans = referenced.join(keys, column, "left_anti").agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("n")
        )
        parts.append(single_check(name, orphans))
    return union_all(parts)


def dq_business(wh: Warehouse) -> DataFrame:
    subs = deduplicated(wh, "subscriptions")
    invoices = deduplicated(wh, "invoices")
    payments = deduplicated(wh, "payments")
    usage = deduplicated(wh, "product_usage")
    sub_checks = count_checks(
        subs,
        [
            ("negative_mrr", F.col("mrr_cents") < 0),
            ("canceled_without_date", (F.col("status") == "canceled") & F.col("canceled_at").isNull()),
            ("cancel_not_after_start", F.col("canceled_at") <= F.col("started_at")),
        ],
    )
    inv_checks = count_checks(
        invoices,
        [
            ("nonpositive_invoice_total", F.col("total_cents") <= 0),
            ("period_end_before_start", F.col("billing_period_end") < F.col("billing_period_start")),
        ],
    )
    succeeded = payments.groupBy("invoice_id").agg(
        F.bool_or(F.col("status") == "succeeded").alias("has_success")
    )
    paid = invoices.where(F.col("status") == "paid").select("invoice_id")
    failed_on_paid = (
        payments.where(F.col("status") == "failed")
        .join(paid, "invoice_id")
        .join(succeeded, "invoice_id")
        .agg(F.count_if(~F.col("has_success")).alias("n"))
    )
    usage_checks = count_checks(
        usage, [("usage_month_not_first_day", F.dayofmonth("month") != 1)]
    )
    rows = union_all(
        [sub_checks, inv_checks, single_check("failed_payment_on_paid_invoice", failed_on_paid), usage_checks]
    )
    order = [
        "negative_mrr",
        "nonpositive_invoice_total",
        "canceled_without_date",
        "cancel_not_after_start",
        "period_end_before_start",
        "failed_payment_on_paid_invoice",
        "usage_month_not_first_day",
    ]
    return rows.select("check_name", "violation_count").orderBy(
        F.array_position(F.array(*[F.lit(x) for x in order]), F.col("check_name"))
    )


def _invalid(column: str, values: tuple[str, ...], required: bool):
    c = F.col(column)
    bad = c.isNotNull() & ~c.isin(*values)
    return (bad | c.isNull()) if required else bad


def dq_domains(wh: Warehouse) -> DataFrame:
    customers = count_checks(
        deduplicated(wh, "customers"),
        [
            ("invalid_segment", _invalid("segment", S.SEGMENTS, True)),
            ("nonpositive_employee_count", F.col("employee_count") <= 0),
            (
                "missing_customer_fields",
                F.col("company_name").isNull() | F.col("segment").isNull() | F.col("signup_date").isNull(),
            ),
        ],
    )
    subs = count_checks(
        deduplicated(wh, "subscriptions"),
        [
            ("invalid_subscription_status", _invalid("status", S.SUBSCRIPTION_STATUSES, True)),
            ("invalid_billing_interval", _invalid("billing_interval", S.SUBSCRIPTION_INTERVALS, True)),
        ],
    )
    invoices = count_checks(
        deduplicated(wh, "invoices"),
        [
            ("invalid_invoice_status", _invalid("status", S.INVOICE_STATUSES, True)),
            ("negative_invoice_amount", F.greatest(*[F.col(c) < 0 for c in S.INVOICE_AMOUNTS])),
        ],
    )
    payments = count_checks(
        deduplicated(wh, "payments"),
        [
            ("invalid_payment_status", _invalid("status", S.PAYMENT_STATUSES, True)),
            ("invalid_payment_method", _invalid("payment_method", S.PAYMENT_METHODS, False)),
            ("missing_payment_customer", F.col("customer_id").isNull()),
        ],
    )
    tickets = count_checks(
        deduplicated(wh, "support_tickets"),
        [
            ("invalid_ticket_category", _invalid("category", S.TICKET_CATEGORIES, False)),
            ("invalid_ticket_priority", _invalid("priority", S.TICKET_PRIORITIES, False)),
            ("invalid_ticket_status", _invalid("status", S.TICKET_STATUSES, False)),
            ("csat_out_of_range", (F.col("csat_score") < 1) | (F.col("csat_score") > 5)),
        ],
    )
    usage = count_checks(
        deduplicated(wh, "product_usage"),
        [("negative_usage_count", F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in S.USAGE_COUNTS]))],
    )
    return union_all([customers, subs, invoices, payments, tickets, usage])


def validate_raw(wh: Warehouse) -> DataFrame:
    parts = [
        ("dq_duplicates", dq_duplicates),
        ("dq_fk", dq_fk),
        ("dq_business", dq_business),
        ("dq_domains", dq_domains),
    ]
    rows = union_all([f(wh).select(F.lit(src).alias("source"), "check_name", "violation_count") for src, f in parts])
    return with_pass_flag(rows)


def dq_signal(wh: Warehouse) -> DataFrame:
    """Churned customers should use fewer features and fail more payments."""
    usage = usage_by_churn(wh).groupBy().agg(
        F.max(F.when(F.col("churn_label") == "churned", F.col("avg_features"))).alias("c"),
        F.max(F.when(F.col("churn_label") == "retained", F.col("avg_features"))).alias("r"),
    )
    pay = payment_failure_by_churn(wh).groupBy().agg(
        F.max(F.when(F.col("churn_label") == "churned", F.col("failure_rate_pct"))).alias("c"),
        F.max(F.when(F.col("churn_label") == "retained", F.col("failure_rate_pct"))).alias("r"),
    )
    a = usage.select(
        F.lit("churned_lower_feature_usage").alias("check_name"),
        F.col("c").alias("churned_value"),
        F.col("r").alias("retained_value"),
        F.coalesce(F.col("c") < F.col("r"), F.lit(False)).alias("passed"),
    )
    b = pay.select(
        F.lit("churned_higher_payment_failure").alias("check_name"),
        F.col("c").alias("churned_value"),
        F.col("r").alias("retained_value"),
        F.coalesce(F.col("c") > F.col("r"), F.lit(False)).alias("passed"),
    )
    return a.unionByName(b)


def failed_checks(checks: DataFrame) -> list[str]:
    """Names of failed checks (a check table is one row per check, so this is small)."""
    return [r["check_name"] for r in checks.where(~F.col("passed")).select("check_name").collect()]
