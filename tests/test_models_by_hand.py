"""Profiles, cohorts, churn and raw figures of a made-up company of four customers, with values worked out by hand.

Customer 1 moves to a larger plan and buys an add-on. Customer 2 leaves in April 2024
and is back in June. Customer 3 has deleted its account, customer 4 never bought
anything. The ledger ends in June 2024, with the last cancellation.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens import jobs
from ledgerlens.plans.health import build_churn_risk_segments
from tests.builders import write_source

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def folder(spark):
    subscription = lambda key, customer, plan, start, end, mrr, **more: {
        "subscription_id": key, "customer_id": customer, "plan_id": plan, "started_at": start, "canceled_at": end, "status": "canceled" if end else "active", "mrr_cents": mrr, **more}
    invoice = lambda key, customer, subscription, start, **more: {
        "invoice_id": key, "customer_id": customer, "subscription_id": subscription, "invoice_number": f"n{key}", "billing_period_start": start, "billing_period_end": start, "issued_at": T(2024, 1, 15), **more}
    return write_source(spark, {
        "customers": [{"customer_id": 1}, {"customer_id": 2, "segment": "enterprise"}, {"customer_id": 3, "is_deleted": True}, {"customer_id": 4, "segment": "mid_market"}],
        "discounts": [{"discount_id": 9, "customer_id": 1, "discount_value": Decimal("20.00")}],
        "subscriptions": [
            subscription(1, 1, 1, D(2024, 1, 15), D(2024, 3, 10), 1000),
            subscription(2, 1, 2, D(2024, 3, 10), None, 2500, discount_id=9),
            subscription(3, 1, 3, D(2024, 2, 1), None, 300, product_id=2),
            subscription(4, 2, 2, D(2024, 1, 31), D(2024, 4, 5), 5000),
            subscription(5, 2, 1, D(2024, 6, 1), None, 5000),
            subscription(6, 3, 1, D(2024, 2, 1), D(2024, 6, 10), 700),
        ],
        "invoices": [
            invoice(1, 1, 1, D(2024, 1, 15), paid_at=T(2024, 1, 18, 12)),
            invoice(2, 1, 2, D(2024, 3, 10), status="open", subtotal_cents=2500, discount_amount_cents=500, total_cents=2000, amount_paid_cents=500, amount_due_cents=1500),
            invoice(3, 3, 6, D(2024, 2, 1)),
        ],
        "payments": [{"payment_id": k, "invoice_id": 1, "customer_id": 1, "status": status, "attempted_at": T(2024, 1, 16)} for k, status in enumerate(["failed", "succeeded"])],
    })


def rows(job, spark, folder, key, *columns):
    return {row[key]: tuple(row[c] for c in columns) for row in job(spark, folder).collect()}


def test_customer_profiles(spark, folder):
    found = rows(jobs.customer_overview, spark, folder, "customer_id", "current_plan", "current_mrr_usd", "is_active", "first_subscription_month", "latest_subscription_month",
                 "tenure_months", "tenure_months_total", "total_subscription_records", "distinct_plans_used", "ever_churned")
    assert found == {
        1: ("team", 25.0, True, D(2024, 1, 1), D(2024, 3, 1), 11, 23, 3, 3, True),
        2: ("starter", 50.0, True, D(2024, 1, 1), D(2024, 6, 1), 11, 23, 2, 2, True),
        4: (None, None, False, None, None, None, None, None, None, None),
    }
    billed = rows(jobs.customer_overview, spark, folder, "customer_id", "total_invoices", "total_invoiced_usd", "total_paid_usd", "unpaid_invoices", "last_invoice_month")
    assert billed == {1: (2, 30.0, 15.0, 1, D(2024, 3, 10)), 2: (None,) * 5, 4: (None,) * 5}


def test_subscriptions_in_order(spark, folder):
    found = rows(jobs.subscription_details, spark, folder, "subscription_id", "sub_rank", "subscription_type", "duration_months", "duration_months_total", "effective_end_date", "discount_value")
    today = D(2025, 12, 31)
    assert found == {
        1: (1, "new_customer", 1, 1, D(2024, 3, 10), None), 3: (2, "downgrade", 10, 22, today, None), 2: (3, "upgrade", 9, 21, today, Decimal("20.00")),
        4: (1, "new_customer", 2, 2, D(2024, 4, 5), None), 5: (2, "reactivation", 6, 18, today, None), 6: (1, "new_customer", 4, 4, D(2024, 6, 10), None),
    }


def test_invoices_of_live_customers(spark, folder):
    found = rows(jobs.invoice_details, spark, folder, "invoice_id", "plan_name", "total_usd", "discount_usd", "is_paid", "has_outstanding_balance", "days_to_pay", "payment_attempts", "failed_payment_attempts")
    assert found == {1: ("starter", 10.0, 0.0, True, False, 3, 2, 1), 2: ("team", 20.0, 5.0, False, True, None, 0, 0)}


def test_cohorts(spark, folder):
    found = {(row.cohort_month.month, row.period_number): (row.cohort_size, row.retained_customers, row.retention_pct, row.calendar_month.month) for row in jobs.cohort_retention(spark, folder).collect()}
    january = {(1, n): (2, 1 if n == 4 else 2, 50.0 if n == 4 else 100.0, n + 1) for n in range(6)}
    assert found == january | {(2, n): (1, 1, 100.0, n + 2) for n in range(5)}
    assert tuple(jobs.cohort_kpis(spark, folder).first()) == (2, 1.5, 100.0, None, None)
    assert [tuple(row) for row in jobs.cohort_sizes(spark, folder).orderBy("cohort_month").collect()] == [(D(2024, 1, 1), 2, 1.5), (D(2024, 2, 1), 1, 1.5)]


def test_churn(spark, folder):
    found = {(row.month.month, row.segment): tuple(row)[2:] for row in jobs.churn_by_segment(spark, folder).collect()}
    assert found == {(n, "smb"): (0, 0.0, 1 if n == 1 else 2) for n in range(1, 7)} | {(n, "enterprise"): (0, 0.0, 1) for n in (1, 2, 3, 4, 6)} | {(5, "enterprise"): (1, 50.0, 0)}
    kpis = jobs.churn_kpis(spark, folder).first()
    assert (kpis.total_lost_mrr_usd, kpis.churn_events, kpis.avg_lost_per_event_usd) == (50.0, 1, 50.0)
    assert [tuple(row) for row in jobs.churn_segment_stats(spark, folder).collect()] == [("enterprise", 1, 50.0, 100.0, 100.0, 50.0, True, True)]


def test_raw_figures(spark, folder):
    assert rows(jobs.active_mrr_by_segment, spark, folder, "segment", "active_customers", "active_subs", "total_mrr_usd", "avg_mrr_usd") == {"smb": (1, 2, 28, 14.0), "enterprise": (1, 1, 50, 50.0)}
    assert rows(jobs.ever_canceled_by_segment, spark, folder, "segment", "customers", "ever_canceled", "rate_pct") == {"smb": (2, 2, 100.0), "enterprise": (1, 1, 100.0)}
    assert tuple(jobs.subscription_events(spark, folder).first()) == (4, 6, 3, 3, 2, 1)
    health = jobs.payment_health_summary(spark, folder).first()
    assert tuple(health) == (50.0, 50.0, 2, pytest.approx(200 / 3), 0)


class _Scores:
    """Stands in for a warehouse that has stored the given health scores."""

    def __init__(self, scores):
        self.scores = scores

    def model(self, name):
        return self.scores


def test_risk_tiers_at_their_limits(spark):
    names = ("customer_id", "company_name", "segment", "industry", "plan_name", "billing_interval", "mrr_usd", "health_score", "usage_score", "payment_score", "support_score", "tenure_score", "feature_score", "tenure_months")
    score = lambda key, health, usage=40.0, payment=60.0, support=50.0, feature=30.0, months=3: (key, "Acme", "smb", None, "team", "monthly", 12.5, health, usage, payment, support, 0.0, feature, months)
    cases = [score(1, 29.9), score(2, 30.0, usage=39.9), score(3, 49.9, payment=59.9), score(4, 50.0, support=49.9), score(5, 70.0, feature=29.9, months=2), score(6, 85.0)]
    types = "long string string string string string double double double double double double double int".split()
    scores = spark.createDataFrame(cases, ", ".join(f"{name} {kind}" for name, kind in zip(names, types)))
    found = {row.customer_id: (row.risk_tier, row.risk_flag_count, row.mrr_at_risk_usd) for row in build_churn_risk_segments(_Scores(scores)).collect()}
    assert found == {1: ("critical", 0, 12.5), 2: ("high", 1, 12.5), 3: ("high", 1, 12.5), 4: ("medium", 1, 0.0), 5: ("low", 2, 0.0), 6: ("champion", 0, 0.0)}
