"""Receivables, billing issues, paid value by channel and the revenue forecast, on made-up rows with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans.leakage import not_invoiced, wrongly_invoiced
from ledgerlens.plans.receivables import owed_at_month_ends
from ledgerlens.sources.schemas import TABLES
from tests.builders import full_rows, write_source

D = dt.date
T = dt.datetime


def table(spark, name, rows):
    return spark.createDataFrame(full_rows(name, rows), TABLES[name].schema)


def test_owed_and_overdue_at_month_ends(spark):
    rows = [
        # Not yet due in January, overdue in February, paid in March.
        {"customer_id": 1, "issued_at": T(2024, 1, 10), "due_at": T(2024, 2, 9), "paid_at": T(2024, 3, 5), "total_cents": 1000},
        # Issued in the last second of January and due 30 days later: 30 days and a second before the end of March.
        {"customer_id": 1, "status": "open", "issued_at": T(2024, 1, 31, 23, 59, 59), "amount_due_cents": 500},
        # Due exactly 30 days before the end of January and 90 before that of March.
        {"customer_id": 2, "status": "uncollectible", "issued_at": T(2024, 1, 1), "due_at": T(2024, 1, 2), "amount_due_cents": 70},
        {"customer_id": 3, "issued_at": T(2024, 3, 5), "paid_at": T(2024, 3, 6)},
        # Paid the moment January has ended.
        {"customer_id": 4, "issued_at": T(2024, 1, 15), "due_at": T(2024, 1, 20), "paid_at": T(2024, 2, 1), "total_cents": 20},
        {"customer_id": 5, "issued_at": T(2024, 1, 15)},
        {"customer_id": 6, "status": "draft", "issued_at": T(2024, 6, 1), "amount_due_cents": 9},
        {"customer_id": 7, "status": "open", "issued_at": T(2024, 1, 1), "amount_due_cents": 0},
    ]
    found = owed_at_month_ends(table(spark, "invoices", [{"invoice_id": k, **row} for k, row in enumerate(rows)])).orderBy("month", "customer_id").collect()
    assert [(row.month.month, *tuple(row)[1:]) for row in found] == [
        (1, 1, 1500, 1500, 0, 0, 0, 0, 0), (1, 2, 70, 0, 70, 0, 0, 0, 70), (1, 4, 20, 0, 20, 0, 0, 0, 0),
        (2, 1, 1500, 500, 1000, 0, 0, 0, 0), (2, 2, 70, 0, 0, 70, 0, 0, 70),
        (3, 1, 500, 0, 0, 500, 0, 0, 0), (3, 2, 70, 0, 0, 0, 70, 0, 70),
    ]


def test_billing_issues(spark):
    subscriptions = table(spark, "subscriptions", [
        {"subscription_id": 1, "customer_id": 8, "started_at": D(2024, 1, 31), "canceled_at": D(2024, 4, 1), "status": "canceled"},
        {"subscription_id": 2, "customer_id": 9, "started_at": D(2023, 5, 10), "billing_interval": "annual", "mrr_cents": 100, "plan_id": 2},
        {"subscription_id": 3, "customer_id": 9, "started_at": D(2024, 1, 1), "status": "trialing"},
        {"subscription_id": 4, "customer_id": 9, "started_at": D(2024, 1, 1), "status": "canceled"},
        {"subscription_id": 5, "customer_id": 9, "started_at": D(2024, 1, 1), "mrr_cents": 0},
        {"subscription_id": 6, "customer_id": 9, "started_at": D(2024, 7, 1)},
    ])
    period = lambda key, subscription, start, end, **more: {"invoice_id": key, "subscription_id": subscription, "customer_id": 77, "billing_period_start": start, "billing_period_end": end, **more}
    invoices = table(spark, "invoices", [
        period(1, 1, D(2024, 1, 31), D(2024, 2, 28)),
        # A void invoice covers its period, but raises no issue itself.
        period(2, 1, D(2024, 2, 29), D(2024, 3, 30), status="void"),
        period(3, 1, D(2024, 4, 1), D(2024, 4, 30), status="open", discount_amount_cents=100),
        period(4, 2, D(2023, 5, 1), D(2024, 5, 9)),
        period(5, 1, D(2024, 1, 31), D(2024, 1, 31)),
    ])
    items = table(spark, "invoice_line_items", [{"line_item_id": k, "invoice_id": invoice, "amount_cents": cents} for k, (invoice, cents) in enumerate([(1, 600), (1, 300), (5, 1500), (2, 1), (4, 1000)])])
    plans = table(spark, "plans", [{"plan_id": 1, "price_cents": 1}, {"plan_id": 2, "price_cents": 1200}])
    missing = not_invoiced(subscriptions, plans, invoices, D(2024, 6, 30)).collect()
    assert {tuple(row)[1:] for row in missing} == {(1, D(2024, 3, 31), 8, 1000), (2, D(2024, 5, 10), 9, 1200)}
    wrong = wrongly_invoiced(subscriptions, invoices, items).collect()
    # Two invoices start on 31 January: 100 cents too much on one, 500 too little on the other.
    assert {tuple(row) for row in wrong} == {("after_cancellation", 1, D(2024, 4, 1), 8, -900), ("line_items", 1, D(2024, 1, 31), 8, 400)}


def test_forecast_ignores_what_came_later(spark):
    def outcome(left):
        customers = [{"customer_id": k, "segment": segment} for k, segment in enumerate(("smb", "smb", "mid_market"), 1)]
        subscriptions = [{"subscription_id": k, "customer_id": k, "started_at": D(2023, k, 1), "canceled_at": end} for k, end in ((1, left), (2, D(2025, 2, 10)), (3, None))]
        folder = write_source(spark, {"customers": customers, "subscriptions": subscriptions})
        return jobs.mrr_forecast(spark, folder).where(F.col("as_of") == D(2024, 2, 1)).collect(), jobs.mrr_forecast(spark, folder), jobs.forecast_error(spark, folder)

    (stays, both, errors), (leaves, _, _) = outcome(None), outcome(D(2024, 3, 10))
    expected = lambda rows: {(row.month, row.segment): row.forecast_mrr_usd for row in rows}
    assert expected(stays) == expected(leaves) and len(stays) == 48
    assert {row.segment: row.actual_mrr_usd for row in leaves if row.month == D(2024, 4, 1)} == {"smb": 10, "mid_market": 10, "enterprise": 0, "all": 20}
    assert both.count() == 96 and both.where("actual_mrr_usd IS NULL").count() == 48
    assert {row.segment: row.mean_error_pct for row in errors.collect()}["enterprise"] is None


def test_reports_without_any_rows(spark):
    folder = write_source(spark, {})
    for job in (jobs.receivables_aging, jobs.revenue_leakage, jobs.leakage_summary, jobs.paid_value_by_channel, jobs.customer_history):
        assert job(spark, folder).count() == 0
    assert {row.forecast_mrr_usd for row in jobs.mrr_forecast(spark, folder).collect()} == {0.0}
