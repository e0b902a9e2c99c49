"""Revenue recognition, plan moves, the add-on ledger and churn, on made-up rows with values worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans.migrations import ADDON_EXPORT
from ledgerlens.plans.recognition import recognized
from ledgerlens.sources.schemas import INVOICES
from tests.builders import DEFAULTS, full_rows, write_source

D = dt.date


def at(day, hour=0):
    return dt.datetime(day.year, day.month, day.day, hour)


def subscription(key, customer, start, end=None, **more):
    return {"subscription_id": key, "customer_id": customer, "started_at": start, "canceled_at": end, **more}


def test_revenue_is_earned_by_day(spark):
    def invoice(key, start, end, subtotal, discount=0, status="paid"):
        return {"invoice_id": key, "customer_id": 1, "billing_period_start": start, "billing_period_end": end, "subtotal_cents": subtotal, "discount_amount_cents": discount, "status": status}

    rows = [
        invoice(1, D(2024, 1, 31), D(2024, 2, 1), 101),
        invoice(2, D(2024, 2, 10), D(2024, 2, 10), 7, 7),
        invoice(3, D(2024, 1, 30), D(2024, 3, 1), 1000, 1100, "open"),
        invoice(4, D(2024, 1, 1), D(2024, 1, 31), 500, status="void"),
        invoice(5, D(2024, 1, 1), D(2024, 1, 31), 500, status="draft"),
    ]
    found = recognized(spark.createDataFrame(full_rows("invoices", rows), INVOICES.schema)).orderBy("invoice_id", "month").collect()
    # -100 cents over 32 days: by 31 January floor(-6.25), by 29 February floor(-96.875)
    assert [tuple(row)[:2] + tuple(row)[3:] for row in found] == [
        (1, D(2024, 1, 1), 50, 51), (1, D(2024, 2, 1), 51, 0), (2, D(2024, 2, 1), 0, 0),
        (3, D(2024, 1, 1), -7, -93), (3, D(2024, 2, 1), -90, -3), (3, D(2024, 3, 1), -3, 0),
    ]
    rnd = random.Random(1)
    many = [invoice(k, D(2023, 1, 1) + dt.timedelta(rnd.randrange(400)), D(2024, 3, 1) + dt.timedelta(rnd.randrange(400)), rnd.randrange(10**7)) for k in range(300)]
    sums = recognized(spark.createDataFrame(full_rows("invoices", many), INVOICES.schema)).groupBy("invoice_id").agg(F.sum("recognized_cents"), F.min("deferred_cents"))
    assert {tuple(row) for row in sums.collect()} == {(row["invoice_id"], row["subtotal_cents"], 0) for row in many}


@pytest.fixture(scope="module")
def plans_and_addons(spark):
    """Plan 1 and 2 are core, plan 3 and 4 belong to add-ons; the core ledger ends in June 2024."""
    folder = write_source(spark, {
        "products": [{"product_id": 1}, {"product_id": 2, "product_type": "add_on", "product_name": "Insights"}, {"product_id": 3, "product_type": "add_on", "product_name": "Vault"}],
        "plans": [{"plan_id": 1, "plan_name": "team"}, {"plan_id": 2, "plan_name": "team", "billing_interval": "annual"}, {"plan_id": 3, "product_id": 2}, {"plan_id": 4, "product_id": 3}],
        "customers": [{"customer_id": 1}, {"customer_id": 2}],
        "subscriptions": [
            subscription(1, 1, D(2024, 1, 5), D(2024, 2, 10), mrr_cents=1000),
            subscription(2, 1, D(2024, 2, 10), D(2024, 3, 2), plan_id=2, mrr_cents=900),
            # nothing covers April: coming back on another plan is no move
            subscription(3, 1, D(2024, 5, 1), D(2024, 6, 20), mrr_cents=1000),
            subscription(4, 2, D(2024, 1, 5), D(2024, 2, 10), mrr_cents=500),
            subscription(5, 2, D(2024, 2, 20), plan_id=2, mrr_cents=500),
            subscription(6, 2, D(2024, 3, 1), D(2024, 4, 30), product_id=2, plan_id=3, mrr_cents=100),
        ],
    })
    addons = [subscription(7, 2, D(2024, 5, 2), None, product_id=2, plan_id=3, mrr_cents=300), subscription(8, 2, D(2024, 6, 1), None, product_id=3, plan_id=4, mrr_cents=50),
              subscription(9, 99, D(2024, 6, 1), None, product_id=3, plan_id=4), subscription(6, 1, D(2024, 1, 1), None, product_id=3, plan_id=4)]
    rows = [tuple({**DEFAULTS["subscriptions"], **row}.get(name) for name in ADDON_EXPORT.column_names) for row in addons]
    spark.createDataFrame(rows, ADDON_EXPORT.schema).coalesce(1).write.parquet(f"{folder}/addon_subscriptions.parquet")
    return folder


def test_plan_moves(spark, plans_and_addons):
    found = jobs.plan_migration_matrix(spark, plans_and_addons).collect()
    assert [tuple(row) for row in found] == [(D(2024, 2, 1), 1, 2, "team", "monthly", "team", "annual", 2, 0, 1, -1.0)]


def test_addon_ledger(spark, plans_and_addons):
    found = jobs.addon_mrr_movement(spark, plans_and_addons).orderBy("product_id", "month").collect()
    assert [(row.customer_id, row.product_name, row.month.month, row.current_mrr_cents, row.mrr_change_cents, row.movement_type) for row in found] == [
        (2, "Insights", 3, 100, 100, "new"), (2, "Insights", 4, 100, 0, "unchanged"), (2, "Insights", 5, 300, 200, "expansion"),
        (2, "Insights", 6, 300, 0, "unchanged"), (2, "Vault", 6, 50, 50, "new"),
    ]
    bridge = {(row.month.month, row.movement_type): row.mrr_change_usd for row in jobs.addon_mrr_bridge(spark, plans_and_addons).collect()}
    assert bridge[5, "expansion"] == 2.0 and bridge[6, "new"] == 0.5


def test_signals_and_chances_without_any_case(spark):
    folder = write_source(spark, {"customers": [{"customer_id": 1}]})
    assert [(row.cases, row.churn_rate_pct, row.lift) for row in jobs.churn_signal_lift(spark, folder).collect()] == [(0, None, None)] * 4
    assert jobs.churn_prediction(spark, folder).count() == 0
    # Without usage data every model is still built.
    assert {row.model_name for row in jobs.build_all(spark, folder).collect()} >= {"customer_health_scores", "churn_risk_segments"}


def test_chances_rest_on_the_past(spark):
    rnd = random.Random(5)
    subscriptions, usage = [], []
    for customer in range(1, 121):
        end = D(2023 + rnd.randrange(2), rnd.randrange(4, 13), 15) if customer % 3 else None
        subscriptions.append(subscription(customer, customer, D(2023, 1, 10), end))
        for k in range(24):
            month = D(2023 + k // 12, k % 12 + 1, 1)
            left = (end.year - month.year) * 12 + end.month - month.month if end else 99
            if left >= 0:
                usage.append({"customer_id": customer, "month": month, "sessions_count": rnd.randrange(40, 60) if left > 2 else rnd.randrange(5), "features_used_count": 9})
    tables = {"customers": [{"customer_id": k} for k in range(1, 121)], "subscriptions": subscriptions, "product_usage": [{"usage_id": k, **row} for k, row in enumerate(usage)]}
    chances = lambda folder: {(row.customer_id, row.month): row.churn_probability for row in jobs.churn_prediction(spark, folder).collect()}
    folder = write_source(spark, tables)
    before = chances(folder)
    assert max(month for _, month in before) == D(2024, 12, 1) and all(0 <= chance <= 1 for chance in before.values())
    assert jobs.churn_quality(spark, folder).first().ordered_pairs > 0.9
    # Tickets and usage from December on change no chance for December.
    december = D(2024, 12, 1)
    tables["support_tickets"] = [{"ticket_id": k, "customer_id": k, "priority": "high", "opened_at": at(december, k % 20)} for k in range(1, 121)]
    tables["product_usage"] = [{**row, "sessions_count": 1, "features_used_count": 0} if row["month"] >= december else row for row in tables["product_usage"]]
    after = chances(write_source(spark, tables))
    assert {case: pytest.approx(chance, abs=1e-9) for case, chance in before.items()} == after
