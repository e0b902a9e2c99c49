"""Health score branches on made-up usage, invoices and tickets."""

import datetime as dt

from ledgerlens.plans.health import build_customer_health_scores
from ledgerlens.warehouse import Warehouse
from tests.builders import write_source

D = dt.date
T = dt.datetime
R = D(2024, 12, 1)  # latest usage month in this data


def usage(cust, month, sessions, api=0, features=None, uid=[0]):
    uid[0] += 1
    return {"usage_id": uid[0], "customer_id": cust, "month": month, "sessions_count": sessions,
            "api_calls": api, "features_used_count": features}


RECENT = [D(2024, 10, 1), D(2024, 11, 1), D(2024, 12, 1)]
PRIOR = [D(2024, 7, 1), D(2024, 8, 1), D(2024, 9, 1)]


def rows_for(cust, recent, prior):
    out = []
    if recent is not None:
        out += [usage(cust, m, recent) for m in RECENT]
    if prior is not None:
        out += [usage(cust, m, prior) for m in PRIOR]
    return out


CASES = {
    # customer: (recent sessions, prior sessions, expected usage score)
    1: (None, 10, 20.0),
    2: (10, None, 65.0),
    3: (10, 0, 65.0),
    4: (0, 0, 30.0),
    5: (10, 10, 75.0),
    6: (20, 10, 100.0),
    7: (5, 10, 37.5),
    8: (15, 10, 87.5),
}


def test_usage_payment_support_tenure(spark):
    subs, customers, usage_rows = [], [], []
    for c, (recent, prior, _) in CASES.items():
        customers.append({"customer_id": c})
        subs.append({"subscription_id": c, "customer_id": c, "started_at": D(2024, 1, 31)})
        usage_rows += rows_for(c, recent, prior)
    usage_rows.append(usage(99, R, 1))
    customers.append({"customer_id": 99})
    invoices = [
        {"invoice_id": 100 + i, "customer_id": 1, "subscription_id": 1, "invoice_number": f"N{i}", "status": s,
         "billing_period_start": D(2024, 9 + i, 1), "billing_period_end": D(2024, 9 + i, 28), "issued_at": T(2024, 9 + i, 1)}
        for i, s in enumerate(["paid", "open", "void"])
    ]
    tickets = [
        {"ticket_id": 1, "customer_id": 2, "opened_at": T(2024, 11, 1), "priority": "high", "status": "open"},
        {"ticket_id": 2, "customer_id": 2, "opened_at": T(2024, 11, 2), "priority": "low", "status": "closed"},
        {"ticket_id": 3, "customer_id": 2, "opened_at": T(2024, 8, 1), "priority": "critical", "status": "open"},
    ]
    folder = write_source(spark, {"customers": customers, "subscriptions": subs, "product_usage": usage_rows,
                                  "invoices": invoices, "support_tickets": tickets})
    got = {r["customer_id"]: r for r in build_customer_health_scores(Warehouse(spark, folder)).collect()}
    assert 99 not in got  # no active core subscription
    for c, (_, _, expected) in CASES.items():
        assert got[c]["usage_score"] == expected, c
    # 1 unpaid of 3 invoices: 100 - floor(100/3)
    assert got[1]["payment_score"] == 67.0
    assert got[2]["payment_score"] == 80.0
    # one open high ticket and one low ticket in the last 90 days
    assert got[2]["support_score"] == 100 - 25 - 10 - 6
    # Jan 31 to Dec 1 is 10 whole months
    assert got[1]["tenure_months"] == 10 and got[1]["tenure_score"] == 50.0
    # health = .3u + .25p + .2s + .15t + .1f, rounded half up from the exact value
    u, p, s, t, f = 37.5, 80, 100, 50, 0
    assert got[7]["health_score"] == round(0.3 * u + 0.25 * p + 0.2 * s + 0.15 * t + 0.1 * f + 1e-9, 1)
