"""The revenue ledger against a direct, month-by-month reading of its rules.

Random small subscription histories (made up by the test) cover zero-MRR
months, same-day starts, overlaps, gaps and cancels on month ends; the
brute-force ledger walks every customer-month from the first core start to the
horizon, exactly as the rules are stated.
"""

import datetime as dt
import random

import pytest

from ledgerlens.plans.ledger import build_mrr_movement_report
from ledgerlens.warehouse import Warehouse
from tests.builders import write_source


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def brute_force_ledger(subs, default_horizon=dt.date(2025, 12, 1)):
    core = [s for s in subs if s["product_id"] == 1]
    cancels = [s["canceled_at"] for s in core if s["canceled_at"] is not None]
    horizon = max(cancels).replace(day=1) if cancels else default_horizon
    rows = {}
    for cust in {s["customer_id"] for s in core}:
        mine = [s for s in core if s["customer_id"] == cust]
        month = min(s["started_at"] for s in mine).replace(day=1)
        prev = None
        while month <= horizon:
            covering = [
                s for s in mine
                if s["started_at"] < add_months(month, 1)
                and (s["canceled_at"] is None or s["canceled_at"] >= month)
            ]
            pick = max(covering, key=lambda s: (s["started_at"], s["subscription_id"])) if covering else None
            cur = pick["mrr_cents"] if pick else 0
            kind = None
            if prev is None:
                kind = "new" if cur > 0 else None
            elif prev == 0:
                kind = "reactivation" if cur > 0 else None
            elif cur == 0:
                kind = "churned"
            elif cur > prev:
                kind = "expansion"
            elif cur < prev:
                kind = "contraction"
            else:
                kind = "unchanged"
            if kind:
                rows[(cust, month)] = (
                    pick["subscription_id"] if pick else None,
                    pick["seats"] if pick else None,
                    cur,
                    prev or 0,
                    kind,
                )
            prev = cur
            month = add_months(month, 1)
    return rows


def random_history(rng: random.Random, customers: int):
    subs, next_id = [], 1
    for cust in range(1, customers + 1):
        day = dt.date(2023, rng.randint(1, 12), rng.randint(1, 28))
        for _ in range(rng.randint(1, 4)):
            start = day + dt.timedelta(days=rng.choice([0, 0, 3, 20, 45, 200]))
            length = rng.choice([None, 1, 10, 31, 59, 90, 400])
            cancel = None if length is None else start + dt.timedelta(days=length)
            # cancel on a month's last day now and then
            if cancel is not None and rng.random() < 0.2:
                cancel = add_months(cancel.replace(day=1), 1) - dt.timedelta(days=1)
                if cancel <= start:
                    cancel = None
            subs.append({
                "subscription_id": next_id, "customer_id": cust,
                "product_id": 1 if rng.random() < 0.85 else 2,
                "plan_id": 1, "started_at": start, "canceled_at": cancel,
                "mrr_cents": rng.choice([0, 1000, 1000, 2500, 5000]),
                "seats": rng.randint(1, 9),
                "status": "canceled" if cancel else rng.choice(["active", "paused", "past_due"]),
            })
            next_id += 1
            day = cancel or start
    return subs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ledger_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    subs = random_history(rng, customers=25)
    customers = [{"customer_id": c} for c in {s["customer_id"] for s in subs}]
    folder = write_source(spark, {"customers": customers, "subscriptions": subs})
    wh = Warehouse(spark, folder)
    got = {
        (r["customer_id"], r["month"]): (
            r["subscription_id"], r["seats"], r["current_mrr_cents"], r["prev_mrr_cents"], r["movement_type"]
        )
        for r in build_mrr_movement_report(wh).collect()
    }
    assert got == brute_force_ledger(subs)
    # law of the ledger: per customer, the changes add up to the last current MRR
    changes, last = {}, {}
    for (cust, month), (_, _, cur, prev, _) in sorted(got.items()):
        changes[cust] = changes.get(cust, 0) + cur - prev
        last[cust] = cur
    assert changes == last


def test_hand_made_cases(spark):
    d = dt.date
    subs = [
        # customer 1: upgrade on the first of March, same day as the cancel
        {"subscription_id": 1, "customer_id": 1, "started_at": d(2024, 1, 10), "canceled_at": d(2024, 3, 1), "mrr_cents": 1000},
        {"subscription_id": 2, "customer_id": 1, "started_at": d(2024, 3, 1), "canceled_at": None, "mrr_cents": 3000},
        # customer 2: cancel on the last day of April -> churned in May
        {"subscription_id": 3, "customer_id": 2, "started_at": d(2024, 2, 5), "canceled_at": d(2024, 4, 30), "mrr_cents": 500},
        # customer 3: zero-MRR first month, then paid -> no row, then reactivation
        {"subscription_id": 4, "customer_id": 3, "started_at": d(2024, 1, 3), "canceled_at": d(2024, 2, 2), "mrr_cents": 0},
        {"subscription_id": 5, "customer_id": 3, "started_at": d(2024, 2, 2), "canceled_at": None, "mrr_cents": 800},
        # customer 4: two starts on the same day -> the larger id wins
        {"subscription_id": 7, "customer_id": 4, "started_at": d(2024, 5, 1), "canceled_at": None, "mrr_cents": 100},
        {"subscription_id": 6, "customer_id": 4, "started_at": d(2024, 5, 1), "canceled_at": None, "mrr_cents": 900},
        # customer 5: add-on only -> not in the ledger
        {"subscription_id": 8, "customer_id": 5, "product_id": 2, "plan_id": 3, "started_at": d(2024, 1, 1), "canceled_at": None},
        # horizon: latest core cancel is 2024-12-20 -> December 2024
        {"subscription_id": 9, "customer_id": 6, "started_at": d(2024, 11, 1), "canceled_at": d(2024, 12, 20), "mrr_cents": 700},
    ]
    customers = [{"customer_id": c} for c in range(1, 7)]
    wh = Warehouse(spark, write_source(spark, {"customers": customers, "subscriptions": subs}))
    rows = {(r["customer_id"], r["month"]): r for r in build_mrr_movement_report(wh).collect()}
    assert rows[(1, d(2024, 3, 1))]["movement_type"] == "expansion"
    assert rows[(2, d(2024, 4, 1))]["movement_type"] == "unchanged"
    assert rows[(2, d(2024, 5, 1))]["movement_type"] == "churned"
    assert (2, d(2024, 6, 1)) not in rows
    assert (3, d(2024, 1, 1)) not in rows
    assert rows[(3, d(2024, 2, 1))]["movement_type"] == "reactivation"
    assert rows[(4, d(2024, 5, 1))]["subscription_id"] == 7
    assert not [k for k in rows if k[0] == 5]
    assert rows[(6, d(2024, 12, 1))]["movement_type"] == "unchanged"
    assert max(m for _, m in rows) == d(2024, 12, 1)
