"""Small raw exports built by the tests themselves.

``write_source`` writes all twelve raw tables (missing ones empty) into a new
folder, each as one parquet file in the given row order, with the declared
schemas. Unset columns get plain defaults so that a test lists only what it is
about. All values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from ledgerlens.sources.schemas import TABLES

T0 = dt.datetime(2022, 1, 1, 0, 0, 0)

DEFAULTS = {
    "products": {"product_name": "Core", "product_type": "core", "is_active": True, "created_at": T0},
    "plans": {"plan_name": "starter", "billing_interval": "monthly", "price_cents": 1000, "is_active": True,
              "created_at": T0, "product_id": 1},
    "customers": {"company_name": "Acme", "segment": "smb", "industry": "retail", "signup_date": dt.date(2022, 1, 1),
                  "is_deleted": False, "created_at": T0, "updated_at": T0, "employee_count": 10},
    "discounts": {"discount_type": "percentage", "duration": "forever", "created_at": T0},
    "subscriptions": {"product_id": 1, "plan_id": 1, "status": "active", "billing_interval": "monthly", "seats": 1,
                      "mrr_cents": 1000, "created_at": T0, "updated_at": T0},
    "subscription_items": {"quantity": 1, "unit_price_cents": 0, "total_price_cents": 0, "created_at": T0,
                           "started_at": dt.date(2022, 1, 1), "plan_id": 1},
    "invoices": {"status": "paid", "subtotal_cents": 1000, "discount_amount_cents": 0, "tax_cents": 0,
                 "total_cents": 1000, "amount_paid_cents": 1000, "amount_due_cents": 0, "created_at": T0},
    "invoice_line_items": {"quantity": 1, "unit_price_cents": 0, "amount_cents": 0, "created_at": T0},
    "payments": {"amount_cents": 1000, "currency": "USD", "status": "succeeded", "created_at": T0},
    "refunds": {"amount_cents": 100, "status": "succeeded", "created_at": T0},
    "product_usage": {"product_id": 1, "created_at": T0},
    "support_tickets": {"created_at": T0},
}

BASE_PRODUCTS = [{"product_id": 1, "product_type": "core"}, {"product_id": 2, "product_type": "add_on",
                                                               "product_name": "Add-on"}]
BASE_PLANS = [{"plan_id": 1, "plan_name": "starter"}, {"plan_id": 2, "plan_name": "team"},
              {"plan_id": 3, "plan_name": "addon", "product_id": 2}]


def full_rows(name: str, rows: list[dict]) -> list[tuple]:
    spec = TABLES[name]
    out = []
    for r in rows:
        merged = {**DEFAULTS[name], **r}
        out.append(tuple(merged.get(c.name) for c in spec.columns))
    return out


def write_source(spark, tables: dict[str, list[dict]], with_base: bool = True, skip: tuple[str, ...] = ()) -> str:
    folder = tempfile.mkdtemp(prefix="ledgerlens-src-")
    data = dict(tables)
    if with_base:
        data.setdefault("products", BASE_PRODUCTS)
        data.setdefault("plans", BASE_PLANS)
    for name, spec in TABLES.items():
        if name in skip:
            continue
        rows = full_rows(name, data.get(name, []))
        df = spark.createDataFrame(rows, spec.schema).coalesce(1)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
