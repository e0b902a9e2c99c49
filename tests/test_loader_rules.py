"""Loader rules on made-up raw rows: stored order, reasons, chained orphans."""

import datetime as dt
import os
import shutil

from ledgerlens.plans.load import ingest_quarantine, load_raw_tables
from ledgerlens.sources.schemas import CUSTOMERS
from ledgerlens.warehouse import Warehouse
from tests.builders import full_rows, write_source

D = dt.date
T = dt.datetime


def _source(spark):
    folder = write_source(
        spark,
        {
            "customers": [
                {"customer_id": 3, "employee_count": 0},  # check
                {"customer_id": 4, "company_name": None},  # not_null
                {"customer_id": 2, "segment": "Enterprise "},  # domain (exact text)
                {"customer_id": 5},
                {"customer_id": 6},
            ],
            "subscriptions": [
                {"subscription_id": 10, "customer_id": 5, "started_at": D(2024, 1, 1)},
                {"subscription_id": 10, "customer_id": 5, "started_at": D(2024, 1, 1)},  # copy -> duplicate
                {"subscription_id": 11, "customer_id": 2, "started_at": D(2024, 1, 1)},  # parent rejected -> orphan
                {"subscription_id": 12, "customer_id": 5, "started_at": D(2024, 1, 1),
                 "canceled_at": D(2024, 1, 1)},  # cancel not after start -> check
                {"subscription_id": 13, "customer_id": 6, "started_at": D(2024, 1, 1), "status": "Active"},  # domain
            ],
            "invoices": [
                {"invoice_id": 100, "customer_id": 5, "subscription_id": 10, "invoice_number": "A-1",
                 "billing_period_start": D(2024, 1, 1), "billing_period_end": D(2024, 1, 31), "issued_at": T(2024, 1, 1)},
                {"invoice_id": 101, "customer_id": 5, "subscription_id": 10, "invoice_number": "A-1",
                 "billing_period_start": D(2024, 2, 1), "billing_period_end": D(2024, 2, 29), "issued_at": T(2024, 2, 1)},
                {"invoice_id": 102, "customer_id": 5, "subscription_id": 11, "invoice_number": "A-2",
                 "billing_period_start": D(2024, 2, 1), "billing_period_end": D(2024, 2, 29), "issued_at": T(2024, 2, 1)},
            ],
            "payments": [
                {"payment_id": 1000, "invoice_id": 100, "customer_id": None, "attempted_at": T(2024, 1, 2)},  # not_null
                {"payment_id": 1001, "invoice_id": 102, "customer_id": 5, "attempted_at": T(2024, 1, 2)},  # orphan chain
                {"payment_id": 1002, "invoice_id": 100, "customer_id": 5, "attempted_at": T(2024, 1, 2)},
            ],
            "product_usage": [
                {"usage_id": 7, "customer_id": 5, "month": D(2024, 1, 1), "sessions_count": 3},
                {"usage_id": 8, "customer_id": 5, "month": D(2024, 1, 1), "sessions_count": 9},  # re-sent -> duplicate
                {"usage_id": 9, "customer_id": 5, "month": D(2024, 2, 1), "sessions_count": -1},  # check
            ],
            "support_tickets": [
                {"ticket_id": 50, "customer_id": 5, "opened_at": T(2024, 1, 1), "csat_score": 7},  # check
                {"ticket_id": 51, "customer_id": 5, "opened_at": T(2024, 1, 1), "priority": "urgent"},  # domain
                {"ticket_id": 52, "customer_id": 5, "opened_at": T(2024, 1, 1), "priority": None},
            ],
        },
    )
    return folder


def test_reasons_and_chained_orphans(spark):
    wh = Warehouse(spark, _source(spark))
    got = sorted((r["table_name"], r["record_id"], r["reason"]) for r in ingest_quarantine(wh).collect())
    assert got == sorted([
        ("customers", 3, "check"),
        ("customers", 4, "not_null"),
        ("customers", 2, "domain"),
        ("subscriptions", 10, "duplicate"),
        ("subscriptions", 11, "orphan"),
        ("subscriptions", 12, "check"),
        ("subscriptions", 13, "domain"),
        ("invoices", 101, "duplicate"),
        ("invoices", 102, "orphan"),
        ("payments", 1000, "not_null"),
        ("payments", 1001, "orphan"),
        ("product_usage", 8, "duplicate"),
        ("product_usage", 9, "check"),
        ("support_tickets", 50, "check"),
        ("support_tickets", 51, "domain"),
    ])
    counts = {r["table_name"]: r for r in load_raw_tables(wh).collect()}
    for r in counts.values():
        assert r["rows_read"] == r["rows_loaded"] + r["rows_quarantined"]
    assert counts["subscriptions"]["rows_loaded"] == 1


def test_first_row_in_stored_order_wins_across_files(spark, tmp_path):
    folder = write_source(spark, {}, skip=("customers",))
    # The customers export is a folder of two files; the file that sorts first
    # by name holds the row with the later update time, and it still wins.
    rows = {
        "0001.parquet": {"customer_id": 1, "segment": "smb", "updated_at": T(2025, 6, 1)},
        "0002.parquet": {"customer_id": 1, "segment": "enterprise", "updated_at": T(2024, 1, 1)},
    }
    target = f"{folder}/customers.parquet"
    os.makedirs(target)
    for name, row in rows.items():
        staging = str(tmp_path / name)
        spark.createDataFrame(full_rows("customers", [row]), CUSTOMERS.schema).coalesce(1).write.parquet(staging)
        part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
        shutil.copy(os.path.join(staging, part), os.path.join(target, name))
    wh = Warehouse(spark, folder)
    assert [r["segment"] for r in wh.clean("customers").collect()] == ["smb"]
    assert [(r["record_id"], r["reason"]) for r in ingest_quarantine(wh).collect()] == [(1, "duplicate")]
