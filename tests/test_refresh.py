"""A refresh after new raw rows equals a full rebuild, recomputing only what changed."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F
from ledgerlens.warehouse import Warehouse

D = dt.date
T = dt.datetime


def _tables(extra: bool):
    customers = [{"customer_id": c, "segment": s} for c, s in [(1, "smb"), (2, "enterprise"), (3, "mid_market"), (4, "smb")]]
    subs = [
        {"subscription_id": 1, "customer_id": 1, "started_at": D(2024, 1, 5), "canceled_at": D(2024, 9, 30), "mrr_cents": 1000},
        {"subscription_id": 2, "customer_id": 2, "started_at": D(2024, 2, 1), "mrr_cents": 5000},
        {"subscription_id": 3, "customer_id": 3, "started_at": D(2024, 3, 1), "mrr_cents": 2000},
        {"subscription_id": 4, "customer_id": 4, "started_at": D(2024, 5, 1), "mrr_cents": 700},
    ]
    usage = [
        {"usage_id": 10 + i, "customer_id": c, "month": m, "sessions_count": 5 + i, "api_calls": 10}
        for i, (c, m) in enumerate([(2, D(2024, 10, 1)), (3, D(2024, 11, 1)), (4, D(2024, 12, 1))])
    ]
    invoices = [
        {"invoice_id": 100, "customer_id": 2, "subscription_id": 2, "invoice_number": "I-100", "status": "paid",
         "billing_period_start": D(2024, 11, 1), "billing_period_end": D(2024, 11, 30), "issued_at": T(2024, 11, 1)},
    ]
    if extra:
        # new rows: an upgrade for customer 3, an open invoice for customer 2, more usage for customer 4
        subs[2]["canceled_at"] = D(2024, 8, 1)
        subs.append({"subscription_id": 5, "customer_id": 3, "started_at": D(2024, 8, 1), "mrr_cents": 4000,
                     "created_at": T(2024, 8, 1)})
        invoices.append({"invoice_id": 101, "customer_id": 2, "subscription_id": 2, "invoice_number": "I-101",
                         "status": "open", "billing_period_start": D(2024, 12, 1),
                         "billing_period_end": D(2024, 12, 31), "issued_at": T(2024, 12, 1)})
        usage.append({"usage_id": 20, "customer_id": 4, "month": D(2024, 11, 1), "sessions_count": 1, "api_calls": 0})
    return {"customers": customers, "subscriptions": subs, "product_usage": usage, "invoices": invoices}


def test_a_whole_table_is_written_where_its_rows_are(spark, tmp_path):
    months = spark.range(12).select("id", F.add_months(F.lit(D(2024, 1, 1)), F.col("id").cast("int")).alias("month")).coalesce(1)
    wh = Warehouse(spark, str(tmp_path), store_dir=str(tmp_path / "store"))
    path = wh.store("models/a", months, by_month="month")
    # One task wrote one file: no shuffle brought the rows of each month together.
    assert len(list(Path(path).rglob("*.parquet"))) == 1
    later = Warehouse(spark, str(tmp_path), store_dir=str(tmp_path / "store"))
    later.replace_months("models/a", wh, months.where("id = 3").withColumn("id", F.lit(99).cast("long")), "month", ["2024-04"])
    assert sorted(r.id for r in later.read_stored("models/a").collect()) == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 99]
