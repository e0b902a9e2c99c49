"""Loads and builds that run again, fail, or start from CSV, on made-up rows."""

import datetime as dt
import os

import pytest

from ledgerlens import __main__ as command_line
from ledgerlens import jobs
from ledgerlens.sources.schemas import TABLES
from ledgerlens.warehouse import Warehouse, published, warehouse_for
from tests.builders import full_rows, write_source

D = dt.date


def _tables(company: str) -> dict:
    return {
        "customers": [{"customer_id": 1, "company_name": company}, {"customer_id": 2, "segment": "enterprise"}],
        "subscriptions": [
            {"subscription_id": 1, "customer_id": 1, "started_at": D(2024, 1, 5), "mrr_cents": 1000},
            {"subscription_id": 2, "customer_id": 2, "started_at": D(2024, 3, 1), "mrr_cents": 5000},
        ],
        "product_usage": [{"usage_id": 1, "customer_id": 2, "month": D(2024, 10, 1), "sessions_count": 5}],
    }


def _add_customer(spark, folder: str, customer_id: int) -> None:
    rows = full_rows("customers", [{"customer_id": customer_id}])
    spark.createDataFrame(rows, TABLES["customers"].schema).coalesce(1).write.mode("append").parquet(f"{folder}/customers.parquet")


def test_load_and_build_run_again_and_are_published(spark):
    folder = write_source(spark, _tables("Acme"))
    loaded = {r.table_name: r.rows_loaded for r in jobs.load_raw_tables(spark, folder).collect()}
    assert loaded["customers"] == 2
    jobs.build_all(spark, folder).collect()
    assert published(spark.newSession(), folder, "customer_overview").count() == 2

    _add_customer(spark, folder, 3)
    loaded = {r.table_name: r.rows_loaded for r in jobs.load_raw_tables(spark, folder).collect()}
    assert loaded["customers"] == 3
    assert published(spark.newSession(), folder, "customers").count() == 3
    assert published(spark, folder, "customer_overview").count() == 2
    jobs.build_all(spark, folder).collect()
    assert published(spark, folder, "customer_overview").count() == 3
    with pytest.raises(LookupError):
        published(spark, "/never/loaded", "customer_overview")


def test_write_can_be_tried_again(spark, tmp_path):
    wh = Warehouse(spark, "unused", store_dir=str(tmp_path))
    broken = spark.range(3).selectExpr("raise_error('made to fail') AS id")
    with pytest.raises(Exception, match="made to fail"):
        wh.store("some/table", broken)
    assert not wh.is_stored("some/table")
    wh.store("some/table", spark.range(3))
    assert wh.read_stored("some/table").count() == 3


def test_csv_exports_load_like_parquet(spark, tmp_path):
    source = write_source(spark, _tables("None"))
    folder = tmp_path / "exports"
    for name in TABLES:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.coalesce(1).write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").csv(f"{folder}/{name}.csv")
    # a second file of plans: a repeated key and a price that is no number
    first = next(p for p in os.listdir(folder / "plans.csv") if p.endswith(".csv"))
    header, row, *_ = (folder / "plans.csv" / first).read_text().splitlines()
    columns = header.split(",")
    bad = dict(zip(columns, row.split(",")), plan_id="9", price_cents="12x")
    (folder / "plans.csv" / "part-99999.csv").write_text("\n".join([header, row, ",".join(bad[c] for c in columns)]) + "\n")

    counts = {r.table_name: r for r in jobs.load_raw_tables(spark, str(folder), source_format="csv").collect()}
    assert (counts["plans"].rows_read, counts["plans"].rows_loaded) == (5, 3)
    rejected = jobs.ingest_quarantine(spark, str(folder), source_format="csv").collect()
    assert sorted((r.table_name, r.record_id, r.reason) for r in rejected) == [("plans", 1, "duplicate"), ("plans", 9, "unreadable")]
    wh = warehouse_for(spark, str(folder), source_format="csv")
    assert [r.company_name for r in wh.clean("customers").where("customer_id = 1").collect()] == ["None"]
    assert wh.clean("customers").exceptAll(Warehouse(spark, source).clean("customers")).count() == 0
    placed = wh.read_stored("typed/plans").select("source_row").collect()
    assert sorted(r.source_row for r in placed) == [0, 1, 2, 3, 4]


def test_raw_checks_run_before_the_load_and_set_the_exit_status(spark, tmp_path):
    good = write_source(spark, _tables("Acme"))
    assert command_line.main(["validate_raw", good, "--output", str(tmp_path / "good")]) == 0
    assert not warehouse_for(spark, good).is_stored("loaded/customers")
    tables = _tables("Acme")
    tables["subscriptions"][0]["mrr_cents"] = -1
    assert command_line.main(["validate_raw", write_source(spark, tables)]) == 1


def test_report_options(spark):
    folder = write_source(spark, _tables("Acme"))
    january = {"start_month": D(2024, 1, 1), "end_month": D(2024, 1, 1)}
    assert jobs.waterfall_totals(spark, folder).collect() != jobs.waterfall_totals(spark, folder, **january).collect()
    as_text = {name: str(month) for name, month in january.items()}
    assert jobs.waterfall_totals(spark, folder, **as_text).collect() == jobs.waterfall_totals(spark, folder, **january).collect()
    assert [jobs.cohort_snapshot(spark, folder, period=p).count() for p in (2, 200)] == [2, 0]
    assert [jobs.account_drilldown(spark, folder, segment=s).count() for s in ("smb", "enterprise", "mid_market")] == [1, 1, 0]
    assert jobs.account_drilldown(spark, folder, segment="smb", risk_tier="no such tier").count() == 0
