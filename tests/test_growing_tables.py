"""Joins with tables that grow with the data send none of them through one process."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators.quarantine import annotate
from ledgerlens.operators.sequence import sequenced
from ledgerlens.plans.profiles import build_invoice_details
from ledgerlens.sources.schemas import TABLES
from ledgerlens.warehouse import Warehouse, warehouse_for
from tests.builders import write_source


def source(spark, **tables):
    subscriptions = [{"subscription_id": k, "customer_id": k, "started_at": dt.date(2024, 1, 5)} for k in (1, 2, 3)]
    return write_source(spark, {"customers": [{"customer_id": 1}, {"customer_id": 2}], "subscriptions": subscriptions} | tables)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parent_keys_and_names_are_shuffled(spark):
    folder = source(spark)
    wh = warehouse_for(spark, folder)
    parents = {name: wh.clean(name) for name in ("customers", "products", "plans", "discounts")}
    _, sides = annotate(TABLES["subscriptions"], Warehouse(spark, folder).raw_with_position("subscriptions"), parents)
    missing = [side for side in sides if any(c.startswith("_missing") for c in side.columns)]
    assert [r[0] for side in missing for r in side.collect()] == [3]
    for side in missing:
        assert "BroadcastHashJoin" not in plan(side)
        side.unpersist()


def test_segments_of_subscriptions_are_shuffled(spark):
    found = jobs.active_mrr_by_segment(spark, source(spark))
    assert "BroadcastHashJoin" not in plan(found)
    assert sum(r.active_subs for r in found.collect()) == 2


def test_ranked_rows_and_invoices_are_not_broadcast(spark):
    rows = spark.createDataFrame([(k % 3, k) for k in range(9)], "g long, v long")
    ranked = sequenced(rows, ["g"], [F.col("v")], previous={"v": "before"})
    assert "BroadcastHashJoin" not in plan(ranked)
    assert {(r.v, r.row_number, r.before) for r in ranked.collect()} == {(k, k // 3 + 1, k - 3 if k > 2 else None) for k in range(9)}
    wh = warehouse_for(spark, source(spark))
    # Only the plans, whose number does not grow with the data.
    assert plan(build_invoice_details(wh)).count("BroadcastHashJoin") == 1
