"""Deliveries loaded one after the other. All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans.deliveries import  load_delivery
from ledgerlens.publishing import versions
from ledgerlens.sources.schemas import LOAD_ORDER
from ledgerlens.warehouse import Warehouse
from tests.builders import write_source

D, T = dt.date, dt.datetime(2024, 1, 5)


def invoice(key, subscription, customer, number=None, **more):
    return {"invoice_id": key, "subscription_id": subscription, "customer_id": customer, "invoice_number": number or f"n{key}", "billing_period_start": D(2024, 1, 1), "billing_period_end": D(2024, 1, 31), "issued_at": T, **more}


@pytest.fixture(scope="module")
def exports(spark):
    subscription = lambda key, customer, **more: {"subscription_id": key, "customer_id": customer, "started_at": D(2024, 1, 1), **more}
    first = write_source(spark, {
        "customers": [{"customer_id": 1}, {"customer_id": 3, "segment": "SMB"}],
        # Customer 2 comes later; customer 3 is rejected, and so is never a parent.
        "subscriptions": [subscription(1, 1), subscription(2, 2), subscription(3, 3)],
        "invoices": [invoice(1, 1, 1), invoice(2, 2, 2), invoice(3, 1, 1, subtotal_cents=-5), invoice(4, 2, 2, "n2")],
    })
    second = write_source(spark, {
        "customers": [{"customer_id": 2}, {"customer_id": 1, "company_name": "Later"}, {"customer_id": 3}],
        # Key 2 is taken by the row that waits, key 3 by one that waits for good.
        "subscriptions": [subscription(2, 1), subscription(4, 1), subscription(3, 1)],
        # Number n3 belongs to a rejected invoice.
        "invoices": [invoice(5, 4, 1, "n3"), invoice(6, 4, 1), invoice(2, 4, 1, "n7")],
    }, with_base=False)
    return first, second


def clean(wh):
    return {spec.name: sorted(map(str, wh.clean(spec.name).collect())) for spec in LOAD_ORDER}


def test_a_delivery_that_breaks_off_changes_nothing(spark, exports):
    place = f"{tempfile.mkdtemp(prefix='ledgerlens-deliveries-')}/tables"
    wh = Warehouse(spark, exports[0])
    received = {spec.name: wh.raw_with_position(spec.name) for spec in LOAD_ORDER}
    broken = {**received, "invoices": received["invoices"].withColumn("status", F.raise_error(F.lit("made to fail")).cast("string"))}
    with pytest.raises(Exception, match="made to fail"):
        load_delivery(spark, place, "1", broken)
    assert versions(spark, place).count() == 0
    assert load_delivery(spark, place, "1", received).count() == 12
