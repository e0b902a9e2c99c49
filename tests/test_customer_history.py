"""Versions of customer records, also when rows come late. All rows are made up for the tests."""

import datetime as dt
import random
import tempfile

from ledgerlens.plans.customer_history import bring_up_to_date, versions_of
from ledgerlens.sources.schemas import CUSTOMERS
from tests.builders import full_rows


def states(spark, rows):
    return spark.createDataFrame(full_rows("customers", rows), CUSTOMERS.schema)


def state(customer, day, segment="smb", created=1, **more):
    return {"customer_id": customer, "updated_at": dt.datetime(2024, 1, day), "created_at": dt.datetime(2024, 1, created), "segment": segment, **more}


def short(history):
    return [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.changed_columns, r.segment) for r in history.orderBy("customer_id", "version").collect()]


def test_equal_rows_continue_a_version(spark):
    rows = [state(1, 9, "smb"), state(1, 5, "SMB ", city=None), state(1, 3, created=2), state(1, 4), state(1, 4), state(1, 7, "SMB ", city="Oslo", is_deleted=True)]
    assert short(versions_of(states(spark, rows))) == [
        (1, 2, 5, False, None, "smb"), (2, 5, 7, False, "segment", "SMB "), (3, 7, 9, False, "city,is_deleted", "SMB "), (4, 9, None, True, "segment,city,is_deleted", "smb"),
    ]


def test_late_rows_split_a_version(spark):
    place = f"{tempfile.mkdtemp(prefix='ledgerlens-history-')}/history"
    first = bring_up_to_date(spark, place, states(spark, [state(1, 3), state(1, 5), state(1, 8), state(2, 3)]))
    assert short(first) == [(1, 1, None, True, None, "smb")] * 2
    late = bring_up_to_date(spark, place, states(spark, [state(1, 4, "enterprise")]))
    assert short(late) == [(1, 1, 4, False, None, "smb"), (2, 4, 5, False, "segment", "enterprise"), (3, 5, None, True, "segment", "smb"), (1, 1, None, True, None, "smb")]
    again = bring_up_to_date(spark, place, states(spark, [state(1, 4, "enterprise"), state(2, 3)]))
    assert short(again) == short(late)


def test_history_does_not_depend_on_the_order_of_deliveries(spark):
    rnd = random.Random(3)
    rows = [state(rnd.randrange(5), rnd.randrange(10, 29), created=rnd.randrange(1, 15)) for _ in range(80)]
    rows = list({(row["customer_id"], row["updated_at"]): {**row, "segment": rnd.choice(["smb", "enterprise"]), "city": rnd.choice([None, "Oslo"])} for row in rows}.values())
    whole = {tuple(row) for row in versions_of(states(spark, rows)).drop("seen_at").collect()}
    rnd.shuffle(rows)
    place = f"{tempfile.mkdtemp(prefix='ledgerlens-history-')}/history"
    for k in range(3):
        history = bring_up_to_date(spark, place, states(spark, rows[k::3]))
    assert {tuple(row) for row in history.drop("seen_at").collect()} == whole
