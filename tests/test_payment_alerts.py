"""Payment failure alerts do not depend on how payments arrive (made-up payments)."""

import datetime as dt
import random

from ledgerlens import jobs
from ledgerlens.sources.schemas import INVOICES, PAYMENTS
from ledgerlens.streaming.payment_alerts import alerts, episodes, failed_payments, start_alert_stream
from tests.builders import full_rows, write_source

START = dt.datetime(2024, 1, 1)
GAP = dt.timedelta(days=60)


def payment(key, customer, at, invoice=1, status="failed"):
    return {"payment_id": key, "customer_id": customer, "invoice_id": invoice, "status": status, "attempted_at": at}


def frame(spark, spec, rows):
    return spark.createDataFrame(full_rows(spec.name, rows), spec.schema)


def by_force(payments, owners):
    accounts = {}
    for row in {row["payment_id"]: row for row in payments if row["status"] == "failed"}.values():
        account = row["customer_id"] or owners.get(row["invoice_id"])
        if account:
            accounts.setdefault(account, []).append((row["attempted_at"], row["invoice_id"]))
    found = []
    for account, failures in accounts.items():
        failures.sort()
        runs = [[failures[0]]]
        for failure in failures[1:]:
            if failure[0] - runs[-1][-1][0] > GAP:
                runs.append([])
            runs[-1].append(failure)
        found += [(account, run[0][0], run[1][0], run[-1][0], len(run), len({invoice for _, invoice in run})) for run in runs if len(run) > 1]
    return sorted(found)


def test_gap_of_sixty_days_and_simultaneous_failures(spark):
    day = dt.timedelta(days=1)
    rows = [
        payment(1, 1, START), payment(2, 1, START + 60 * day), payment(3, 1, START + 120 * day + dt.timedelta(microseconds=1)),
        payment(4, 2, START), payment(5, 2, START, invoice=2), payment(5, 2, START, invoice=2),
        payment(6, None, START, invoice=7), payment(7, 3, START + day, invoice=8), payment(8, None, START, invoice=9),
        payment(9, 4, START), payment(10, 4, START + day, status="succeeded"),
    ]
    invoices = frame(spark, INVOICES, [{"invoice_id": 7, "customer_id": 3}] * 2 + [{"invoice_id": 9, "customer_id": None}])
    found = sorted(tuple(row) for row in episodes(failed_payments(frame(spark, PAYMENTS, rows), invoices).drop("bucket")).collect())
    assert found == [(1, START, START + 60 * day, START + 60 * day, 2, 1), (2, START, START, START, 2, 2), (3, START, START + day, START + day, 2, 2)]


def test_any_arrival_order_batch_size_and_restart(spark, tmp_path):
    rnd = random.Random(3)
    rows = [
        payment(k, rnd.choice([1, 1, 1, 2, 3, 4, None]), START + dt.timedelta(hours=rnd.randrange(24 * 900)), rnd.randrange(9), rnd.choice(["failed", "failed", "succeeded"]))
        for k in range(130)
    ]
    rows += rows[:20]
    owners = {0: 1, 1: 2, 2: 5}
    invoices = frame(spark, INVOICES, [{"invoice_id": invoice, "customer_id": owner} for invoice, owner in owners.items()])
    expected = by_force(rows, owners)
    assert any(row[4] > 3 for row in expected)
    for trial, per_batch in enumerate((1, 3)):
        rnd.shuffle(rows)
        source, sink = str(tmp_path / f"in{trial}"), str(tmp_path / f"out{trial}")
        run = lambda: start_alert_stream(spark, source, invoices, sink, f"{sink}-progress", files_per_batch=per_batch).awaitTermination()
        for part in (rows[:50], rows[50:]):
            frame(spark, PAYMENTS, part).repartition(3).write.mode("append").parquet(source)
            run()
        assert sorted(tuple(row) for row in alerts(spark, sink).collect()) == expected


def test_job_goes_on_where_it_stopped(spark):
    folder = write_source(spark, {"payments": [payment(1, 1, START), payment(2, 1, START + GAP)]})
    first = jobs.payment_failure_alerts(spark, folder).collect()
    assert len(first) == 1 and jobs.payment_failure_alerts(spark, folder).collect() == first
    frame(spark, PAYMENTS, [payment(3, 1, START + 2 * GAP)]).write.mode("append").parquet(f"{folder}/payments.parquet")
    assert [row["failed_attempts"] for row in jobs.payment_failure_alerts(spark, folder).collect()] == [3]
