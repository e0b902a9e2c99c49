"""The streaming usage rollup equals the same rollup computed in one batch,
over several micro-batches and across a restart from the checkpoint."""

import datetime as dt
import os
import tempfile
import time

from ledgerlens.sources.schemas import PRODUCT_USAGE
from ledgerlens.streaming.usage_rollup import fold_batch, rollup, rollup_batch, start_rollup_stream, stream_usage_rollup
from ledgerlens.warehouse import Warehouse
from tests.builders import full_rows, write_source


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


# Made-up usage reports, in creation order. Customer 1 re-sends January; the
# re-send loses to the first report. Customer 2 has two reports created at the
# same instant: the smaller usage id wins. Customer 3's March report arrives
# too late (after June 1) and only counts as late. A report dated mid-month is
# ignored. Nulls are skipped in sums.
REPORTS = [
    {"usage_id": 10, "customer_id": 1, "month": dt.date(2024, 1, 1), "sessions_count": 5, "api_calls": 10,
     "report_views": 1, "created_at": ts(2024, 2, 1)},
    {"usage_id": 12, "customer_id": 2, "month": dt.date(2024, 1, 1), "sessions_count": 7, "api_calls": None,
     "report_views": 2, "created_at": ts(2024, 2, 2)},
    {"usage_id": 11, "customer_id": 2, "month": dt.date(2024, 1, 1), "sessions_count": 3, "api_calls": 4,
     "report_views": 2, "created_at": ts(2024, 2, 2)},
    {"usage_id": 13, "customer_id": 4, "month": dt.date(2024, 1, 15), "sessions_count": 99, "api_calls": 99,
     "report_views": 99, "created_at": ts(2024, 2, 3)},
    {"usage_id": 14, "customer_id": 1, "month": dt.date(2024, 1, 1), "sessions_count": 50, "api_calls": 100,
     "report_views": 10, "created_at": ts(2024, 3, 1)},
    {"usage_id": 15, "customer_id": 3, "month": dt.date(2024, 2, 1), "sessions_count": 1, "api_calls": 1,
     "report_views": None, "created_at": ts(2024, 3, 5)},
    {"usage_id": 16, "customer_id": 3, "month": dt.date(2024, 3, 1), "sessions_count": 8, "api_calls": 8,
     "report_views": 8, "created_at": ts(2024, 6, 2)},
    {"usage_id": 17, "customer_id": 1, "month": dt.date(2024, 6, 1), "sessions_count": 2, "api_calls": 2,
     "report_views": 2, "created_at": ts(2024, 7, 1)},
]


def _write_files(spark, folder, reports, start_index):
    for i, r in enumerate(reports):
        df = spark.createDataFrame(full_rows("product_usage", [r]), PRODUCT_USAGE.schema).coalesce(1)
        df.write.parquet(os.path.join(folder, f"batch{start_index + i:03d}"))
        time.sleep(0.01)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_across_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    inbox, sink, checkpoint = (os.path.join(base, p) for p in ("inbox", "sink", "checkpoint"))
    os.makedirs(inbox)
    _write_files(spark, inbox, REPORTS[:4], 0)
    start_rollup_stream(spark, f"{inbox}/*", sink, checkpoint, files_per_batch=1).awaitTermination()
    _write_files(spark, inbox, REPORTS[4:], 4)
    start_rollup_stream(spark, f"{inbox}/*", sink, checkpoint, files_per_batch=1).awaitTermination()

    streamed = rollup(spark, sink)
    everything = spark.createDataFrame(full_rows("product_usage", REPORTS), PRODUCT_USAGE.schema)
    assert _rows(streamed) == _rows(rollup_batch(everything))
    got = {(r["month"], r["product_id"]): r for r in streamed.collect()}
    jan = got[(dt.date(2024, 1, 1), 1)]
    assert (jan["customers"], jan["sessions_count"], jan["api_calls"], jan["report_views"]) == (2, 8, 14, 3)
    march = got[(dt.date(2024, 3, 1), 1)]
    assert (march["customers"], march["late_rows"]) == (0, 1)
    feb = got[(dt.date(2024, 2, 1), 1)]
    assert feb["report_views"] == 0


def test_restart_does_not_double_count(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    inbox, sink, checkpoint = (os.path.join(base, p) for p in ("inbox", "sink", "checkpoint"))
    os.makedirs(inbox)
    _write_files(spark, inbox, REPORTS, 0)
    start_rollup_stream(spark, f"{inbox}/*", sink, checkpoint, files_per_batch=2).awaitTermination()
    first = _rows(rollup(spark, sink))
    start_rollup_stream(spark, f"{inbox}/*", sink, checkpoint, files_per_batch=2).awaitTermination()
    assert _rows(rollup(spark, sink)) == first


def _frame(spark, reports):
    return spark.createDataFrame(full_rows("product_usage", reports), PRODUCT_USAGE.schema)


def test_old_report_in_the_last_file_counts(spark):
    """Months after the others, a report turns up that was created in time for its month."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    inbox, sink, checkpoint = (os.path.join(base, p) for p in ("inbox", "sink", "checkpoint"))
    os.makedirs(inbox)
    reports = [REPORTS[-1], REPORTS[0]]
    _write_files(spark, inbox, reports, 0)
    start_rollup_stream(spark, f"{inbox}/*", sink, checkpoint, files_per_batch=1).awaitTermination()
    assert _rows(rollup(spark, sink)) == [
        (dt.date(2024, 1, 1), 1, 1, 5, 10, 1, 0),
        (dt.date(2024, 6, 1), 1, 1, 2, 2, 2, 0),
    ]


def test_rollup_changes_with_each_batch_and_not_with_its_repetition(spark):
    sink = tempfile.mkdtemp(prefix="stream-test-")
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    fold_batch(_frame(spark, [REPORTS[0], REPORTS[6]]), 0, sink)
    expected = [(january, 1, 1, 5, 10, 1, 0), (march, 1, 0, 0, 0, 0, 1)]
    assert _rows(rollup(spark, sink)) == expected
    for _ in range(2):
        fold_batch(_frame(spark, [REPORTS[2], REPORTS[4], REPORTS[6]]), 1, sink)
        expected = [(january, 1, 2, 8, 14, 3, 0), (march, 1, 0, 0, 0, 0, 2)]
        assert _rows(rollup(spark, sink)) == expected


def test_another_warehouse_goes_on_from_the_same_rollup(spark):
    source, store = write_source(spark, {"product_usage": REPORTS[:3]}), tempfile.mkdtemp(prefix="stream-test-")
    first = _rows(stream_usage_rollup(Warehouse(spark, source, store)))
    _frame(spark, REPORTS[3:]).coalesce(1).write.mode("append").parquet(f"{source}/product_usage.parquet")
    second = _rows(stream_usage_rollup(Warehouse(spark, source, store)))
    assert first == [(dt.date(2024, 1, 1), 1, 2, 8, 14, 3, 0)]
    assert second == _rows(rollup_batch(_frame(spark, REPORTS)))
    assert len(os.listdir(f"{store}/streams/usage_rollup")) == 1
