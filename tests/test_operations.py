"""Operational reports on hand-made rows."""

import datetime as dt

from ledgerlens.plans.operations import payment_recovery


class OneTable:
    """Stands in for a warehouse that holds the given payments."""

    def __init__(self, df):
        self.df = df

    def clean(self, name):
        assert name == "payments"
        return self.df


def test_recovery_runs_to_the_first_success_after_a_failure(spark):
    day = lambda d: dt.datetime(2025, 3, d, tzinfo=dt.timezone.utc)
    rows = [(1, "succeeded", "card", day(1)), (1, "failed", "card", day(2)), (1, "succeeded", "card", day(4)), (1, "succeeded", "card", day(20)), (2, "failed", "card", day(5)), (2, "succeeded", "card", day(3))]
    payments = spark.createDataFrame(rows, "invoice_id long, status string, payment_method string, attempted_at timestamp")
    (found,) = payment_recovery(OneTable(payments)).collect()
    assert (found.failed_attempts, found.recovered_attempts, found.recovery_rate_pct, found.avg_days_to_recover) == (2, 1, 50.0, 2.0)
