"""What customers owe at the end of every month, and how long it has been overdue.

An invoice is owed at a month's end if it was issued before and not settled by
then. Each invoice explodes into the month ends at which it is owed: mostly none
or one, as most are paid within weeks. The parts are then summed per customer and
month with map-side aggregation, so a customer with very many invoices is no
burden to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start, sum_where, utc_date, utc_midnight
from ledgerlens.operators.scalars import beside
from ledgerlens.plans.recognition import NOT_BILLED
from ledgerlens.warehouse import Warehouse

#: Days to pay where an invoice names no due date.
DAYS_TO_PAY = 30
#: Upper ends of the overdue classes, in days of 24 hours.
OVERDUE_DAYS = (30, 60, 90)


def _days(n: int):
    return F.expr(f"interval {24 * n} hours")


def owed_at_month_ends(invoices: DataFrame) -> DataFrame:
    """month, customer_id and the cents owed at the month's end, split by how long they are overdue.

    Months run from the first to the last in which an invoice was issued. Part
    payments and write-offs carry no date, so open and uncollectible invoices owe
    what is due on them now from their issue on; paid ones owe their total until
    they are paid.
    """
    billed = invoices.where(~F.col("status").isin(*NOT_BILLED))
    paid = F.col("status") == "paid"
    rows = beside(billed, billed.agg(month_start(utc_date(F.max("issued_at"))).alias("last_month"))).select(
        "customer_id",
        "status",
        F.when(paid, F.col("total_cents")).otherwise(F.col("amount_due_cents")).alias("owed"),
        F.coalesce("due_at", F.col("issued_at") + _days(DAYS_TO_PAY)).alias("due"),
        month_start(utc_date(F.col("issued_at"))).alias("first"),
        # At the end of the month in which it is paid, an invoice is no longer owed.
        F.when(paid, F.least("last_month", F.add_months(month_start(utc_date(F.coalesce("paid_at", "issued_at"))), -1))).otherwise(F.col("last_month")).alias("last"),
    )
    months = rows.where("first <= last").withColumn("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    end = utc_midnight(F.add_months("month", 1))
    age = F.when(F.col("due") >= end, "not_due_cents")
    for days in OVERDUE_DAYS:
        age = age.when(F.col("due") >= end - _days(days), f"overdue_{days}_cents")
    parts = ["not_due_cents", *[f"overdue_{days}_cents" for days in OVERDUE_DAYS], "overdue_older_cents"]
    return (
        months.withColumn("age", age.otherwise("overdue_older_cents"))
        .groupBy("month", "customer_id")
        .agg(
            F.sum("owed").alias("owed_cents"),
            *[sum_where(F.col("age") == part, F.col("owed")).alias(part) for part in parts],
            sum_where(F.col("status") == "uncollectible", F.col("owed")).alias("uncollectible_cents"),
        )
        .where("owed_cents > 0")
    )


def receivables_aging(wh: Warehouse) -> DataFrame:
    """What each customer owes at the end of every month, by how long it is overdue."""
    return wh.stored_or_build("reports/receivables_aging", lambda: owed_at_month_ends(wh.clean("invoices")))
