"""Earned and deferred revenue of every invoice per month of its service period.

An invoice's revenue (subtotal less discount, without tax) is earned evenly per
day from the first to the last day of its billing period. What is earned by a
day is rounded down to whole cents, and a month gets the difference between its
last day and the last day of the month before, so the months of an invoice
always add up to its revenue, to the cent.

Every invoice explodes into the months that its own period touches: no join, no
shuffle, and a row count that grows with invoices and the length of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_start, usd
from ledgerlens.warehouse import Warehouse

#: Invoices in these states bring no revenue.
NOT_BILLED = ("draft", "void")


def recognized(invoices: DataFrame) -> DataFrame:
    """invoice_id, month, customer_id, recognized_cents and deferred_cents for each month of a period."""
    start, end = F.col("billing_period_start"), F.col("billing_period_end")
    months = F.explode(F.sequence(month_start(start), month_start(end), F.expr("interval 1 month"))).alias("month")
    rows = invoices.where(~F.col("status").isin(*NOT_BILLED)).select(
        "invoice_id", "customer_id", start, end, (F.col("subtotal_cents") - F.col("discount_amount_cents")).alias("revenue"), months
    )
    days = (F.datediff(end, start) + 1).cast("long")

    def earned_by(day):
        passed = F.greatest(F.lit(0), F.datediff(F.least(day, end), start) + 1)
        share = F.col("revenue") * passed
        # Rounded down also where a discount makes the revenue negative.
        return F.call_function("div", share - F.pmod(share, days), days)

    at_end = earned_by(F.last_day("month"))
    return rows.select(
        "invoice_id",
        "month",
        "customer_id",
        (at_end - earned_by(F.date_sub("month", 1))).alias("recognized_cents"),
        (F.col("revenue") - at_end).alias("deferred_cents"),
    )


def revenue_recognition(wh: Warehouse) -> DataFrame:
    """The earned and deferred cents of every invoice and month."""
    return wh.stored_or_build("reports/revenue_recognition", lambda: recognized(wh.clean("invoices")))


def recognized_by_month(wh: Warehouse) -> DataFrame:
    """Revenue earned in each month, and what invoices of that month's periods still owe to later months."""
    rows = revenue_recognition(wh).groupBy("month").agg(F.sum("recognized_cents").alias("recognized"), F.sum("deferred_cents").alias("deferred"))
    return wh.stored_or_build(
        "reports/recognized_by_month", lambda: rows.select("month", usd("recognized").alias("recognized_usd"), usd("deferred").alias("deferred_usd"))
    )
