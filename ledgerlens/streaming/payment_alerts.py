"""Alerts for accounts whose payments keep failing, from payments as they arrive.

An episode is a run of an account's failed payments, each at most 60 days after
the one before; from its second failure on it is an alert. Payments may arrive
in any order, so a late one can move an episode's start or join two episodes.

No watermark is involved. Each micro-batch

* appends its failed payments to ``failures``, dealt into buckets by account;
* then works out the episodes of the accounts it touched anew, from their
  buckets, and appends them to ``alerts`` under the number of the batch.

The alerts of an account are those of its latest batch. A payment counts once
however often it arrives, so a batch that broke off and is repeated changes
nothing.

Failures of one day always belong together. Episodes are therefore put together
from one row per account and day, however many payments an account has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import utc_date
from ledgerlens.sources.schemas import PAYMENTS
from ledgerlens.streaming.exports import stream_folder, stream_path

GAP = "interval 1440 hours"
BUCKETS = 32
FAILURES_SCHEMA = "payment_id long, customer_id long, invoice_id long, attempted_at timestamp, bucket int"
ALERTS_SCHEMA = (
    "customer_id long, first_failed_at timestamp, alerted_at timestamp, last_failed_at timestamp, failed_attempts long, invoices long, batch long"
)
ALERT = ["customer_id", "first_failed_at", "alerted_at", "last_failed_at", "failed_attempts", "invoices"]


def failed_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Failed payments, each once, with their account: the payment's customer or else that of its invoice."""
    failed = payments.where((F.col("status") == "failed") & F.col("attempted_at").isNotNull()).select("payment_id", "customer_id", "invoice_id", "attempted_at")
    owners = invoices.where(F.col("customer_id").isNotNull()).select("invoice_id", F.col("customer_id").alias("owner"))
    without = failed.where(F.col("customer_id").isNull()).drop("customer_id").join(owners, "invoice_id")
    both = failed.where(F.col("customer_id").isNotNull()).unionByName(without.withColumnRenamed("owner", "customer_id"))
    return once(both).withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int"))


def once(failures: DataFrame) -> DataFrame:
    """One row per payment: of copies that differ, the earliest attempt and the smallest ids."""
    return failures.groupBy("payment_id").agg(*[F.min(name).alias(name) for name in failures.columns if name != "payment_id"])


def episodes(failures: DataFrame) -> DataFrame:
    """The alerts of failed payments (each once): a row for each episode with two failures or more."""
    rows = failures.withColumn("day", utc_date(F.col("attempted_at")))
    # Only the first two failures of a day leave a task.
    order = Window.partitionBy("customer_id", "day").orderBy("attempted_at", "payment_id")
    openings = rows.withColumn("place", F.row_number().over(order)).where("place <= 2").groupBy("customer_id", "day").agg(F.max(F.when(F.col("place") == 2, F.col("attempted_at"))).alias("second"))
    days = rows.groupBy("customer_id", "day").agg(F.min("attempted_at").alias("first"), F.max("attempted_at").alias("last"), F.count("*").alias("n"))
    own = Window.partitionBy("customer_id").orderBy("day")
    apart = F.coalesce(F.col("first") > F.lag("last").over(own) + F.expr(GAP), F.lit(True))
    placed = days.join(openings, ["customer_id", "day"]).withColumn("next", F.lead("first").over(own)).withColumn("starts", apart)
    placed = placed.withColumn("episode", F.sum(F.col("starts").cast("int")).over(own.rowsBetween(Window.unboundedPreceding, 0)))
    # The second failure is on the first day, or opens the next.
    second = F.min_by(F.coalesce("second", "next"), "day")
    found = placed.groupBy("customer_id", "episode").agg(
        F.min("first").alias("first_failed_at"), second.alias("alerted_at"), F.max("last").alias("last_failed_at"), F.sum("n").alias("failed_attempts")
    ).where("failed_attempts > 1")
    billed = rows.select("customer_id", "day", "invoice_id").distinct().join(placed.select("customer_id", "day", "episode"), ["customer_id", "day"])
    invoices = billed.groupBy("customer_id", "episode").agg(F.count_distinct("invoice_id").alias("invoices"))
    return found.join(invoices, ["customer_id", "episode"]).select(*ALERT)


def fold_batch(payments: DataFrame, batch: int, invoices: DataFrame, sink_path: str) -> None:
    """Add a micro-batch to the sink and renew the alerts of the accounts it touches."""
    spark = payments.sparkSession
    new = failed_payments(payments, invoices).persist()
    try:
        new.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{sink_path}/failures")
        # At most BUCKETS values.
        buckets = [row["bucket"] for row in new.select("bucket").distinct().collect()]
        stored = spark.read.schema(FAILURES_SCHEMA).parquet(f"{sink_path}/failures").where(F.col("bucket").isin(buckets))
        touched = once(stored.join(new.select("customer_id").distinct(), "customer_id", "left_semi"))
        episodes(touched).withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{sink_path}/alerts")
    finally:
        new.unpersist()


def start_alert_stream(spark: SparkSession, payments_path: str, invoices: DataFrame, sink_path: str, checkpoint_path: str, files_per_batch: int = 1000, available_now: bool = True):
    """Start the streaming job; returns the ``StreamingQuery``.

    With ``available_now`` it processes what is there and stops. Started again with
    the same sink and checkpoint, it goes on after the last finished batch.
    """
    stream = spark.readStream.schema(PAYMENTS.schema).option("maxFilesPerTrigger", files_per_batch).parquet(payments_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(lambda payments, batch: fold_batch(payments, batch, invoices, sink_path))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current alerts: those that the latest batch of each account wrote."""
    rows = spark.read.schema(ALERTS_SCHEMA).parquet(f"{sink_path}/alerts")
    latest = rows.groupBy(F.col("customer_id").alias("account")).agg(F.max("batch").alias("latest"))
    current = rows.join(latest, (F.col("customer_id") == F.col("account")) & (F.col("batch") == F.col("latest")), "left_semi")
    return current.select(*ALERT).distinct()


def payment_failure_alerts(wh) -> DataFrame:
    """Stream the payments that are new since the last call; all alerts as they stand."""
    base = stream_folder(wh, "payments", "payment_alerts")
    with wh.lock_for("streams/payment_alerts"):
        start_alert_stream(wh.spark, stream_path(wh, "payments"), wh.raw("invoices"), f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return alerts(wh.spark, f"{base}/sink")
