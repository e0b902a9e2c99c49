"""Streaming rollup of monthly product-usage reports per month and product.

A report is ignored when its month is not a first of month; it is *late* when
it was created three months or more after its month began, and is then only
counted as a late row. Of the reports that are in time, the first one of each
(customer, product, month) counts: the earliest created, ties to the smaller
usage id; re-sent copies are ignored.

No watermark is involved, so no report is ever dropped for the order in which
it arrives. Each micro-batch

* is reduced to one report per (customer, product, month) and one late count
  per (product, month), appended to ``reports``, which is partitioned by month;
* then has the months it touched rolled up again, from those partitions alone,
  and their new totals appended to ``totals`` under the number of the batch.

Reports in time belong to the last three months, so a batch reads these few
partitions however long the history is; an older report that turns up merely
reads its own month again. A batch that broke off and is repeated appends the
same rows again, which changes neither the first report nor the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import utc_midnight
from ledgerlens.sources.schemas import PRODUCT_USAGE
from ledgerlens.streaming.exports import stream_folder, stream_path

LATENESS_MONTHS = 3
METRICS = ("sessions_count", "api_calls", "report_views")

#: ``late_rows`` is NULL for a report in time; the other columns are NULL for a late count.
REPORTS_SCHEMA = (
    "product_id long, customer_id long, created_at timestamp, usage_id long, sessions_count long, "
    "api_calls long, report_views long, late_rows long, batch long, month date"
)
TOTALS_SCHEMA = (
    "month date, product_id long, customers long, sessions_count long, api_calls long, "
    "report_views long, late_rows long, batch long"
)


def usage_reports(reports: DataFrame) -> DataFrame:
    """Reports with a first-of-month month, flagged late when created ≥ month + 3 months."""
    month = F.col("month")
    late = F.col("created_at") >= utc_midnight(F.add_months(month, LATENESS_MONTHS))
    return reports.where(F.dayofmonth(month) == 1).select(
        "customer_id",
        "product_id",
        "month",
        F.coalesce(late, F.lit(False)).alias("late"),
        "usage_id",
        *[F.col(m).cast("long").alias(m) for m in METRICS],
        "created_at",
    )


def first_reports(reports: DataFrame) -> DataFrame:
    """The report that counts for each (customer, product, month)."""
    fields = F.struct("created_at", "usage_id", *METRICS)
    rank = F.struct(F.col("created_at").isNull(), "created_at", "usage_id")
    keys = ("customer_id", "product_id", "month")
    return reports.groupBy(*keys).agg(F.min_by(fields, rank).alias("first")).select(*keys, "first.*")


def reduced(reports: DataFrame, batch: int) -> DataFrame:
    """What a micro-batch adds: its first reports and its late counts."""
    rows = usage_reports(reports)
    late = rows.where("late").groupBy("product_id", "month").agg(F.count("*").alias("late_rows"))
    both = first_reports(rows.where("NOT late")).unionByName(late, allowMissingColumns=True)
    return both.withColumn("batch", F.lit(batch).cast("long"))


def totals(rows: DataFrame) -> DataFrame:
    """The rollup per (month, product) of reduced rows from any number of batches."""
    # A repeated batch has its late counts twice, with the same values.
    late = rows.where("late_rows IS NOT NULL").groupBy("product_id", "month", "batch").agg(F.max("late_rows").alias("late_rows"))
    both = first_reports(rows.where("late_rows IS NULL")).unionByName(late, allowMissingColumns=True)
    return both.groupBy("month", "product_id").agg(
        F.count_if(F.col("late_rows").isNull() & F.col("customer_id").isNotNull()).alias("customers"),
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in METRICS],
        F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows"),
    )


def fold_batch(reports: DataFrame, batch: int, sink_path: str) -> None:
    """Add a micro-batch to the sink and roll up the months it touches."""
    spark = reports.sparkSession
    reduced(reports, batch).write.mode("append").partitionBy("month").parquet(f"{sink_path}/reports")
    # One value per calendar month in the batch.
    months = [row["month"] for row in usage_reports(reports).select("month").distinct().collect()]
    touched = spark.read.schema(REPORTS_SCHEMA).parquet(f"{sink_path}/reports").where(F.col("month").isin(months))
    totals(touched).withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{sink_path}/totals")


def start_rollup_stream(
    spark: SparkSession,
    reports_path: str,
    sink_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
):
    """Start the streaming job; returns the ``StreamingQuery``.

    ``reports_path`` is a folder (or file) of usage report parquet files with
    the raw ``product_usage`` schema. With ``available_now`` the query
    processes what is there and stops. Started again with the same sink and
    checkpoint, it goes on after the last finished batch.
    """
    stream = (
        spark.readStream.schema(PRODUCT_USAGE.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(reports_path)
    )
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda reports, batch: fold_batch(reports, batch, sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rollup(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current rollup: the latest totals of each (month, product)."""
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(f"{sink_path}/totals")
    values = F.struct("customers", *METRICS, "late_rows")
    latest = rows.groupBy("month", "product_id").agg(F.max_by(values, "batch").alias("latest"))
    return latest.select("month", "product_id", "latest.*")


def rollup_batch(reports: DataFrame) -> DataFrame:
    """The same rollup computed in one batch over all reports."""
    return totals(reduced(reports, 0))


def stream_usage_rollup(wh) -> DataFrame:
    """Stream the usage reports of a warehouse that are new since the last call into its rollup.

    Sink and checkpoint stay at one place for an export, so a later session
    goes on where this one stopped.
    """
    base = stream_folder(wh, "product_usage", "usage_rollup")
    with wh.lock_for("streams/usage_rollup"):
        start_rollup_stream(wh.spark, stream_path(wh, "product_usage"), f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return rollup(wh.spark, f"{base}/sink")
