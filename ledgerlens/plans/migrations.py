"""Moves between plans, and the revenue ledger of add-on products.

``plan_migration_matrix`` compares each customer-month of the snapshot with the
month before it: one window per customer over at most one row per month.

The add-on ledger uses the rules of the core ledger for each pair of customer
and product, so that add-ons which are bought, changed and dropped show in a
bridge of their own.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import usd
from ledgerlens.operators.quarantine import REASON, annotate
from ledgerlens.plans.ledger import LEDGER_COLUMNS, active_months_of, horizon_month, ledger_rows, shared_snapshot, snapshot_of, with_names
from ledgerlens.sources.raw import POSITION
from ledgerlens.sources.schemas import SUBSCRIPTIONS
from ledgerlens.sources.text import SOURCE_ROW, UNREADABLE, read_csv_export
from ledgerlens.warehouse import Warehouse

#: Exports of add-on subscriptions lack these columns of ``subscriptions``.
NOT_EXPORTED = ("trial_ends_at", "discount_id")
ADDON_EXPORT = replace(SUBSCRIPTIONS, name="addon_subscriptions", columns=tuple(c for c in SUBSCRIPTIONS.columns if c.name not in NOT_EXPORTED))


# ------------------------------------------------------------ plan changes
def migrations(snapshot: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers per month who hold another plan than in the month before, by old and new plan."""
    months = Window.partitionBy("customer_id").orderBy("month")
    before = {name: F.lag(name).over(months) for name in ("month", "plan_id", "mrr_cents")}
    moves = snapshot.select("month", "plan_id", "mrr_cents", *[value.alias(f"last_{name}") for name, value in before.items()]).where(
        (F.col("last_month") == F.add_months("month", -1)) & (F.col("last_plan_id") != F.col("plan_id"))
    )
    change = F.col("mrr_cents") - F.col("last_mrr_cents")
    counted = moves.groupBy("month", F.col("last_plan_id").alias("from_plan_id"), F.col("plan_id").alias("to_plan_id")).agg(
        F.count("*").alias("customers"),
        F.count_if(change > 0).alias("upgrades"),
        F.count_if(change < 0).alias("downgrades"),
        usd(F.sum(change)).alias("mrr_change_usd"),
    )
    for side in ("from", "to"):
        names = plans.select(F.col("plan_id").alias(f"{side}_plan_id"), F.col("plan_name").alias(f"{side}_plan"), F.col("billing_interval").alias(f"{side}_interval"))
        counted = counted.join(names, f"{side}_plan_id", "left")
    return counted.select(
        "month", "from_plan_id", "to_plan_id", "from_plan", "from_interval", "to_plan", "to_interval", "customers", "upgrades", "downgrades", "mrr_change_usd"
    )


def plan_migration_matrix(wh: Warehouse) -> DataFrame:
    """Customers who move from one core plan to another each month."""
    return migrations(shared_snapshot(wh), wh.clean("plans"))


# ------------------------------------------------------------ add-on ledger
def _addon_export(wh: Warehouse) -> DataFrame:
    """The rows of the add-on export with their stored position."""
    if wh.source_format == "csv":
        rows = read_csv_export(wh.spark, f"{wh.source_dir}/{ADDON_EXPORT.name}.csv", ADDON_EXPORT)
        return rows.where(F.col(UNREADABLE).isNull()).select(*ADDON_EXPORT.column_names, F.struct(F.lit("").alias("file"), F.col(SOURCE_ROW).alias("row")).alias("place"))
    rows = wh.spark.read.schema(ADDON_EXPORT.schema).parquet(f"{wh.source_dir}/{ADDON_EXPORT.name}.parquet")
    return rows.select("*", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place"))


def _subscriptions_of_addons(wh: Warehouse) -> DataFrame:
    """Clean subscriptions to add-on products, from both exports taken as one table: the add-on export comes second."""
    position = lambda part: F.struct(F.lit(part).alias("part"), F.col("place.file").cast("string").alias("file"), F.col("place.row").cast("long").alias("row")).alias(POSITION)
    core = wh.raw_with_position(SUBSCRIPTIONS.name)
    place = F.col(POSITION) if wh.source_format == "parquet" else F.struct(F.lit(""), F.col(POSITION))
    core = core.withColumn("place", place.cast("struct<file: string, row: bigint>")).select(*SUBSCRIPTIONS.column_names, position(0))
    addons = _addon_export(wh).select(
        *[F.lit(None).cast(c.dtype).alias(c.name) if c.name in NOT_EXPORTED else F.col(c.name) for c in SUBSCRIPTIONS.columns], position(1)
    )
    parents = {parent: wh.clean(parent) for _, parent, _ in SUBSCRIPTIONS.references}

    def build() -> DataFrame:
        annotated, sides = annotate(SUBSCRIPTIONS, core.union(addons), parents)
        sides_of.extend(sides)
        products = parents["products"].where("product_type = 'add_on'").select("product_id", "product_name")
        return annotated.where(F.col(REASON).isNull()).drop(REASON, POSITION).join(products, "product_id")

    sides_of: list[DataFrame] = []
    try:
        return wh.stored_or_build("intermediate/addon_subscriptions", build)
    finally:
        for side in sides_of:
            side.unpersist()


def addon_mrr_movement(wh: Warehouse) -> DataFrame:
    """The monthly revenue ledger per customer and add-on product; it ends with the core ledger."""

    def build() -> DataFrame:
        subscriptions = _subscriptions_of_addons(wh)
        # The ledger follows each customer; here each pair of customer and product.
        pairs = subscriptions.withColumn("customer_id", F.struct("customer_id", "product_id"))
        horizon = horizon_month(wh)
        rows = ledger_rows(snapshot_of(active_months_of(pairs, horizon)), horizon).withColumn("product_id", F.col("customer_id.product_id"))
        products = wh.clean("products").select("product_id", "product_name")
        named = with_names(rows.withColumn("customer_id", F.col("customer_id.customer_id")), wh.clean("customers"), wh.clean("plans"), ["product_id"])
        first = ["customer_id", "product_id", "month", "company_name", "segment", "industry", "product_name"]
        return named.join(products, "product_id", "left").select(*first, *[name for name in LEDGER_COLUMNS if name not in first])

    return wh.stored_or_build("models/addon_mrr_movement", build)


def addon_mrr_bridge(wh: Warehouse) -> DataFrame:
    """How add-on revenue changed each month, by type of movement."""
    rows = addon_mrr_movement(wh).groupBy("month", "movement_type").agg(F.count("*").alias("movements"), usd(F.sum("mrr_change_cents")).alias("mrr_change_usd"))
    return wh.stored_or_build("reports/addon_mrr_bridge", lambda: rows)
