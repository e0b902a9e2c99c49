"""Every state of a customer record with the time it was valid.

The load keeps one row per customer. The history keeps them all: rows of a
customer in order of ``updated_at``, where a row that equals the one before
continues its version and any other starts a new one.

The history is stored at a place of its own and grows with each export. A version
remembers when its rows were written (``seen_at``), so a row that comes late finds
its place between them, and may split a version in two. Only customers with new
rows are worked out again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.publishing import Part, publish, published_tables, read_parts
from ledgerlens.sources.schemas import CUSTOMERS
from ledgerlens.warehouse import Warehouse, published_place

TABLE = "customer_history"
VALUES = (
    "company_name", "industry", "segment", "employee_count", "country", "city", "signup_date", "acquired_channel", "account_owner", "is_deleted",
)
STATE = ("customer_id", "updated_at", "created_at", *VALUES)


def versions_of(states: DataFrame) -> DataFrame:
    """The versions of customers from all their states, in any order.

    Rows with equal ``customer_id`` and ``updated_at`` are copies; rows that lack
    either have no place in a history and are left out.
    """
    rows = states.select(*STATE).where("customer_id IS NOT NULL AND updated_at IS NOT NULL").dropDuplicates(["customer_id", "updated_at"])
    own = Window.partitionBy("customer_id").orderBy("updated_at")
    is_first = F.row_number().over(own) == 1
    changed = F.array_compact(F.array(*[F.when(~F.col(name).eqNullSafe(F.lag(name).over(own)), F.lit(name)) for name in VALUES]))
    marked = rows.select("*", is_first.alias("is_first"), changed.alias("changed"))
    numbered = marked.withColumn("version", F.count_if(F.col("is_first") | (F.size("changed") > 0)).over(own).cast("int"))
    start = F.when(F.col("is_first"), F.least("updated_at", "created_at")).otherwise(F.col("updated_at"))
    names = F.when(~F.col("is_first"), F.array_join("changed", ","))
    first = F.min_by(F.struct(start.alias("valid_from"), names.alias("changed_columns"), *VALUES), "updated_at").alias("first")
    versions = numbered.groupBy("customer_id", "version").agg(first, F.array_sort(F.collect_list("updated_at")).alias("seen_at"))
    following = F.lead("first.valid_from").over(Window.partitionBy("customer_id").orderBy("version"))
    return versions.select(
        "customer_id",
        "version",
        "first.valid_from",
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
        "first.changed_columns",
        *[f"first.{name}" for name in VALUES],
        "seen_at",
    )


def states_of(versions: DataFrame) -> DataFrame:
    """The states that versions were made from; the first of a customer begins as early as its version."""
    return versions.select("*", F.explode("seen_at").alias("updated_at"), F.col("valid_from").alias("created_at")).select(*STATE)


def with_new_states(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` with the states in ``rows``, late ones included; states that it has already change nothing."""
    touched = rows.select("customer_id").distinct()
    again = states_of(history.join(touched, "customer_id", "left_semi")).unionByName(rows.select(*STATE))
    return history.join(touched, "customer_id", "left_anti").unionByName(versions_of(again))


def bring_up_to_date(spark: SparkSession, place: str, rows: DataFrame) -> DataFrame:
    """Bring customer rows into the history stored at ``place``, which may be empty, and return it.

    The new history is published as a whole: who reads the old one keeps it, and a
    write that breaks off changes nothing.
    """
    try:
        found = with_new_states(read_history(spark, place), rows)
    except LookupError:
        found = versions_of(rows)
    path = f"{place}-files/{uuid.uuid4().hex}"
    found.write.mode("errorifexists").parquet(path)
    publish(spark, place, {TABLE: (Part(path, found.schema.json()),)})
    return read_history(spark, place)


def read_history(spark: SparkSession, place: str) -> DataFrame:
    """The current history at ``place``; LookupError if there is none."""
    return read_parts(spark, published_tables(spark, place)[TABLE])


def customer_history(wh: Warehouse, place: str | None = None) -> DataFrame:
    """Every version of every customer, from the rows of this export and of those brought into the history before.

    ``place`` is where the history is kept; by default exports of each folder have their own.
    """
    place = place or published_place(wh.store_dir, wh.source_dir, TABLE)
    wh.scalar(f"{TABLE}:{place}", lambda: bring_up_to_date(wh.spark, place, wh.raw(CUSTOMERS.name)) is not None)
    return read_history(wh.spark, place).drop("seen_at")
