"""Load deliveries of raw exports one after the other into the same clean tables.

The rules are those of the full load (see ``operators.quarantine``), with earlier
deliveries first in stored order, so the tables end as if all deliveries had been
loaded at once. Two things carry over from one delivery to the next:

* keys: a row whose key came in an earlier delivery is a duplicate, whatever became
  of the earlier row;
* waiting rows: a row rejected only because a parent is missing waits, and becomes
  clean with the delivery that makes its parents clean.

The tables are published at a place of their own. A delivery adds files with its own
rows and replaces those of the waiting rows; rows loaded before are never written
again. All tables and the log of deliveries become current at once, so a delivery
that breaks off can be loaded again, and one that is loaded already changes nothing.
"""

from __future__ import annotations

import threading
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_measured, measure
from ledgerlens.operators.quarantine import REASON, annotate
from ledgerlens.plans.load import run_concurrently
from ledgerlens.publishing import Part, publish, published_tables, read_parts
from ledgerlens.sources.raw import POSITION
from ledgerlens.sources.schemas import LOAD_ORDER, TABLES, TableSpec
from ledgerlens.warehouse import ACCEPTED, Warehouse

LOG = "deliveries"
ORPHAN = "orphan"
#: Whether a row came with this delivery; rows that waited come first in stored order.
CAME_NOW = "_came_now"
WAITS = "waits"


def _waiting(name: str) -> str:
    return f"waiting/{name}"


class _Delivery:
    """One delivery on its way into the tables published before."""

    def __init__(self, spark: SparkSession, folder: str, before: dict[str, tuple[Part, ...]], received: dict[str, DataFrame]) -> None:
        self.spark, self.folder, self.before, self.received = spark, folder, before, received
        self.tables: dict[str, tuple[Part, ...]] = {}
        self.counts: dict[str, DataFrame] = {}
        self._locks = {spec.name: threading.Lock() for spec in LOAD_ORDER}

    def write(self, name: str, rows: DataFrame, *partition_by: str) -> Part:
        path = f"{self.folder}/{name}"
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return Part(path, rows.schema.json())

    def write_apart(self, name: str, rows: DataFrame, waits: Column) -> tuple[Part, Part]:
        """Write the settled and the waiting rows in one pass, into a folder each."""
        whole = self.write(name, rows.withColumn(WAITS, waits), WAITS, ACCEPTED)
        parts = tuple(Part(f"{whole.path}/{WAITS}={value}", rows.schema.json()) for value in ("false", "true"))
        for part in parts:
            # The folder is missing if no row went there.
            self.spark.createDataFrame([], rows.schema).write.mode("append").partitionBy(ACCEPTED).parquet(part.path)
        return parts

    def settled_before(self, name: str) -> tuple[Part, ...]:
        """Parts with the rows that earlier deliveries loaded or rejected for good."""
        waiting = self.before.get(_waiting(name), ())
        return tuple(part for part in self.before.get(name, ()) if part not in waiting)

    def rows(self, spec: TableSpec) -> DataFrame:
        """The rows that waited and those received, in stored order."""
        received = self.received[spec.name]
        place = lambda part, position: F.struct(F.lit(part).alias("part"), position.alias("position")).alias(POSITION)
        rows = received.select(*spec.column_names, place(1, F.col(POSITION)), F.lit(True).alias(CAME_NOW))
        waited = self.before.get(_waiting(spec.name))
        if not waited:
            return rows
        nowhere = F.lit(None).cast(received.schema[POSITION].dataType)
        return read_parts(self.spark, waited).select(*spec.column_names, place(0, nowhere), F.lit(False).alias(CAME_NOW)).union(rows)

    def keys_seen(self, spec: TableSpec) -> list[DataFrame]:
        """Per key: the received values that settled rows of earlier deliveries have too."""
        settled = self.settled_before(spec.name)
        if not settled:
            return []
        earlier, received = read_parts(self.spark, settled), self.received[spec.name]
        # The few keys of the delivery go to the many stored ones.
        return [
            earlier.select(*key).join(received.select(*key).distinct(), list(key), "left_semi").distinct().withColumn(f"_seen_{i}", F.lit(True))
            for i, key in enumerate(spec.keys)
        ]

    def load(self, name: str) -> None:
        """Load one table, after the tables that it refers to."""
        with self._locks[name]:
            if name in self.tables:
                return
            spec = TABLES[name]
            parents = {parent for _, parent, _ in spec.references}
            for parent in parents:
                self.load(parent)
            clean = {parent: read_parts(self.spark, self.tables[parent]).where(F.col(ACCEPTED)) for parent in parents}
            rows, sides = annotate(spec, self.rows(spec), clean)
            seen = measure(self.keys_seen(spec))
            sides += [side for side, _ in seen]
            for key, side in zip(spec.keys, seen):
                rows = join_measured(rows, side, list(key))
            known = reduce(lambda a, b: a | b, [F.col(f"_seen_{i}").isNotNull() for i in range(len(seen))], F.lit(False))
            reason = F.when(F.col(CAME_NOW) & known, F.lit("duplicate")).otherwise(F.col(REASON))
            rows = rows.select(*spec.column_names, reason.alias(REASON)).withColumn(ACCEPTED, F.col(REASON).isNull())
            waits = F.coalesce(F.col(REASON) == ORPHAN, F.lit(False))
            try:
                settled, waiting = self.write_apart(name, rows, waits)
            finally:
                for side in sides:
                    side.unpersist()
            self.counts[name] = self.count(name, settled, waiting)
            self.tables[_waiting(name)] = (waiting,)
            self.tables[name] = (*self.settled_before(name), settled, waiting)

    def count(self, name: str, settled: Part, waiting: Part) -> DataFrame:
        counts = (
            self.received[name].agg(F.count("*").alias("n"), F.lit("rows_received").alias("figure"))
            .union(read_parts(self.spark, (settled,)).agg(F.count_if(F.col(ACCEPTED)), F.lit("rows_loaded")))
            .union(read_parts(self.spark, (settled,)).agg(F.count_if(~F.col(ACCEPTED)), F.lit("rows_rejected")))
            .union(read_parts(self.spark, (waiting,)).agg(F.count("*"), F.lit("rows_waiting")))
        )
        figures = ("rows_received", "rows_loaded", "rows_rejected", "rows_waiting")
        return counts.agg(F.lit(name).alias("table_name"), *[F.max(F.when(F.col("figure") == figure, F.col("n"))).alias(figure) for figure in figures])


def load_delivery(spark: SparkSession, place: str, delivery: str, received: dict[str, DataFrame]) -> DataFrame:
    """Load a delivery into the clean tables at ``place`` and return the log of deliveries.

    ``received`` holds the raw rows of each table with their stored position, as
    ``Warehouse.raw_with_position`` gives them; a table may be empty. The log has a
    row per delivery and table: rows received, loaded (rows that waited included),
    rejected for good, and still waiting after it. A ``delivery`` in the log already
    is not loaded again. Load deliveries one at a time.
    """
    try:
        before = published_tables(spark, place)
    except LookupError:
        before = {}
    if before and not read_parts(spark, before[LOG]).where(F.col("delivery") == delivery).isEmpty():
        return read_parts(spark, before[LOG])
    work = _Delivery(spark, f"{place}-files/{uuid.uuid4().hex}", before, received)
    run_concurrently([lambda n=spec.name: work.load(n) for spec in LOAD_ORDER])
    counts = reduce(DataFrame.union, [work.counts[spec.name] for spec in LOAD_ORDER])
    log = work.write(LOG, counts.coalesce(1).select(F.lit(delivery).alias("delivery"), "*"))
    publish(spark, place, {**work.tables, LOG: (*before.get(LOG, ()), log)})
    return delivery_log(spark, place)


def load_export(wh: Warehouse, place: str, delivery: str | None = None) -> DataFrame:
    """Load the exports of a warehouse as one delivery, named after their folder by default."""
    return load_delivery(wh.spark, place, delivery or wh.source_dir, {spec.name: wh.raw_with_position(spec.name) for spec in LOAD_ORDER})


def delivery_log(spark: SparkSession, place: str) -> DataFrame:
    """Rows received, loaded, rejected and waiting per delivery and table."""
    return read_parts(spark, published_tables(spark, place)[LOG])


def delivered(spark: SparkSession, place: str, store_dir: str | None = None) -> Warehouse:
    """A warehouse over the clean tables at ``place``, for building models and reports from all deliveries so far."""
    wh = Warehouse(spark, place, store_dir=store_dir)
    wh.use_loaded({name: parts for name, parts in published_tables(spark, place).items() if name in TABLES})
    return wh
