"""Load job: raw exports → clean tables plus a quarantine of rejected rows.

Tables load in reference order (a table after every table it refers to). For
each table the raw rows are annotated with the first rule they break (see
``operators.quarantine``); reference checks read the *stored* clean rows of the
parent tables, so the lineage of each table stops at its parents' stored copy.

Each table is written once, partitioned by ``accepted``: the clean table is the
``accepted=true`` partition (the reader prunes the other one), the quarantine is
``accepted=false`` with every raw column and its ``reason``. One write per table
means the annotation plan runs once.
"""

from __future__ import annotations

import uuid
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import DUPLICATE, apply_repeated, repeated_key_sets
from ledgerlens.operators.joins import measure
from ledgerlens.operators.quarantine import REASON, UNREADABLE_ROW, annotate
from ledgerlens.operators.scalars import beside
from ledgerlens.sources.schemas import LOAD_ORDER, TABLES
from ledgerlens.sources.text import RECORD, SOURCE_ROW, UNREADABLE
from ledgerlens.warehouse import ACCEPTED, Warehouse


def load_table(wh: Warehouse, name: str) -> None:
    """Load one table (and, first, any parent table not loaded yet)."""
    key = f"loaded/{name}"
    with wh.lock_for(key):
        if wh.is_stored(key):
            return
        spec = TABLES[name]
        for _, parent, _ in spec.references:
            load_table(wh, parent)
        rows = wh.raw_with_position(name)
        parents = {parent: wh.stored_clean(parent) for _, parent, _ in spec.references}
        annotated, sides = annotate(spec, rows, parents)
        rows = annotated.select(*spec.column_names, REASON)
        if wh.source_format == "csv":
            rows = rows.union(wh.unreadable(name).select(*spec.column_names, F.lit(UNREADABLE_ROW)))
        out = rows.withColumn(ACCEPTED, F.col(REASON).isNull())
        try:
            wh.store(key, out, partition_by=[ACCEPTED])
        finally:
            for side in sides:
                side.unpersist()


def ensure_loaded(wh: Warehouse) -> None:
    """Load all twelve tables into the warehouse's run folder once.

    Tables are submitted together; a table waits only for its own parents, so
    independent tables (customers and products, usage and tickets, ...) load
    side by side as concurrent Spark jobs.
    """
    if all(wh.is_stored(f"loaded/{spec.name}") for spec in LOAD_ORDER):
        return
    run_concurrently([lambda n=spec.name: load_table(wh, n) for spec in LOAD_ORDER])


def run_concurrently(tasks, workers: int = 6, spark: SparkSession | None = None) -> None:
    """Run independent tasks (each submits its own Spark jobs) in threads.

    After the first failure no further task starts, and its error is raised.
    With ``spark``, the jobs that the other tasks have running are cancelled too.
    """
    tag = f"together-{uuid.uuid4().hex}"

    def tagged(task):
        if spark:
            spark.sparkContext.addJobTag(tag)
        try:
            return task()
        finally:
            if spark:
                spark.sparkContext.removeJobTag(tag)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        done, waiting = wait([pool.submit(tagged, t) for t in tasks], return_when=FIRST_EXCEPTION)
        for future in waiting:
            future.cancel()
        if spark and waiting:
            spark.sparkContext.cancelJobsWithTag(tag)
        for future in done:
            future.result()


def load_raw_tables(wh: Warehouse) -> DataFrame:
    """Run the load and publish the clean tables; one row per table: rows_read, rows_loaded, rows_quarantined."""
    ensure_loaded(wh)
    wh.publish("loaded", [spec.name for spec in LOAD_ORDER])
    parts = [
        wh.read_stored(f"loaded/{spec.name}").agg(
            F.lit(spec.name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col(ACCEPTED)).alias("rows_loaded"),
            F.count_if(~F.col(ACCEPTED)).alias("rows_quarantined"),
        )
        for spec in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


def load_csv_exports(wh: Warehouse) -> DataFrame:
    """Load CSV exports and publish the clean tables; per table: rows_read, rows_loaded, rows_quarantined, rows_unreadable.

    Unreadable rows take no part in the other rules; ``unreadable_rows`` lists
    them with their text.
    """
    counts = load_raw_tables(wh)
    unreadable = reduce(
        DataFrame.unionByName,
        [wh.unreadable(spec.name).agg(F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("rows_unreadable")) for spec in LOAD_ORDER],
    )
    return counts.join(unreadable, "table_name").select(
        "table_name", "rows_read", "rows_loaded", (F.col("rows_quarantined") - F.col("rows_unreadable")).alias("rows_quarantined"), "rows_unreadable"
    )


def unreadable_rows(wh: Warehouse) -> DataFrame:
    """Every row of CSV exports that cannot be read: table_name, source_row, problem and the row's text."""
    parts = [
        wh.unreadable(spec.name).select(F.lit(spec.name).alias("table_name"), SOURCE_ROW, F.col(UNREADABLE).alias("problem"), F.col(RECORD).alias("record"))
        for spec in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_quarantine(wh: Warehouse) -> DataFrame:
    """Every rejected raw row: table_name, record_id (its first column), reason."""
    parts = [
        wh.quarantined(spec.name).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.primary_key).cast("long").alias("record_id"),
            F.col(REASON).alias("reason"),
        )
        for spec in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_row_counts(wh: Warehouse) -> DataFrame:
    """Rows of each clean table."""
    parts = [
        wh.clean(spec.name).agg(
            F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for spec in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_dedup(wh: Warehouse) -> DataFrame:
    """Per table: rows read, rows kept after dropping repeated keys, repeated key values."""
    parts = []
    for spec in LOAD_ORDER:
        rows = wh.annotated(spec.name)
        totals = rows.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.coalesce(F.col(REASON) != "duplicate", F.lit(True))).alias("rows_kept"),
        )
        repeated = (
            rows.where(F.coalesce(F.col(REASON) != UNREADABLE_ROW, F.lit(True)))
            .groupBy(spec.primary_key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("repeated_keys"))
        )
        parts.append(
            beside(totals, repeated).select(
                F.lit(spec.name).alias("table_name"), "rows_read", "rows_kept", "repeated_keys"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def deduplicated(wh: Warehouse, name: str) -> DataFrame:
    """Raw rows after the dedup step only (no other rule applied).

    Made from the raw export and stored, as several checks read each table; it
    needs no load, so the checks can run before one.
    """
    key = f"unique/{name}"
    with wh.lock_for(key):
        if not wh.is_stored(key):
            spec, rows = TABLES[name], wh.raw_with_position(name)
            repeated = measure(repeated_key_sets(rows, spec.keys))
            try:
                unique = apply_repeated(rows, spec.keys, repeated).where(~F.col(DUPLICATE))
                wh.store(key, unique.select(*spec.column_names))
            finally:
                for side, _ in repeated:
                    side.unpersist()
    return wh.read_stored(key)
