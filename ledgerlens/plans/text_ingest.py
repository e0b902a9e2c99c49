"""Typed tables from text exports, checked against a typed copy.

``ingest_csv`` reads the twelve raw tables from CSV exports (one folder or file
per table under ``csv_dir``), writes them as typed parquet tables, and reports
per table how many rows equal, in every column, the row at the same position
of the typed reference export. ``ingest_typed`` does the same for tables whose
columns all arrived as strings, reporting NULLs and mismatches per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.load import run_concurrently
from ledgerlens.sources.raw import read_raw
from ledgerlens.sources.schemas import LOAD_ORDER, TABLES
from ledgerlens.sources.text import compare_by_position, number_rows, read_csv_export, rows_equal_by_position, typed_from_text


def _reference(spark: SparkSession, reference_dir: str, name: str) -> DataFrame:
    df = read_raw(spark, reference_dir, name)
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return number_rows(placed, "_file", "_place")


def ingest_csv(spark: SparkSession, csv_dir: str, reference_dir: str, typed_dir: str) -> DataFrame:
    """Load ``csv_dir/<table>.csv`` into ``typed_dir/<table>``; rows equal to the reference per table."""

    def write(name: str) -> None:
        typed = read_csv_export(spark, f"{csv_dir}/{name}.csv", TABLES[name])
        typed.write.mode("errorifexists").parquet(f"{typed_dir}/{name}")

    run_concurrently([lambda n=spec.name: write(n) for spec in LOAD_ORDER])
    parts = [
        rows_equal_by_position(
            spark.read.parquet(f"{typed_dir}/{spec.name}"), _reference(spark, reference_dir, spec.name), spec
        )
        for spec in LOAD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_typed(spark: SparkSession, text_tables: dict[str, DataFrame], reference_dir: str) -> DataFrame:
    """Coerce all-string tables (with a ``source_row`` column) and compare with the reference."""
    parts = []
    for name, text in text_tables.items():
        spec = TABLES[name]
        typed = typed_from_text(text, spec, keep=("source_row",))
        parts.append(compare_by_position(typed, _reference(spark, reference_dir, name), spec))
    return reduce(DataFrame.unionByName, parts)
