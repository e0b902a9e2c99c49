"""Typed reads of the raw parquet exports.

A raw table is read with its declared schema; the reader never infers types.
The loader needs the order in which rows were stored (the source system keeps
the first row of a repeated key), so ``read_raw_with_position`` adds the file
name and the row index inside the file from Spark's hidden ``_metadata``
column. Both are produced by the parquet scan itself, so the position costs no
shuffle and stays correct however the files are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import TABLES

POSITION = "_stored_position"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``source_dir`` with its declared schema."""
    spec = TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(source_dir, name))


def read_raw_with_position(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The raw table plus ``_stored_position`` = (file path, row index in file).

    Ordering by this struct is the stored order: files by name, rows in file
    order.
    """
    df = read_raw(spark, source_dir, name)
    position = F.struct(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )
    return df.select(*df.columns, position.alias(POSITION))


def position_col() -> Column:
    return F.col(POSITION)
