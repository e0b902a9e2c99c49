"""Helpers that several operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.warehouse import store_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def is_held_out(doc_id: str, folds: int, held_fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; false without an id."""
    return F.coalesce(fold(doc_id, folds) == held_fold, F.lit(False))


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor never recomputes what came
    before, and the rows cannot change between two readings.
    """
    path = f"{store_root(spark)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
