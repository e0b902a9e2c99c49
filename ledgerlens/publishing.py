"""Numbered versions of a set of tables at a fixed place.

A version is a list of tables and the folders that hold them, written as one
file of ``<place>/version=<number>``. Such a file is there as a whole or not at
all, so all tables of a version become current at the same moment, and a write
that breaks off publishes nothing. Versions and the folders they name are never
changed; readers who have opened one keep its tables.

A table may consist of several folders: one from an earlier build, less the
months that were replaced since, and others with those months.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = "table_name string, path string, schema string, replaced array<string>"
LISTED = f"{PARTS}, published_at timestamp"
#: Column of tables whose months can be replaced, as text like 2024-05; readers do not see it.
STORED_MONTH = "stored_month"


@dataclass(frozen=True)
class Part:
    """A folder of a stored table with its schema (JSON), less the months that later parts replace."""

    path: str
    schema: str
    replaced: tuple[str, ...] = ()


def read_parts(spark: SparkSession, parts: tuple[Part, ...]) -> DataFrame:
    """The rows of all parts of a table."""
    frames = []
    for part in parts:
        frame = spark.read.schema(T.StructType.fromJson(json.loads(part.schema))).parquet(part.path)
        frames.append(frame.where(~F.col(STORED_MONTH).isin(*part.replaced)) if part.replaced else frame)
    return reduce(DataFrame.unionByName, frames).drop(STORED_MONTH)


def versions(spark: SparkSession, place: str) -> DataFrame:
    """The parts of all tables published at ``place``, with version, table_name and published_at; no rows if nothing is."""
    schema = f"{LISTED}, version int"
    try:
        return spark.read.schema(schema).parquet(place)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish(spark: SparkSession, place: str, tables: dict[str, tuple[Part, ...]]) -> int:
    """Make ``tables`` (name to parts) the current ones at ``place``; returns their version."""
    version = (versions(spark, place).agg(F.max("version")).first()[0] or 0) + 1
    rows = [(name, part.path, part.schema, list(part.replaced)) for name, parts in tables.items() for part in parts]
    listed = spark.createDataFrame(rows, PARTS).withColumn("published_at", F.current_timestamp())
    while True:
        try:
            listed.coalesce(1).write.mode("errorifexists").parquet(f"{place}/version={version}")
            return version
        except AnalysisException as error:
            # Another session has taken the number, or broke off while it published.
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            version += 1


def _tables(listed: list[Row]) -> dict[str, tuple[Part, ...]]:
    parts: dict[str, tuple[Part, ...]] = {}
    for row in listed:
        parts[row["table_name"]] = (*parts.get(row["table_name"], ()), Part(row["path"], row["schema"], tuple(row["replaced"])))
    return parts


def published_tables(spark: SparkSession, place: str, version: int | None = None) -> dict[str, tuple[Part, ...]]:
    """The parts of all tables of one version, the current one by default; LookupError if there is none."""
    listed = versions(spark, place)
    if version is None:
        version = listed.agg(F.max("version")).first()[0]
    # A few rows for each table of a version.
    found = _tables(listed.where(F.col("version") == version).collect()) if version else {}
    if not found:
        raise LookupError(f"nothing is published at {place}" if version is None else f"version {version} is not published at {place}")
    return found


def read_version(spark: SparkSession, place: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of one version, the current one by default."""
    return {name: read_parts(spark, parts) for name, parts in published_tables(spark, place, version).items()}


def published_row_counts(spark: SparkSession, place: str) -> DataFrame:
    """Rows of every published table: version, model_name, row_count, is_current."""
    # A few rows for each table of each version.
    listed: dict[int, list[Row]] = {}
    for row in versions(spark, place).orderBy("version", "table_name").collect():
        listed.setdefault(row["version"], []).append(row)
    if not listed:
        return spark.createDataFrame([], "version int, model_name string, row_count long, is_current boolean")
    counts = [
        read_parts(spark, parts).agg(F.lit(version).alias("version"), F.lit(name).alias("model_name"), F.count(F.lit(1)).alias("row_count"), F.lit(version == max(listed)).alias("is_current"))
        for version, rows in listed.items()
        for name, parts in _tables(rows).items()
    ]
    return reduce(DataFrame.unionByName, counts)
