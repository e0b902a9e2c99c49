"""Where raw, clean and model tables live during a run.

A ``Warehouse`` pairs a folder of raw exports with a store folder. The loader
writes the clean tables there and the model build writes the stored models there;
every downstream model and report reads the stored parquet, so each result is
computed once per run and its lineage is cut at every stored table (a lost
executor recomputes from the last stored table, not from the raw exports).

Every run writes into its own new sub-folder ``<store>/<run id>/``, and every
attempt to write a table into a folder of its own. Nothing is overwritten or
deleted; a table counts as stored only once its write has returned, so a write
that breaks off can simply be tried again.

A finished load or build is published as a version (see ``publishing``): all its
tables become current at once, and other sessions find them through
``published``. What a failed run wrote is never listed.

The default store is a folder under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.params import DEFAULT, Params
from ledgerlens.publishing import STORED_MONTH, Part, publish, published_tables, read_parts
from ledgerlens.sources.raw import POSITION, read_raw, read_raw_with_position
from ledgerlens.sources.schemas import TABLES
from ledgerlens.sources.text import RECORD, SOURCE_ROW, UNREADABLE, read_csv_export

ACCEPTED = "accepted"


def store_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a new private
    folder is created and registered as the checkpoint dir; on a cluster the
    setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


class Warehouse:
    """Raw exports in ``source_dir``; clean tables and models stored per run.

    ``source_format`` says how the exports come: "parquet" (``<table>.parquet``)
    or "csv" (``<table>.csv``); either may be a file or a folder of files.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        store_dir: str | None = None,
        params: Params = DEFAULT,
        source_format: str = "parquet",
    ) -> None:
        if source_format not in ("parquet", "csv"):
            raise ValueError(f"unknown source format {source_format}")
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.source_format = source_format
        self.params = params
        base = store_dir or f"{store_root(spark)}/ledgerlens"
        self.run_id = uuid.uuid4().hex[:12]
        self.store_dir = base.rstrip("/")
        self.run_dir = f"{self.store_dir}/{self.run_id}"
        self._stored: dict[str, tuple[Part, ...]] = {}
        self._scalars: dict[str, object] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._locks_guard = threading.Lock()

    def lock_for(self, key: str) -> threading.Lock:
        """One lock per stored table: concurrent builders of the same table wait
        for the first one; builders of different tables run side by side."""
        with self._locks_guard:
            return self._locks.setdefault(key, threading.Lock())

    @property
    def full(self) -> "Warehouse":
        """The unrestricted warehouse (a scoped view answers with its base)."""
        return self

    # ----------------------------------------------------------------- raw
    def raw(self, name: str) -> DataFrame:
        if self.source_format == "csv":
            return self.raw_with_position(name).drop(POSITION)
        return read_raw(self.spark, self.source_dir, name)

    def raw_with_position(self, name: str) -> DataFrame:
        """Raw rows with their stored position; unreadable rows of text exports are left out."""
        if self.source_format == "csv":
            return self._typed(name).where(F.col(UNREADABLE).isNull()).drop(UNREADABLE, RECORD).withColumnRenamed(SOURCE_ROW, POSITION)
        return read_raw_with_position(self.spark, self.source_dir, name)

    def unreadable(self, name: str) -> DataFrame:
        """Rows of a CSV export that cannot be read: the raw columns as far as they can, ``source_row``, what is wrong and the row's text."""
        return self._typed(name).where(F.col(UNREADABLE).isNotNull())

    def _typed(self, name: str) -> DataFrame:
        """A CSV export, parsed once per run."""
        return self.stored_or_build(
            f"typed/{name}", lambda: read_csv_export(self.spark, f"{self.source_dir}/{name}.csv", TABLES[name])
        )

    # -------------------------------------------------------------- stored
    def path(self, key: str) -> str:
        return f"{self.run_dir}/{key}"

    def is_stored(self, key: str) -> bool:
        return key in self._stored

    def store(self, key: str, df: DataFrame, partition_by: list[str] | None = None, by_month: str | None = None) -> str:
        """Write ``df`` as the stored table ``key`` of this run (never overwrites).

        ``by_month`` names a date column whose months a refresh can replace (see
        ``replace_months``). A whole table keeps the month as a column: rows are
        written where they are, not shuffled once more to bring months together.
        """
        if by_month:
            df = df.withColumn(STORED_MONTH, stored_month(by_month))
        part = self._write(key, df, partition_by)
        self._stored[key] = (part,)
        return part.path

    def _write(self, key: str, df: DataFrame, partition_by: list[str] | None) -> Part:
        path = f"{self.path(key)}/{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return Part(path, df.schema.json())

    def replace_months(self, key: str, before: "Warehouse", rows: DataFrame, by_month: str, months: list[str]) -> None:
        """Store table ``key`` as that of an earlier run, with ``rows`` for ``months``; other months keep their files.

        The new months get files of their own, so that those replaced again later are not read.
        """
        parts = before.parts(key)
        if months:
            kept = tuple(replace(part, replaced=tuple(sorted({*part.replaced, *months}))) for part in parts)
            rows = rows.withColumn(STORED_MONTH, stored_month(by_month)).hint("rebalance", STORED_MONTH)
            parts = (*kept, self._write(key, rows, [STORED_MONTH]))
        self._stored[key] = parts

    def parts(self, key: str) -> tuple[Part, ...]:
        """The folders that hold the stored table ``key``."""
        return self._stored[key]

    def publish(self, kind: str, names: list[str], place: str | None = None) -> int:
        """Make stored tables of a kind (loaded or models) current for all sessions, all at once; returns the version.

        They go to the place of these exports, or to ``place``.
        """
        place = place or published_place(self.store_dir, self.source_dir, kind)
        return publish(self.spark, place, {name: self._stored[f"{kind}/{name}"] for name in names})

    def share_loaded(self, other: "Warehouse") -> None:
        """Use ``other``'s loaded tables (same raw exports) instead of loading again.

        Only the paths are shared; this warehouse still writes its own models.
        """
        for key in list(other._stored):
            if key.startswith("loaded/"):
                self._stored[key] = other._stored[key]

    def use_loaded(self, tables: dict[str, tuple[Part, ...]]) -> None:
        """Use tables that were loaded elsewhere, such as those of several deliveries."""
        self._stored |= {f"loaded/{name}": parts for name, parts in tables.items()}

    def read_stored(self, key: str) -> DataFrame:
        return read_parts(self.spark, self._stored[key])

    def stored_or_build(self, key: str, build: Callable[[], DataFrame], partition_by=None, by_month: str | None = None) -> DataFrame:
        with self.lock_for(key):
            if key not in self._stored:
                self.store(key, build(), partition_by, by_month)
        return self.read_stored(key)

    def scalar(self, key: str, compute: Callable[[], object]) -> object:
        """A one-value result (a horizon month, a reference date) computed once per run."""
        with self.lock_for(f"scalar:{key}"):
            if key not in self._scalars:
                self._scalars[key] = compute()
        return self._scalars[key]

    # ---------------------------------------------------------- clean data
    def clean(self, name: str) -> DataFrame:
        """The clean rows of raw table ``name`` (loads all tables on first use)."""
        from ledgerlens.plans.load import ensure_loaded

        ensure_loaded(self)
        return self.stored_clean(name)

    def stored_clean(self, name: str) -> DataFrame:
        """Clean rows of a table this run has already loaded."""
        df = self.read_stored(f"loaded/{name}")
        return df.where(F.col(ACCEPTED)).drop(ACCEPTED, "quarantine_reason")

    def annotated(self, name: str) -> DataFrame:
        """Every raw row of ``name`` with its ``quarantine_reason`` (NULL = clean)."""
        from ledgerlens.plans.load import ensure_loaded

        ensure_loaded(self)
        return self.read_stored(f"loaded/{name}").drop(ACCEPTED)

    def quarantined(self, name: str) -> DataFrame:
        from ledgerlens.plans.load import ensure_loaded

        ensure_loaded(self)
        return self.read_stored(f"loaded/{name}").where(~F.col(ACCEPTED)).drop(ACCEPTED)

    # --------------------------------------------------------------- models
    def model(self, name: str) -> DataFrame:
        """Stored model ``name`` of this run, built (with its inputs) on first use."""
        from ledgerlens.plans.models import BY_MONTH, MODEL_BUILDERS

        return self.stored_or_build(f"models/{name}", lambda: MODEL_BUILDERS[name](self), by_month=BY_MONTH.get(name))


def stored_month(column: str) -> Column:
    """The month of a date as text, as tables stored by month have it."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))


def published_place(store_dir: str, source_dir: str, kind: str) -> str:
    """Where the versions of the clean tables (``loaded``) or the ``models`` of some exports are listed."""
    return f"{store_dir}/published/{hashlib.sha256(_absolute(source_dir).encode()).hexdigest()[:16]}/{kind}"


def published(spark: SparkSession, source_dir: str, name: str, store_dir: str | None = None, version: int | None = None) -> DataFrame:
    """The model or clean table ``name`` of the exports in ``source_dir``, whichever session made it.

    Without a ``version`` it is the current one. Pass one to read several tables
    of the same load or build; ``publishing.read_version`` opens all at once.
    """
    base = (store_dir or f"{store_root(spark)}/ledgerlens").rstrip("/")
    tables = published_tables(spark, published_place(base, source_dir, "loaded" if name in TABLES else "models"), version)
    if name not in tables:
        raise LookupError(f"{name} of {source_dir} has not been published")
    found = read_parts(spark, tables[name])
    return found.where(F.col(ACCEPTED)).select(*TABLES[name].column_names) if name in TABLES else found


_WAREHOUSES: dict[tuple[int, str, str], Warehouse] = {}
_REGISTRY_LOCK = threading.Lock()


def _absolute(source_dir: str) -> str:
    return source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)


def _registry_key(spark: SparkSession, source_dir: str, source_format: str) -> tuple[int, str, str]:
    return (id(spark.sparkContext._jsc), _absolute(source_dir), source_format)


def new_run(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> None:
    """Start a new run for ``source_dir``: the next job loads the exports again.

    Use it when the exports in the folder were replaced during a long-lived
    session; earlier runs' folders are left as they are.
    """
    with _REGISTRY_LOCK:
        _WAREHOUSES.pop(_registry_key(spark, source_dir, source_format), None)


def run_anew(
    spark: SparkSession,
    source_dir: str,
    work: Callable[[Warehouse], DataFrame],
    source_format: str = "parquet",
    keep_loaded: bool = False,
) -> DataFrame:
    """Do ``work`` in a new run, which later jobs of the session use if it succeeds.

    With ``keep_loaded`` the new run starts from the clean tables loaded so far.
    """
    before = warehouse_for(spark, source_dir, source_format=source_format)
    fresh = Warehouse(spark, source_dir, params=before.params, source_format=source_format)
    if keep_loaded:
        fresh.share_loaded(before)
    result = work(fresh)
    with _REGISTRY_LOCK:
        _WAREHOUSES[_registry_key(spark, source_dir, source_format)] = fresh
    return result


def warehouse_for(
    spark: SparkSession, source_dir: str, params: Params = DEFAULT, source_format: str = "parquet"
) -> Warehouse:
    """The session's warehouse over ``source_dir``: loaded and built at most once."""
    key = _registry_key(spark, source_dir, source_format)
    with _REGISTRY_LOCK:
        wh = _WAREHOUSES.get(key)
        if wh is None or wh.params != params:
            wh = Warehouse(spark, source_dir, params=params, source_format=source_format)
            _WAREHOUSES[key] = wh
        return wh
