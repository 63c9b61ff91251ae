"""File-based access to order system tables: read-only exports and writable working copies."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import without
from tillhouse.sources import filesystem
from tillhouse.sources.schemas import Table
from tillhouse.sources.scratch import new_output_path
from tillhouse.sources.store import Store

# Store property that holds the path of a working copy's source export.
ORIGIN = "origin"


class TableReader(Protocol):
    """Interface for reading a table given its ``Table`` definition."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared columns."""


class OrderSystem:
    """Reader for an export directory of ``<table>.parquet`` datasets, or a working copy of one.

    A working copy is an overlay that stores only added rows and deleted keys. All other rows are
    read directly from its origin, so they are never duplicated or stale. On a key conflict, the
    working copy takes precedence. Jobs can read exports and working copies interchangeably.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._copy = Store(spark, location)
        origin = self._copy.properties.get(ORIGIN)
        self._origin = OrderSystem(spark, origin) if origin else None

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        if self._copy.has(table):
            return True
        if self._origin:
            return self._origin.has(table)
        return filesystem.exists(self.spark, self._export_path(table))

    def read(self, table: Table, as_stored: bool = False) -> DataFrame:
        """Read the table with its declared schema, or its file schema if ``as_stored`` is set."""
        if not self._origin:
            if self._copy.has(table):
                return self._copy.read(table)
            reader = self.spark.read if as_stored else self.spark.read.schema(table.ddl)
            return reader.parquet(self._export_path(table))

        overlays = [
            overlay
            for overlay in (table, deletions_table(table))
            if self._copy.has(overlay)
        ]
        if not overlays:
            return self._origin.read(table, as_stored)
        if not self._origin.has(table):
            return self._copy.read(table)
        changed_keys = union_by_name(
            self._copy.read(overlay).select(*table.key) for overlay in overlays
        )
        unchanged_rows = without(self._origin.read(table), changed_keys, table.key)
        return union_by_name([self._copy.read(table), unchanged_rows])

    def _export_path(self, table: Table) -> str:
        return f"{self._copy.root}/{table.name}.parquet"


def deletions_table(table: Table) -> Table:
    """Define the tombstone table that holds the keys of origin rows deleted in a working copy."""
    key_columns = {name: table.columns[name] for name in table.key}
    return Table(f"{table.name}_deleted", table.key, key_columns)


def open_working_copy(
    spark: SparkSession, source_dir: str, copy_dir: str | None
) -> Store:
    """Open a store for changes to the source tables. The export is never modified.

    Later jobs can reuse the same working copy. Passing a newer export updates its origin.
    """
    store = Store(spark, copy_dir or new_output_path(spark, "working-copy"))
    origin = str(source_dir).rstrip("/")
    if origin == store.root and ORIGIN not in store.properties:
        raise ValueError("the working copy needs a folder of its own")
    if origin not in (store.root, store.properties.get(ORIGIN)):
        with store.transaction() as transaction:
            transaction.properties[ORIGIN] = origin
    return store
