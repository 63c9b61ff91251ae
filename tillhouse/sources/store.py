"""A directory-based table store with atomic multi-table commits.

Spark writes each batch of rows into a new folder, ``<table>/batch=<id>[/year=<y>/month=<m>]``. A
small commit file then lists the folders that make up every table. Readers use the latest commit
file, so a job that fails midway leaves the previous snapshot intact, and no job overwrites or
deletes files that another may be reading. A store supports only one writer at a time.

Write cost is proportional to the rows changed. New versions are appended, and the rows they
supersede are recorded as tombstones, which are applied on read until compaction purges the rows.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.dates import year_and_month
from tillhouse.operators.joins import picked, without
from tillhouse.session import run_concurrently
from tillhouse.sources import csv, filesystem
from tillhouse.sources.schemas import Table
from tillhouse.sources.scratch import HIGH_COMPRESSION_CODEC

# Metadata column holding the folder that contains a row, relative to the table directory.
STORED_IN = "stored_in"


def archive_table_for(table: Table) -> Table:
    """Return the CSV table that holds a table's archived monthly partitions."""
    return replace(table, name=f"{table.name}_archive", file_format="csv")


def tombstone_table_for(table: Table) -> Table:
    """Return the tombstone table, which tracks rows that are deleted but still on disk."""
    columns = {name: table.columns[name] for name in table.identity} | {
        "removed_from": "string"
    }
    return Table(f"{table.name}_removals", tuple(columns), columns)


class Store:
    """The tables under ``root`` as of the latest commit, or an earlier ``version``."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commit = {"version": 0, "folders": {}, "properties": {}}
        # Reuse opened DataFrames to avoid listing a table's files more than once.
        self._opened: dict[tuple, DataFrame] = {}
        commits = filesystem.glob_paths(spark, self.root, "_commits/v*.json")[:version]
        if commits:
            self._commit = json.loads(
                filesystem.read_text(spark, f"{self.root}/{commits[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit["version"]

    @property
    def properties(self) -> dict:
        """Key-value metadata committed together with the tables."""
        return dict(self._commit["properties"])

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return table.name in self._commit["folders"]

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, relative to the table directory."""
        return list(self._commit["folders"].get(table.name, ()))

    def months(self, table: Table) -> list[date]:
        """Return the start date of each of the table's monthly partitions."""
        return sorted(
            {_parse_partition_month(folder) for folder in self.folders(table)}
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table. Filters on a monthly table's ``year`` and ``month`` prune partitions."""
        return self.located(table).drop(STORED_IN)

    def located(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or a subset of its folders, including the ``STORED_IN`` column."""
        folders = self.folders(table) if folders is None else folders
        cache_key = (
            table.name,
            table.ddl,
            frozenset([*folders, *self.folders(tombstone_table_for(table))]),
        )
        if cache_key not in self._opened:
            self._opened[cache_key] = self._without_removed(
                table, self._open(table, folders)
            )
        return self._opened[cache_key]

    def folders_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the table's folders that appear in the ``STORED_IN`` column of ``df``."""
        if not self.folders(table):
            return []
        referenced_folders = {
            row[STORED_IN] for row in df.select(STORED_IN).distinct().collect()
        }
        return [
            folder for folder in self.folders(table) if folder in referenced_folders
        ]

    def matching(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows, with ``STORED_IN``, that match ``keys_df`` on all of its columns.

        Only the key columns are scanned at first, to prune folders with no matches.
        """
        matched_df = picked(self.located(table), keys_df, keys_df.columns)
        return picked(
            self.located(table, self.folders_of(table, matched_df)),
            keys_df,
            keys_df.columns,
        )

    def read_with_files(self, table: Table) -> DataFrame:
        """Read the table with the ``file_path`` and ``file_size`` of each row's data file."""
        null_metadata = lit(None).cast("struct<file_path:string,file_size:bigint>")
        metadata = col("_metadata") if self.folders(table) else null_metadata
        file_columns = {name: metadata[name] for name in ("file_path", "file_size")}
        df = self._open(table, self.folders(table)).withColumns(file_columns)
        return self._without_removed(table, df).drop(STORED_IN)

    def compact(self, tables: Iterable[Table], max_folders: int = 1) -> None:
        """Compact each partition, or unpartitioned table, with more than ``max_folders`` folders.

        Once a table has that many tombstone batches, the partitions they affect are compacted too.
        """
        folders_to_compact, tombstones_to_clear = {}, []
        for table in tables:
            month_by_folder = {
                folder: folder.partition("/")[2] for folder in self.folders(table)
            }
            target_months = {
                month
                for month, count in Counter(month_by_folder.values()).items()
                if count > max_folders
            }
            if (
                len(self.folders(tombstone_table := tombstone_table_for(table)))
                >= max_folders
            ):
                tombstones_df = self.read(tombstone_table).withColumnRenamed(
                    "removed_from", STORED_IN
                )
                target_months.update(
                    month_by_folder[folder]
                    for folder in self.folders_of(table, tombstones_df)
                )
                tombstones_to_clear.append(tombstone_table)
            if target_months:
                folders_to_compact[table] = [
                    folder
                    for folder, month in month_by_folder.items()
                    if month in target_months
                ]
        if folders_to_compact or tombstones_to_clear:
            with self.transaction() as transaction:
                for table, folders in folders_to_compact.items():
                    transaction.merge_folders(table, folders)
                for tombstone_table in tombstones_to_clear:
                    transaction.clear(tombstone_table)

    def unused_folders(self) -> list[str]:
        """Return the folders that were replaced, dropped or never committed.

        They are safe to delete once no job that started before the latest commit is running.
        """
        unused = []
        for table_name, active_folders in self._commit["folders"].items():
            for batch in filesystem.glob_paths(
                self.spark, f"{self.root}/{table_name}", "batch=*"
            ):
                folders = _list_month_partitions(self, table_name, batch) or [batch]
                unused += [
                    f"{self.root}/{table_name}/{f}"
                    for f in folders
                    if f not in active_folders
                ]
        return unused

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage changes to multiple tables, write them concurrently and commit them atomically."""
        transaction = Transaction(self)
        yield transaction
        commit = {
            "version": self.version + 1,
            "folders": self._commit["folders"]
            | run_concurrently(self.spark, transaction.writes),
            "properties": transaction.properties,
        }
        path = f"{self.root}/_commits/v{commit['version']:010d}.json"
        filesystem.write_text_atomic(self.spark, path, json.dumps(commit))
        self._commit = commit

    def _without_removed(self, table: Table, df: DataFrame) -> DataFrame:
        if not self.folders(tombstone_table := tombstone_table_for(table)):
            return df
        join_keys = [*table.identity, STORED_IN]
        return without(df, self.read(tombstone_table).toDF(*join_keys), join_keys)

    def _open(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            partition_columns = year_and_month(table.month_of) if table.month_of else {}
            return table.empty(self.spark).withColumns(
                partition_columns | {STORED_IN: lit("")}
            )
        base_path = f"{self.root}/{table.name}"
        schema = f"{table.ddl}, batch string"
        folder_sql = "concat('batch=', batch)"
        if table.month_of:
            schema += ", year int, month int"
            folder_sql = "concat('batch=', batch, '/year=', year, '/month=', month)"
        # Spark lists a few year folders much faster than many month folders.
        paths = sorted(
            {f"{base_path}/{folder.partition('/month=')[0]}" for folder in folders}
        )
        options = csv.READ_OPTIONS if table.file_format == "csv" else {}
        df = self.spark.read.load(
            paths, table.file_format, schema, basePath=base_path, **options
        )
        return (
            df.withColumn(STORED_IN, expr(folder_sql))
            .filter(_folder_predicate(folders))
            .drop("batch")
        )


class Transaction:
    """Pending changes for one commit: at most one write per table, plus ``properties`` updates."""

    def __init__(self, store: Store):
        self._store = store
        self.properties = store.properties
        self.writes: dict[str, Callable[[], list[str]]] = {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._add(table, lambda: self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without modifying existing ones."""
        self._add(table, lambda: self._rewrite(table, [], df))

    def copy_months(self, table: Table, df: DataFrame) -> None:
        """Append rows read directly from another monthly table, which need no rebalancing."""
        existing_folders = self._store.folders(table)
        self._add(
            table, lambda: existing_folders + self._write(table, df, grouped=True)
        )

    def upsert(
        self, table: Table, df: DataFrame, outdated: DataFrame | None = None
    ) -> None:
        """Append ``df`` and delete the ``outdated`` rows that it supersedes.

        By default, these are the existing rows with the same key. A caller that has already looked
        them up can pass them in to avoid a table scan.
        """
        self.append(table, df)
        if outdated is None:
            outdated = self._store.matching(table, df.select(*table.key))
        self.delete(table, outdated)

    def delete(self, table: Table, df: DataFrame) -> None:
        """Write tombstones for existing rows, given their identity columns and ``STORED_IN``."""
        if folders := self._store.folders(table):
            tombstones_df = df.filter(_folder_predicate(folders)).withColumnRenamed(
                STORED_IN, "removed_from"
            )
            self.append(tombstone_table_for(table), tombstones_df.hint("rebalance"))

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._add(table, list)

    def merge_folders(self, table: Table, folders: Sequence[str]) -> None:
        """Compact the given folders into a single batch with the same rows."""
        self._add(
            table,
            lambda: self._rewrite(table, folders, self._store.located(table, folders)),
        )

    def drop_months(self, table: Table, months: Collection[date]) -> None:
        """Drop the monthly partitions with the given start dates."""
        retained_folders = [
            folder
            for folder in self._store.folders(table)
            if _parse_partition_month(folder) not in months
        ]
        self._add(table, lambda: retained_folders)

    def _add(self, table: Table, write_fn: Callable[[], list[str]]) -> None:
        if table.name in self.writes:
            raise ValueError(f"{table.name} is already changed in this transaction")
        self.writes[table.name] = write_fn

    def _rewrite(
        self, table: Table, folders: Sequence[str], df: DataFrame
    ) -> list[str]:
        """Write ``df`` in place of ``folders`` and return the table's full updated folder list."""
        retained_folders = set(self._store.folders(table)).difference(folders)
        return sorted(retained_folders) + self._write(table, df)

    def _write(self, table: Table, df: DataFrame, grouped: bool = False) -> list[str]:
        """Write ``df`` as a new, uncommitted batch and return its folders."""
        batch = f"batch={uuid4().hex}"
        path = f"{self._store.root}/{table.name}/{batch}"
        options = csv.WRITE_OPTIONS if table.file_format == "csv" else {}
        df = table.conform(df)
        if not table.month_of:
            df.write.save(path, table.file_format, **options)
            return [batch]
        if table.file_format == "parquet":
            options = {"compression": HIGH_COMPRESSION_CODEC}
        partition_columns = year_and_month(table.month_of)
        df = df.withColumns(partition_columns)
        if not grouped:
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df = df.hint("rebalance", *partition_columns)
        df.write.save(
            path, table.file_format, partitionBy=list(partition_columns), **options
        )
        return _list_month_partitions(self._store, table.name, batch)


def _folder_predicate(folders: Sequence[str]) -> str:
    quoted_folders = ", ".join(f"'{folder}'" for folder in folders)
    return f"{STORED_IN} IN ({quoted_folders})"


def _list_month_partitions(store: Store, table_name: str, batch: str) -> list[str]:
    return filesystem.glob_paths(
        store.spark, f"{store.root}/{table_name}", f"{batch}/year=*/month=*"
    )


def _parse_partition_month(folder: str) -> date:
    partition_values = dict(part.split("=") for part in folder.split("/"))
    return date(int(partition_values["year"]), int(partition_values["month"]), 1)
