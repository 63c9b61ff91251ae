"""Routine warehouse operations, with simple arguments for the command line or a scheduler."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_literal_df
from tillhouse.partitions.upkeep import get_partition_stats
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CHANGES
from tillhouse.sources.store import Store
from tillhouse.warehouse import phases
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.load import LoadSafeguards, run_load
from tillhouse.warehouse.monitoring import etl_run_history
from tillhouse.warehouse.schema import WAREHOUSE_TABLES

_TABLES = {table.name: table for table in WAREHOUSE_TABLES}


def full(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    with_feed: bool = False,
    overlap_minutes: int = 0,
    max_held_share: float = 1.0,
    run_at: datetime | None = None,
) -> DataFrame:
    """Run extract, transform and load: a full load on the first run, incremental afterwards."""
    inputs = _build_inputs(spark, source_dir, with_feed, overlap_minutes)
    run_load(inputs, warehouse_dir, run_at, LoadSafeguards(max_held_share))
    return etl_run_history(spark, warehouse_dir, count=1)


def extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    stage_dir: str,
    with_feed: bool = False,
    overlap_minutes: int = 0,
    run_at: datetime | None = None,
) -> None:
    """Extract the source rows that have not been loaded yet to the staging directory."""
    inputs = _build_inputs(spark, source_dir, with_feed, overlap_minutes)
    phases.extract_phase(inputs, warehouse_dir, stage_dir, run_at)


def transform(
    spark: SparkSession,
    warehouse_dir: str,
    stage_dir: str,
    run_at: datetime | None = None,
) -> None:
    """Transform the staged extract into star schema rows and stage the result."""
    phases.transform_phase(spark, warehouse_dir, stage_dir, run_at)


def load(
    spark: SparkSession, warehouse_dir: str, stage_dir: str, max_held_share: float = 1.0
) -> None:
    """Validate the staged star schema rows and merge them into the warehouse."""
    phases.load_phase(spark, warehouse_dir, stage_dir, LoadSafeguards(max_held_share))


def warehouse_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a warehouse table by name, such as fact_sales or quarantine_lines."""
    if name not in _TABLES:
        raise ValueError(f"unknown table {name!r}; choose one of {list(_TABLES)}")
    return Store(spark, warehouse_dir).read(_TABLES[name])


def warehouse_health(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return partition, row and byte counts for the warehouse's month-partitioned tables."""
    partitioned_tables = [table for table in WAREHOUSE_TABLES if table.month_of]
    return get_partition_stats(Store(spark, warehouse_dir), partitioned_tables)


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Compact all tables without waiting for the auto-compaction threshold. Data is unchanged."""
    Store(spark, warehouse_dir).compact(WAREHOUSE_TABLES)


def unused_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List a store's unreferenced folders. Deleting them is left to the operator."""
    paths = [{"path": path} for path in Store(spark, store_dir).unused_folders()]
    return create_literal_df(spark, paths, "path string")


def _build_inputs(
    spark: SparkSession, source_dir: str, with_feed: bool, overlap_minutes: int
) -> Inputs:
    source = OrderSystem(spark, source_dir)
    feed_df = source.read(CHANGES) if with_feed else None
    return Inputs(source, feed=feed_df, overlap=timedelta(minutes=overlap_minutes))
