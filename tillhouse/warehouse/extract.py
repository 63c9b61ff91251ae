"""Incrementally extract the rows that changed since the last successful load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.money import AMOUNT_TYPE, profit_before_shipping
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ranking import latest_per_key
from tillhouse.session import run_concurrently
from tillhouse.sources.order_system import TableReader
from tillhouse.sources.schemas import (
    CATEGORY,
    CHANGES,
    LINE,
    PRODUCT,
    SOURCE_TABLES,
    SUBCATEGORY,
    TRANSACTION_TABLES,
    Table,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.warehouse.change_feed import (
    changed_tables,
    skipped_changes,
    valid_changed_rows,
)
from tillhouse.warehouse.run_log import Position, Run
from tillhouse.warehouse.schema import SKIPPED_CHANGES, VERSION_COLUMNS


@dataclass(frozen=True)
class Inputs:
    """The sources and read options for a load.

    Attributes:
        source: the order system.
        tables: source tables to read; master tables in full, transactions after their watermark.
        feed: the full change feed, from which only unprocessed changes are loaded.
        changes: changes to apply as is, such as a streaming micro-batch.
        until: exclude transactions timestamped after this, for a point-in-time rebuild.
        overlap: lookback window before the watermarks, for sources whose transactions can commit
            later than their timestamp. Rows that were already loaded have no effect.
    """

    source: TableReader
    tables: Sequence[Table] = SOURCE_TABLES
    feed: DataFrame | None = None
    changes: DataFrame | None = None
    until: datetime | None = None
    overlap: timedelta = timedelta(0)


@dataclass(frozen=True)
class ExtractedBatch:
    """The latest extracted version of each source row, plus the changes skipped as invalid."""

    rows: Mapping[Table, DataFrame]
    position: Position
    size: int


def extract(inputs: Inputs, run: Run, scratch: Scratch) -> ExtractedBatch:
    """Read the inputs, starting from the run's position.

    Timestamp filters are pushed down to the files or database, and the results are materialized.
    Large tables are thus scanned once, and later steps are planned for the actual increment size.
    """
    source_dfs = {
        table: _read_table(inputs, table, run.position) for table in inputs.tables
    }
    if inputs.feed is not None:
        source_dfs[CHANGES] = _filter_unprocessed_changes(inputs.feed, run.position)
    save_tasks = {
        table: partial(scratch.save, df.hint("rebalance"))
        for table, df in source_dfs.items()
        if table.name in run.position.read_until
    }
    source_dfs |= run_concurrently(scratch.spark, save_tasks)
    position, row_count = _advance_position(inputs, source_dfs, run)

    extracted_dfs = {table: source_dfs[table] for table in inputs.tables}
    if feed_dfs := [
        df for df in (source_dfs.get(CHANGES), inputs.changes) if df is not None
    ]:
        changes_df = union_by_name(feed_dfs)
        for table in changed_tables(changes_df):
            version_dfs = [
                valid_changed_rows(changes_df, table),
                *([extracted_dfs[table]] if table in extracted_dfs else []),
            ]
            extracted_dfs[table] = latest_per_key(
                union_by_name(version_dfs), table.key, list(VERSION_COLUMNS)
            )
        extracted_dfs[SKIPPED_CHANGES] = skipped_changes(changes_df)
    if PRODUCT in extracted_dfs:
        for table in {SUBCATEGORY, CATEGORY}.difference(extracted_dfs):
            extracted_dfs[table] = _read_table(inputs, table, run.position)
    return ExtractedBatch(extracted_dfs, position, row_count)


def filter_after_watermark(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return the rows inserted or updated strictly after the watermark."""
    return df.filter(col("tbl_last_dt") > timestamp_ntz_literal(watermark))


def _read_table(inputs: Inputs, table: Table, position: Position) -> DataFrame:
    df = inputs.source.read(table)
    if table in TRANSACTION_TABLES:
        if watermark := position.read_until.get(table.name):
            df = filter_after_watermark(df, watermark - inputs.overlap)
        if inputs.until:
            df = df.filter(col("tbl_last_dt") <= timestamp_ntz_literal(inputs.until))
    if table is LINE:
        estimated_profit = profit_before_shipping(
            col("sales"), col("discount")
        ).try_cast(AMOUNT_TYPE)
        df = df.withColumn("profit", coalesce("profit", estimated_profit))
    return df.drop("row_id").selectExpr("*", "CAST(NULL AS bigint) AS change_id")


def _filter_unprocessed_changes(feed_df: DataFrame, position: Position) -> DataFrame:
    """Return changes after the feed's watermark, plus late arrivals with an older timestamp."""
    watermark = position.read_until.get(CHANGES.name)
    if watermark is None:
        return feed_df
    is_unprocessed = col("tbl_last_dt") > timestamp_ntz_literal(watermark)
    if position.last_change_id is not None:
        is_unprocessed |= col("change_id") > position.last_change_id
    return feed_df.filter(is_unprocessed)


def _advance_position(
    inputs: Inputs, source_dfs: Mapping[Table, DataFrame], run: Run
) -> tuple[Position, int]:
    """Return the updated read position and the total number of rows read."""
    dfs_by_name = {table.name: df for table, df in source_dfs.items()}
    if inputs.changes is not None:
        dfs_by_name["changes"] = inputs.changes
    versions_df = union_by_name(
        df.selectExpr(f"'{name}' AS part", *VERSION_COLUMNS)
        for name, df in dfs_by_name.items()
    )
    stats_df = versions_df.groupBy("part").agg(count("*"), F.max("tbl_last_dt"))

    incremental_tables = [table.name for table in (*TRANSACTION_TABLES, CHANGES)]
    watermarks = dict(run.position.read_until)
    last_change_id = run.position.last_change_id
    total_count = 0
    for name, row_count, max_timestamp in stats_df.collect():
        total_count += row_count
        if name in incremental_tables:
            # Cap at the run time so a future timestamp cannot cause later runs to skip changes.
            watermark = min(max_timestamp, run.time)
            watermarks[name] = max(watermark, watermarks.get(name, watermark))
    if inputs.feed is not None:
        # Use the full feed so the next run does not treat a change too old for this one as new.
        max_change_id = greatest(F.max("change_id"), lit(last_change_id))
        last_change_id = inputs.feed.agg(max_change_id).first()[0]
    if inputs.until:
        watermarks = dict.fromkeys(incremental_tables, inputs.until)
    loaded_tables = run.position.loaded_tables | {table.name for table in inputs.tables}
    return Position(watermarks, last_change_id, loaded_tables), total_count
