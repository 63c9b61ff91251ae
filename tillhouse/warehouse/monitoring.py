"""Load monitoring: warehouse freshness, pending changes and row count reconciliation."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    desc,
    lit,
    map_values,
    max_by,
    size,
    timestamp_diff,
    when,
)

from tillhouse.clock import INITIAL_WATERMARK, SNAPSHOT_TIME
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.frames import (
    explode_variants,
    combine_aggregates,
    union_by_name,
)
from tillhouse.operators.ranking import top_n
from tillhouse.sources.order_system import OrderSystem, TableReader
from tillhouse.sources.schemas import (
    CUSTOMER,
    LINE,
    LOAD_HISTORY,
    PRODUCT,
    RETURN,
    SOURCE_TABLES,
    TRANSACTION_TABLES,
    Table,
)
from tillhouse.sources.store import Store
from tillhouse.warehouse.extract import filter_after_watermark
from tillhouse.warehouse.run_log import SUCCESS
from tillhouse.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_RETURN,
    FACT_SALES,
    RUN_LOG,
    WAREHOUSE_TABLES,
)

# Maps a source table to the warehouse table that should contain one row per source row.
RECONCILED = {
    CUSTOMER: DIM_CUSTOMER,
    PRODUCT: DIM_PRODUCT,
    LINE: FACT_SALES,
    RETURN: FACT_RETURN,
}


def etl_status(
    spark: SparkSession, location: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report when the warehouse was last loaded and whether the next load is full or incremental.

    ``location`` is a warehouse or an export containing the history of earlier loads. For an export,
    the watermark is the time of the last successful run; for a warehouse, it is the earliest
    per-table watermark. A warehouse only counts as loaded once every source table has been read.
    """
    successful_runs_df = _read_run_log(spark, location).filter(col("status") == SUCCESS)
    last_success = watermark = F.max("run_timestamp")
    if "read_until" in successful_runs_df.columns:
        is_fully_loaded = size("loaded_tables") == len(SOURCE_TABLES)
        last_success = F.max(when(is_fully_loaded, col("run_timestamp")))
        table_watermarks = max_by("read_until", when(is_fully_loaded, col("run_id")))
        watermark = array_min(map_values(table_watermarks))
    return successful_runs_df.agg(
        F.count("*").alias("success_count"),
        last_success.alias("last_success"),
        timestamp_diff("HOUR", last_success, timestamp_ntz_literal(now)).alias(
            "hours_since"
        ),
        when(last_success.isNull(), "FULL")
        .otherwise("INCREMENTAL")
        .alias("next_load_mode"),
        coalesce(watermark, timestamp_ntz_literal(INITIAL_WATERMARK)).alias(
            "watermark"
        ),
    )


def last_watermark(spark: SparkSession, location: str) -> datetime:
    """Collect the :func:`etl_status` watermark so filters on it can be pushed down to the scan."""
    return etl_status(spark, location).select("watermark").first()[0]


def etl_run_history(spark: SparkSession, location: str, count: int = 10) -> DataFrame:
    """Return the most recent runs, regardless of status."""
    latest_df = top_n(
        _read_run_log(spark, location), count, desc("run_timestamp"), desc("run_id")
    )
    return latest_df.select(
        "run_id", "position", "run_timestamp", "status", "records_extracted"
    )


def changes_last_24h(
    spark: SparkSession, source_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count orders, lines and returns changed in the last 24 hours, including future-dated rows."""
    source = OrderSystem(spark, source_dir)
    since = now - timedelta(hours=24)
    changes = {
        table: filter_after_watermark(source.read(table), since)
        for table in TRANSACTION_TABLES
    }
    return count_rows(changes).withColumnRenamed("row_count", "changed_rows")


def record_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count of each table in a warehouse or order system export."""
    warehouse = Store(spark, location)
    if warehouse.has(RUN_LOG):
        return count_rows({table: warehouse.read(table) for table in WAREHOUSE_TABLES})
    source = OrderSystem(spark, location)
    return count_rows({table: source.read(table) for table in SOURCE_TABLES})


def count_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_by_name(
        df.agg(lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in tables.items()
    )


def compare_counts(source: TableReader, warehouse: TableReader) -> DataFrame:
    """Compare source and warehouse row counts. Fact counts exclude quarantined rows."""
    counts_df = combine_aggregates(
        *(
            source.read(table).agg(F.count("*").alias(table.name))
            for table in RECONCILED
        ),
        *(
            warehouse.read(t).agg(F.count("*").alias(t.name))
            for t in RECONCILED.values()
        ),
    )
    table_pairs = explode_variants(
        {
            "source_table": source_table.name,
            "warehouse_table": target_table.name,
            "source_rows": col(source_table.name),
            "warehouse_rows": col(target_table.name),
        }
        for source_table, target_table in RECONCILED.items()
    )
    return (
        counts_df.select(table_pairs)
        .withColumn("difference", col("source_rows") - col("warehouse_rows"))
        .withColumn(
            "verdict", when(col("difference") == 0, "MATCH").otherwise("MISMATCH")
        )
    )


def _read_run_log(spark: SparkSession, location: str) -> DataFrame:
    warehouse = Store(spark, location)
    if warehouse.has(RUN_LOG):
        return warehouse.read(RUN_LOG)
    return OrderSystem(spark, location).read(LOAD_HISTORY)
