"""Row counts and sizes of monthly partitions, computed from the stored files."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, lit, make_date, zeroifnull

from tillhouse.clock import SNAPSHOT_TIME
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.partitions.layout import (
    ORDERS,
    PARTITION_LABELS,
    RETURN_FACTS,
    RETURNS,
    SALES,
    partition_name,
    write_monthly_partitions,
)
from tillhouse.sources.schemas import Table
from tillhouse.sources.store import Store

# Offset used to find the upcoming month; it always reaches past the end of the current one.
LOOK_AHEAD = timedelta(days=32)


def get_partition_sizes(
    store: Store, table: Table, also: date | None = None
) -> DataFrame:
    """Return ``row_count`` and ``size_bytes`` for each non-empty month and the month of ``also``.

    The scan reads no data columns, only each row's file metadata.
    """
    file_stats = (
        store.read_with_files(table)
        .groupBy("year", "month", "file_path", "file_size")
        .agg(count("*").alias("rows"))
    )
    if also:
        extra_partition = {"year": also.year, "month": also.month}
        file_stats = union_by_name(
            [
                file_stats,
                create_literal_df(
                    store.spark, [extra_partition], "year int, month int"
                ),
            ]
        )
    return file_stats.groupBy("year", "month").agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        zeroifnull(F.sum("file_size")).alias("size_bytes"),
    )


def get_partition_stats(store: Store, tables: Iterable[Table]) -> DataFrame:
    """Return partition, row and byte counts per table, and the largest partition to show skew."""
    return union_by_name(
        get_partition_sizes(store, table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("partition_count"),
            zeroifnull(F.sum("row_count")).alias("total_rows"),
            zeroifnull(F.max("row_count")).alias("largest_partition_rows"),
            zeroifnull(F.sum("size_bytes")).alias("size_bytes"),
        )
        for table in tables
    )


def partition_maintenance(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    today: date = SNAPSHOT_TIME.date(),
) -> DataFrame:
    """Refresh the monthly orders, lines and returns, and list existing and upcoming partitions.

    A partition covers ``start_date`` (inclusive) to ``end_date`` (exclusive).
    """
    store = write_monthly_partitions(
        spark, source_dir, store_dir, list(PARTITION_LABELS)
    )
    upcoming_month = (today + LOOK_AHEAD).replace(day=1)
    start_date = make_date("year", "month", lit(1))
    return union_by_name(
        get_partition_sizes(store, table, also=upcoming_month).select(
            partition_name(table),
            lit(label).alias("table_name"),
            start_date.alias("start_date"),
            add_months(start_date, 1).alias("end_date"),
            (start_date == upcoming_month).alias("is_next"),
            "row_count",
            "size_bytes",
        )
        for table, label in PARTITION_LABELS.items()
    )


def partition_health(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the monthly orders, returns and both fact tables, and report partition statistics."""
    tables = (ORDERS, RETURNS, SALES, RETURN_FACTS)
    return get_partition_stats(
        write_monthly_partitions(spark, source_dir, store_dir, tables), tables
    )
