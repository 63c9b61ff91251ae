"""Partition retention: archive old monthly partitions to CSV, then drop them on confirmation."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, struct, xxhash64

from tillhouse.clock import SNAPSHOT_TIME
from tillhouse.operators.frames import union_by_name
from tillhouse.partitions.layout import (
    ORDER_LINES,
    ORDERS,
    RETURNS,
    filter_by_months,
    partition_name,
    write_monthly_partitions,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import LINE, ORDER, RETURN, Table
from tillhouse.sources.scratch import Scratch, new_output_path
from tillhouse.sources.store import Store, archive_table_for
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.load import run_load
from tillhouse.warehouse.schema import FACTS

# Tables whose partitions can be archived and dropped: monthly store tables and warehouse facts.
RETIRABLE = {ORDER.name: ORDERS, LINE.name: ORDER_LINES, RETURN.name: RETURNS}
RETIRABLE |= {fact.name: fact for fact in FACTS}

logger = logging.getLogger(__name__)


class IncompleteArchiveError(Exception):
    """Raised when a partition cannot be dropped because archived rows are missing or differ."""


def archive_months(store: Store, table: Table, months: Sequence[date]) -> None:
    """Write the months to the table's archive as CSV with headers, one directory per month."""
    if not store.folders(archive_table_for(table)):
        with store.transaction() as transaction:
            transaction.copy_months(
                archive_table_for(table), filter_by_months(store.read(table), months)
            )
        return
    with Scratch(store.spark) as scratch:
        unarchived_df = scratch.save(_unarchived(store, table, months))
        with store.transaction() as transaction:
            transaction.upsert(archive_table_for(table), unarchived_df)
    # These files are read without this library, so compact them to remove superseded rows.
    store.compact([archive_table_for(table)])


def drop_months(
    store: Store, table: Table, months: Sequence[date], confirm: bool = False
) -> bool:
    """Drop the given monthly partitions and return whether they were dropped.

    Nothing is dropped without ``confirm``. With it, every row must first have an identical copy in
    the archive. Files in other partitions are not modified.
    """
    if not confirm:
        logger.warning(
            "not dropping %d months of %s: not confirmed", len(months), table.name
        )
        return False
    if not _is_archived(store, table, months):
        raise IncompleteArchiveError(
            f"archive these months of {table.name} before dropping them"
        )
    with store.transaction() as transaction:
        transaction.drop_months(table, months)
    return True


def retire_months(
    spark: SparkSession, store_dir: str, table: str, before: date, confirm: bool = False
) -> DataFrame:
    """Archive and drop partitions that end before a date, and return each row with its location.

    ``table`` is src_order, src_order_product or src_return in a monthly store, or fact_sales or
    fact_return in a warehouse. Without ``confirm`` nothing changes.
    """
    store = Store(spark, store_dir)
    if table not in RETIRABLE or not store.has(RETIRABLE[table]):
        raise ValueError(f"{store_dir} has no monthly table {table!r}")
    monthly_table = RETIRABLE[table]
    if months := [
        month for month in store.months(monthly_table) if month < before.replace(day=1)
    ]:
        if confirm:
            archive_months(store, monthly_table, months)
        drop_months(store, monthly_table, months, confirm)
    return union_by_name(
        store.read(stored_table).select(
            lit(table).alias("table_name"),
            lit(location).alias("location"),
            partition_name(monthly_table),
            *monthly_table.columns,
        )
        for location, stored_table in {
            "live": monthly_table,
            "archive": archive_table_for(monthly_table),
        }.items()
    )


def partition_archive(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    due_before: date = date(2015, 1, 1),
    confirmed_before: date = date(2014, 1, 1),
) -> DataFrame:
    """Archive and drop old order partitions, and return each order's resulting location.

    Orders are first partitioned by month if needed. Partitions that end before ``due_before`` are
    expired. Those that also end before ``confirmed_before`` are archived and dropped; the rest stay
    live because their drop is unconfirmed.
    """
    store = write_monthly_partitions(spark, source_dir, store_dir, [ORDERS])
    [orders] = _retire_tables_in_order(
        store, [ORDER.name], due_before, confirmed_before
    )
    detail_columns = ("order_date", "order_priority", "customer_id", "tbl_last_dt")
    return orders.select("order_id", "location", "partition_name", *detail_columns)


def retire_sales_history(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    warehouse_dir: str | None = None,
    due_before: date = date(2015, 1, 1),
    confirmed_before: date = date(2014, 1, 1),
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Archive and drop old order line, return and fact partitions, and list each row's location.

    The monthly store and the warehouse are refreshed first. The two cutoff dates work as in
    :func:`partition_archive`. Dimensions are not archived or dropped.
    """

    def retire_store_tables() -> list[DataFrame]:
        store = write_monthly_partitions(
            spark, source_dir, store_dir, [ORDER_LINES, RETURNS]
        )
        return _retire_tables_in_order(
            store, [LINE.name, RETURN.name], due_before, confirmed_before
        )

    def retire_warehouse_facts() -> list[DataFrame]:
        warehouse_path = warehouse_dir or new_output_path(spark, "warehouse")
        store = run_load(Inputs(OrderSystem(spark, source_dir)), warehouse_path, run_at)
        return _retire_tables_in_order(
            store, [fact.name for fact in FACTS], due_before, confirmed_before
        )

    results = run_concurrently(
        spark, {"store": retire_store_tables, "warehouse": retire_warehouse_facts}
    )
    return union_by_name(results["store"] + results["warehouse"]).select(
        "table_name",
        coalesce("return_id", "order_id").alias("record_id"),
        *(
            "product_id",
            "location",
            "partition_name",
            "sales",
            "return_status",
            "return_region",
        ),
    )


def _retire_tables_in_order(
    store: Store, tables: Sequence[str], due_before: date, confirmed_before: date
) -> list[DataFrame]:
    for table in tables:
        retire_months(
            store.spark, store.root, table, min(due_before, confirmed_before), True
        )
    return [
        retire_months(store.spark, store.root, table, due_before) for table in tables
    ]


def _is_archived(store: Store, table: Table, months: Sequence[date]) -> bool:
    """Return whether every row in the given months has an identical copy in the archive.

    Matching row counts and two checksums (sums of 64-bit row hashes) confirm this without a
    shuffle. On a mismatch the rows themselves are compared, as the archive may hold extra rows.
    """
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    hash_inputs = [*table.columns, *(isnull(name) for name in table.columns)]
    checksums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    live_stats, archive_stats = (
        filter_by_months(store.read(stored_table), months)
        .agg(count("*"), *checksums)
        .first()
        for stored_table in (table, archive_table_for(table))
    )
    return live_stats == archive_stats or _unarchived(store, table, months).isEmpty()


def _unarchived(store: Store, table: Table, months: Sequence[date]) -> DataFrame:
    live_df, archived_df = (
        filter_by_months(store.read(stored_table), months).select(
            struct(*table.columns).alias("row")
        )
        for stored_table in (table, archive_table_for(table))
    )
    return live_df.join(archived_df, "row", "left_anti").select("row.*")
