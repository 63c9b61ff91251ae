"""Tests for monthly partitions: layout, sizes, pruning and archival."""

import re
from datetime import date, datetime

import pytest

from tests.support import (
    assert_matches_sql,
    customer,
    get_executed_plan,
    line,
    order,
    order_return,
    product,
    collect_sorted_rows,
    select,
    write_source,
)
from tillhouse.partitions import archive, layout, sql, upkeep
from tillhouse.partitions.layout import ORDERS, SALES
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CUSTOMER, LINE, ORDER, PRODUCT, RETURN
from tillhouse.sources.store import Store
from tillhouse.warehouse import commands
from tillhouse.warehouse.schema import FACT_RETURN, FACT_SALES

SINGLE_SALE_TABLES = {
    CUSTOMER: [customer("C1")],
    PRODUCT: [product("P1"), product("P2")],
    ORDER: [order("O1", "C1")],
    LINE: [line("O1", "P1")],
    RETURN: [order_return("R1", "O1")],
}
LATE_ARRIVING_LINE = line(
    "O1", "P2", ship_date=date(2025, 3, 3), tbl_last_dt=datetime(2025, 3, 1)
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (layout.partition_load, "PLACED_ROWS"),
        (layout.partitioned_period_sales, "PERIOD_SALES"),
        (archive.partition_archive, "ORDER_LOCATIONS"),
    ],
)
def test_job_matches_reference_sql_and_is_idempotent(
    spark, any_source, tmp_path, job, statement
):
    for _ in range(2):
        result_df = job(spark, any_source, str(tmp_path))
        assert_matches_sql(result_df, getattr(sql, statement), any_source)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (upkeep.partition_maintenance, "PARTITIONS_WITHOUT_SIZES"),
        (upkeep.partition_health, "HEALTH_WITHOUT_SIZES"),
    ],
)
def test_reported_sizes_match_file_sizes(spark, any_source, tmp_path, job, statement):
    result_df = job(spark, any_source, str(tmp_path))
    assert_matches_sql(
        result_df.drop("size_bytes"), getattr(sql, statement), any_source
    )
    bytes_on_disk = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert sum(row.size_bytes for row in result_df.collect()) == bytes_on_disk


def test_period_sales_prunes_partitions(spark, awkward, tmp_path):
    store = layout.write_monthly_partitions(spark, awkward, str(tmp_path), [SALES])
    # Corrupt the partitions outside 2024 so the query fails if it reads any of them.
    for file in tmp_path.rglob("*.parquet"):
        if "year=2024" not in str(file):
            file.write_bytes(b"not parquet")
    daily_sales_df = layout.period_sales(
        store.read(SALES), date(2024, 12, 2), date(2024, 12, 31)
    )
    assert [row.full_date for row in daily_sales_df.collect()] == [date(2024, 12, 2)]
    assert re.search(r"PartitionFilters: \[[^\]]", get_executed_plan(daily_sales_df))


def test_partition_is_dropped_only_when_confirmed_and_archived(
    spark, awkward, tmp_path
):
    store = layout.write_monthly_partitions(spark, awkward, str(tmp_path), [ORDERS])
    partition_dirs = store.folders(ORDERS)
    months_to_drop = store.months(ORDERS)[:1]

    with pytest.raises(archive.IncompleteArchiveError):
        archive.drop_months(store, ORDERS, months_to_drop, confirm=True)
    archive.archive_months(store, ORDERS, months_to_drop)
    assert not archive.drop_months(store, ORDERS, months_to_drop)
    assert Store(spark, str(tmp_path)).folders(ORDERS) == partition_dirs

    assert archive.drop_months(store, ORDERS, months_to_drop, confirm=True)
    assert Store(spark, str(tmp_path)).folders(ORDERS) == partition_dirs[1:]
    assert store.unused_folders() == [f"{tmp_path}/orders/{partition_dirs[0]}"]
    [archive_file] = tmp_path.glob("orders_archive/*/year=2013/month=12/*.csv")
    header, *lines = archive_file.read_text().splitlines()
    assert header == ",".join(ORDERS.columns)
    assert len(lines) == len(
        select(awkward, "FROM src_order WHERE year(order_date) = 2013")
    )


def test_row_count_mismatch_raises(spark, awkward, shop, tmp_path):
    store = layout.write_monthly_partitions(spark, awkward, str(tmp_path), [ORDERS])
    with pytest.raises(layout.RowCountMismatchError):
        layout.verify_row_counts(OrderSystem(spark, shop), store, [ORDERS])


def test_store_is_rewritten_only_when_source_changes(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    source_path = tmp_path / "source"
    for lines, expected_version in (
        (SINGLE_SALE_TABLES[LINE], 1),
        (SINGLE_SALE_TABLES[LINE], 1),
        ([LATE_ARRIVING_LINE], 2),
    ):
        source_dir = write_source(source_path, SINGLE_SALE_TABLES | {LINE: lines})
        daily_sales_df = layout.partitioned_period_sales(spark, source_dir, store_dir)
        assert_matches_sql(daily_sales_df, sql.PERIOD_SALES, source_dir)
        assert Store(spark, store_dir).version == expected_version


def test_retire_sales_history_is_idempotent(spark, any_source, tmp_path):
    output_dirs = str(tmp_path / "store"), str(tmp_path / "warehouse")
    for _ in range(2):
        locations_df = archive.retire_sales_history(spark, any_source, *output_dirs)
        assert_matches_sql(locations_df, sql.SALES_HISTORY_LOCATIONS, any_source)


def test_subsequent_load_does_not_restore_archived_facts(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    commands.full(
        spark, write_source(tmp_path / "old", SINGLE_SALE_TABLES), warehouse_dir
    )
    for fact in (FACT_SALES, FACT_RETURN):
        archive.retire_months(
            spark, warehouse_dir, fact.name, date(2025, 2, 1), confirm=True
        )
    updated_tables = SINGLE_SALE_TABLES | {
        LINE: [*SINGLE_SALE_TABLES[LINE], LATE_ARRIVING_LINE]
    }
    commands.full(spark, write_source(tmp_path / "new", updated_tables), warehouse_dir)
    assert collect_sorted_rows(
        Store(spark, warehouse_dir).read(FACT_SALES), "product_id"
    ) == [("P2",)]
    assert Store(spark, warehouse_dir).read(FACT_RETURN).isEmpty()
