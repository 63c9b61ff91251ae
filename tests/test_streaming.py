"""Tests that streaming results are independent of batching, ordering, replays and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    read_source_rows,
    write_rows,
)
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CHANGES
from tillhouse.sources.store import Store
from tillhouse.streaming import landing, sql, sync
from tillhouse.streaming.feed import REPLAY_BATCHES, Feed
from tillhouse.warehouse.change_feed import skipped_changes
from tillhouse.warehouse.jobs import load_fact_return
from tillhouse.warehouse.monitoring import etl_status
from tillhouse.warehouse.schema import RUN_LOG, SKIPPED_CHANGES


def test_landed_changes_match_sql(spark, any_source):
    landed_df = landing.stream_cdc_extract(spark, any_source)
    assert_matches_sql(landed_df, sql.LANDED_CHANGES, any_source)


def test_running_stream_ingests_new_files(spark, awkward, tmp_path):
    changes = read_source_rows(awkward, CHANGES)
    target_dir = str(tmp_path / "landing")
    (tmp_path / "feed").mkdir()
    feed = Feed(str(tmp_path / "feed"), interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            landing.stream_cdc_extract, spark, awkward, target_dir, feed
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for part in range(2):
                write_rows(tmp_path / "next.parquet", CHANGES, changes[part::2])
                (tmp_path / "next.parquet").rename(
                    tmp_path / "feed" / f"{part}.parquet"
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), sql.LANDED_CHANGES, awkward)


def test_customer_dimension_matches_sql_with_sequential_keys(spark, any_source):
    customers_df = sync.stream_upsert_dim_customer(spark, any_source)
    without_keys_df = customers_df.drop("customer_key")
    assert_matches_sql(without_keys_df, sql.CURRENT_CUSTOMERS_WITHOUT_KEYS, any_source)
    surrogate_keys = sorted(row.customer_key for row in customers_df.collect())
    assert surrogate_keys == list(range(1, len(surrogate_keys) + 1))


def test_warehouse_sync_end_to_end(spark, shop, tmp_path):
    monthly_sales_df = sync.stream_warehouse_sync(spark, shop, str(tmp_path))
    assert_matches_sql(monthly_sales_df, sql.SYNCED_MONTHLY_SALES, shop)
    warehouse = Store(spark, str(tmp_path))
    assert collect_sorted_rows(warehouse.read(RUN_LOG), "status") == [("SUCCESS",)] * (
        1 + REPLAY_BATCHES
    )
    skipped_df = skipped_changes(OrderSystem(spark, shop).read(CHANGES))
    assert collect_sorted_rows(warehouse.read(SKIPPED_CHANGES)) == collect_sorted_rows(
        skipped_df
    )


def test_sync_completes_partial_load_before_streaming(spark, awkward, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    write_rows(
        tmp_path / "feed" / "all.parquet", CHANGES, read_source_rows(awkward, CHANGES)
    )
    load_fact_return(spark, awkward, warehouse_dir, passes=1)
    assert etl_status(spark, warehouse_dir).first().next_load_mode == "FULL"
    monthly_sales_df = sync.stream_warehouse_sync(
        spark, awkward, warehouse_dir, Feed(str(tmp_path / "feed"))
    )
    assert_matches_sql(monthly_sales_df, sql.SYNCED_MONTHLY_SALES, awkward)
    assert etl_status(spark, warehouse_dir).first().next_load_mode == "INCREMENTAL"


@pytest.mark.parametrize(
    ("module", "step", "job", "statement"),
    [
        (landing, "land", landing.stream_cdc_extract, "LANDED_CHANGES"),
        (sync, "run_load", sync.stream_warehouse_sync, "SYNCED_MONTHLY_SALES"),
    ],
)
def test_out_of_order_stream_recovers_from_failure_before_checkpoint(
    spark, awkward, tmp_path, monkeypatch, module, step, job, statement
):
    changes = read_source_rows(awkward, CHANGES)
    random.Random(1).shuffle(changes)
    for part in range(3):
        write_rows(tmp_path / "feed" / f"{part}.parquet", CHANGES, changes[part::3])
    feed = Feed(str(tmp_path / "feed"), files_per_batch=1)
    target_dir = str(tmp_path / "target")

    original_step, calls = getattr(module, step), []

    def fail_after_second_call(*args):
        calls.append(original_step(*args))
        if len(calls) == 2:
            raise OSError("stopped before the checkpoint was written")

    monkeypatch.setattr(module, step, fail_after_second_call)
    with pytest.raises(StreamingQueryException):
        job(spark, awkward, target_dir, feed)
    assert_matches_sql(
        job(spark, awkward, target_dir, feed), getattr(sql, statement), awkward
    )
