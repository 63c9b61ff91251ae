"""Sync the warehouse from the change stream.

Each micro-batch runs as a regular logged load. Loads keep the latest version of every row, so the
result is independent of batch boundaries, arrival order and replays after a restart.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.plans import measures as m
from tillhouse.plans.mart import StarMart
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CUSTOMER, SOURCE_TABLES, Table
from tillhouse.sources.scratch import new_output_path
from tillhouse.sources.store import Store
from tillhouse.streaming.feed import Feed, consume_feed
from tillhouse.warehouse.change_feed import select_table_changes
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.jobs import CUSTOMER_DETAILS
from tillhouse.warehouse.load import run_load
from tillhouse.warehouse.run_log import get_unloaded_tables
from tillhouse.warehouse.schema import DIM_CUSTOMER, FACT_SALES, VERSION_COLUMNS


def stream_upsert_dim_customer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Upsert streamed changes into the customer dimension and return it with version columns."""
    warehouse = _sync_from_feed(
        spark, source_dir, warehouse_dir, feed, [CUSTOMER], DIM_CUSTOMER
    )
    customers_df = warehouse.read(DIM_CUSTOMER)
    return customers_df.select(
        "customer_id", "customer_key", *CUSTOMER_DETAILS, *VERSION_COLUMNS
    )


def stream_warehouse_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Sync the whole star schema and return its sales by region and month.

    A corrected sale moves to its new month or region. A line that arrives before its order or
    product is included starting with the batch in which that parent arrives.
    """
    warehouse = _sync_from_feed(
        spark, source_dir, warehouse_dir, feed, SOURCE_TABLES, FACT_SALES
    )
    return (
        StarMart(warehouse)
        .sales("region")
        .groupBy("region", "year", "month")
        .agg(
            m.sale_count(),
            m.total_sales(),
            m.total_profit(),
            count("return_key").alias("returned_sales"),
        )
    )


def _sync_from_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    feed: Feed | None,
    tables: Sequence[Table],
    target: Table,
) -> Store:
    """Run an initial load of any unloaded source tables, then apply changes to all ``tables``."""
    source = OrderSystem(spark, source_dir)
    warehouse_dir = warehouse_dir or new_output_path(spark, "warehouse")
    if unloaded_tables := get_unloaded_tables(Store(spark, warehouse_dir), tables):
        run_load(Inputs(source, unloaded_tables), warehouse_dir)

    def load_batch(batch_df: DataFrame) -> None:
        run_load(
            Inputs(source, tables=(), changes=select_table_changes(tables, batch_df)),
            warehouse_dir,
        )

    consume_feed(
        spark, source_dir, feed, f"{warehouse_dir}/streams/{target.name}", load_batch
    )
    return Store(spark, warehouse_dir)
