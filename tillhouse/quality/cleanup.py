"""Delete rows from a working copy of the order system. Each job updates its tables atomically."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import found_in, anti_join
from tillhouse.session import run_concurrently
from tillhouse.sources.order_system import (
    OrderSystem,
    deletions_table,
    open_working_copy,
)
from tillhouse.sources.schemas import LINE, ORDER, RETURN, TRANSACTION_TABLES, Table
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Store
from tillhouse.warehouse.monitoring import count_rows

TRIAL_PREFIX = "TEST-"


def cleanup_orphans(
    spark: SparkSession, source_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Delete lines and returns that reference a missing order, and report deletion counts.

    Returns with a null order id are kept. ``missing_orders`` counts distinct deleted order ids.
    """
    store = open_working_copy(spark, source_dir, copy_dir)
    orders = OrderSystem(spark, store.root).read(ORDER)
    report = _delete_rows(
        store, (LINE, RETURN), lambda keys: anti_join(keys, orders, "order_id")
    )
    return report.withColumnRenamed("order_ids", "missing_orders")


def purge_test_orders(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    prefix: str = TRIAL_PREFIX,
) -> DataFrame:
    """Delete test orders with their lines and returns, and report deletion counts.

    Rows match on an exact order id prefix, whether or not the referenced order exists.
    """
    if not prefix:
        raise ValueError("an empty prefix would delete every order")
    store = open_working_copy(spark, source_dir, copy_dir)
    is_test_order = col("order_id").startswith(prefix)
    report = _delete_rows(
        store, TRANSACTION_TABLES, lambda keys: keys.filter(is_test_order)
    )
    return report.drop("order_ids")


def _delete_rows(
    store: Store, tables: Sequence[Table], filter_keys: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Delete rows whose keys ``filter_keys`` selects, and return row counts before and after.

    Null order ids are skipped. Only keys are read, shuffled and written; other rows are untouched.
    """
    scratch = Scratch(store.spark)
    snapshot = OrderSystem(store.spark, store.root)

    def find_delete_keys(table: Table) -> DataFrame:
        keys = snapshot.read(table).select(*dict.fromkeys([*table.key, "order_id"]))
        return scratch.save(filter_keys(keys.dropna()).hint("rebalance"))

    delete_keys = run_concurrently(
        store.spark, {table: partial(find_delete_keys, table) for table in tables}
    )
    with store.transaction() as transaction:
        for table in tables:
            transaction.append(deletions_table(table), delete_keys[table])
            transaction.delete(
                table, found_in(store.located(table), delete_keys[table], table.key)
            )
    snapshots = {
        "rows_before": snapshot,
        "rows_after": OrderSystem(store.spark, store.root),
    }
    metric_dfs = {
        name: {t: source.read(t) for t in tables} for name, source in snapshots.items()
    }
    metric_dfs["order_ids"] = {
        table: delete_keys[table].select("order_id").distinct() for table in tables
    }

    counts = union_by_name(
        count_rows(dfs).toDF("table_name", name) for name, dfs in metric_dfs.items()
    )
    before, after, order_ids = (F.sum(name).alias(name) for name in metric_dfs)
    deleted = (F.sum("rows_before") - F.sum("rows_after")).alias("deleted_rows")
    return counts.groupBy("table_name").agg(before, deleted, after, order_ids)
