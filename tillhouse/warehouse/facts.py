"""Build the rows that a load writes to the fact tables or their quarantine tables.

Both functions resolve foreign keys against the current parent rows, compare the result with the
existing rows, and keep only changes. ``reason`` names the missing parent and is null for valid rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, max_by, struct, when

from tillhouse.functions.dates import date_key
from tillhouse.operators.joins import lookup, shuffled
from tillhouse.sources.schemas import LINE, RETURN
from tillhouse.sources.store import STORED_IN
from tillhouse.warehouse.schema import AUDIT_COLUMNS, HELD_RETURNS, VERSION_COLUMNS


class ParentLookups(NamedTuple):
    """The current orders and returns, and the surrogate keys of customers and products by id."""

    orders: DataFrame
    returns: DataFrame
    customer_keys: DataFrame
    product_keys: DataFrame


def changed_sales(
    incoming_df: DataFrame, existing_df: DataFrame, parents: ParentLookups
) -> DataFrame:
    """Return the order lines that are new, have a newer version, or whose parent lookups changed.

    An existing line keeps its ``sales_key`` and ``created_at``, even when it moves into or out of
    quarantine. For a new line both are null.
    """
    join_keys = list(LINE.key)
    # The version columns come first, so the greater of two structs is the newer line.
    line_struct = struct(
        *VERSION_COLUMNS,
        *(name for name in LINE.business_columns if name not in join_keys)
    )
    lookup_struct = struct(
        "customer_key", "product_key", "return_key", "order_priority", "reason"
    )
    preserved_columns = ("sales_key", "created_at", STORED_IN)
    lines_df = (
        existing_df.select(
            *join_keys,
            *preserved_columns,
            line_struct.alias("old"),
            lookup_struct.alias("old_links")
        )
        .join(
            incoming_df.select(*join_keys, line_struct.alias("new")), join_keys, "full"
        )
        .withColumn("new", greatest("old", "new"))
        .withColumn("same_line", col("new").eqNullSafe(col("old")))
        .drop("old")
    )
    reason = (
        when(col("order_key").isNull(), "unknown_order")
        .when(col("customer_key").isNull(), "unknown_customer")
        .when(col("product_key").isNull(), "unknown_product")
    )
    lines_df = lookup(
        lines_df, shuffled(_build_order_lookup(parents)), "order_id", "left"
    )
    is_unchanged = col("same_line") & lookup_struct.eqNullSafe(col("old_links"))
    # Product keys are stable, so unchanged lines that have one can be dropped before the last join.
    lines_df = lines_df.select("*", "old_links.product_key").withColumn(
        "reason", reason
    )
    lines_df = lines_df.filter(isnull("product_key") | ~is_unchanged).drop(
        "product_key", "reason"
    )
    lines_df = lookup(lines_df, parents.product_keys, "product_id", "left").withColumn(
        "reason", reason
    )
    changed_df = (
        lines_df.filter(~is_unchanged)
        .select("*", "new.*")
        .drop("same_line", "old_links", "new")
    )
    return changed_df.withColumn("date_key", date_key("ship_date"))


def changed_return_facts(existing_df: DataFrame, parents: ParentLookups) -> DataFrame:
    """Find the returns that are new, or whose values or foreign keys have changed."""
    orders_df = parents.orders.select(
        "order_id", "order_key", "order_date", "customer_id"
    )
    returns_df = parents.returns.select("return_key", *RETURN.business_columns)
    returns_df = lookup(shuffled(returns_df), orders_df, "order_id", "left")
    returns_df = lookup(
        shuffled(returns_df), parents.customer_keys, "customer_id", "left"
    )
    reason = (
        when(col("order_id").isNull(), "missing_order")
        .when(col("order_key").isNull(), "unknown_order")
        .when(col("customer_key").isNull(), "unknown_customer")
    )
    values_struct = struct(
        *(name for name in HELD_RETURNS.columns if name not in AUDIT_COLUMNS)
    )
    existing_values_df = existing_df.select(
        "return_key", "created_at", STORED_IN, values_struct.alias("old")
    )
    return (
        returns_df.withColumns({"date_key": date_key("order_date"), "reason": reason})
        .join(shuffled(existing_values_df), "return_key", "left")
        .filter(~values_struct.eqNullSafe(col("old")))
        .drop("old", "customer_id")
    )


def _build_order_lookup(parents: ParentLookups) -> DataFrame:
    """Build the attributes shared by an order's lines, at order grain to keep the joins small."""
    latest_return_key = max_by("return_key", struct("tbl_last_dt", "return_id")).alias(
        "return_key"
    )
    latest_returns_df = parents.returns.groupBy("order_id").agg(latest_return_key)
    orders_df = parents.orders.select(
        "order_id", "order_key", "order_priority", "customer_id"
    )
    orders_df = orders_df.join(latest_returns_df, "order_id", "left")
    return lookup(orders_df, parents.customer_keys, "customer_id", "left").drop(
        "customer_id"
    )
