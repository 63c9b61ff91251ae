"""Dashboard KPIs and lists.

The store manager's dashboard reads the sales mart. The sales associate's reads the raw order
system, including orphaned records, so those reports take a source directory instead of a warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from tillhouse.clock import SNAPSHOT_TIME
from tillhouse.functions.money import TOTAL_TYPE, percent, ratio, total
from tillhouse.functions.text import truncate_with_ellipsis
from tillhouse.operators.frames import combine_aggregates
from tillhouse.operators.joins import found_in, lookup
from tillhouse.operators.ranking import top_n
from tillhouse.plans import measures as m
from tillhouse.plans.mart import Location, open_mart
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CUSTOMER, LINE, ORDER, RETURN
from tillhouse.sources.scratch import Scratch

CARD_WIDTH = 15


def manager_dashboard(spark: SparkSession, location: Location) -> DataFrame:
    """The store manager's headline figures: sales, return rate, top product and active regions.

    The return rate is the number of returns per 100 sales. Each region counts as one active store.
    One pass over the sales is grouped in two ways: by product, and by returned order.
    """
    mart = open_mart(spark, location)
    order_keys = ["returned_order", "order_returns"]
    is_product_group = grouping("product_name") == 0
    grouped_totals = (
        mart.product_totals(*order_keys)
        .groupingSets([["product_name"], order_keys], "product_name", *order_keys)
        .agg(
            when(is_product_group, total("sales")).alias("total_sales"),
            when(is_product_group, F.sum("lines")).alias("sale_count"),
        )
    )
    sort_key = when(
        isnotnull("sale_count"), struct(-col("total_sales"), "product_name")
    )
    metrics = combine_aggregates(
        grouped_totals.agg(
            total("total_sales").alias("total_sales"),
            F.sum("sale_count").alias("sale_count"),
            coalesce(F.min(sort_key).product_name, lit("N/A")).alias("top_product"),
            F.max("total_sales").alias("top_product_sales"),
            F.sum("order_returns").alias("returns"),
        ),
        mart.customers().agg(count_distinct("region").alias("active_stores")),
    )
    return metrics.select(
        zeroifnull("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
        zeroifnull(percent(col("returns"), col("sale_count"))).alias("return_rate_pct"),
        "top_product",
        truncate_with_ellipsis(col("top_product"), CARD_WIDTH).alias(
            "top_product_label"
        ),
        zeroifnull("top_product_sales").cast(TOTAL_TYPE).alias("top_product_sales"),
        "active_stores",
    )


def associate_dashboard(
    spark: SparkSession, source_dir: str, today: date = SNAPSHOT_TIME.date()
) -> DataFrame:
    """Compute the sales associate's KPIs. The return rate is returned orders per 100 orders."""
    source = OrderSystem(spark, source_dir)
    is_current_month = trunc("order_date", "month") == lit(today.replace(day=1))
    metrics = combine_aggregates(
        source.read(ORDER).agg(
            F.count("*").alias("orders"),
            count_if(is_current_month).alias("orders_this_month"),
        ),
        source.read(RETURN).agg(
            F.count("*").alias("total_returns"),
            count_distinct("order_id").alias("returned"),
        ),
        source.read(LINE).agg(
            ratio(F.sum("sales"), F.count("sales")).alias("avg_line_value")
        ),
    )
    return metrics.select(
        "orders_this_month",
        "total_returns",
        zeroifnull("avg_line_value").alias("avg_line_value"),
        percent(col("returned"), greatest("orders", lit(1))).alias("return_rate_pct"),
    )


def recent_orders(spark: SparkSession, source_dir: str, count: int = 15) -> DataFrame:
    """Return the latest orders of known customers, each with the total of all its lines.

    The orders are selected first, so only their lines are aggregated and no line is shuffled.
    """
    source = OrderSystem(spark, source_dir)
    orders = _orders_with_customer_name(source)
    latest_orders = Scratch(spark).save(
        top_n(orders, count, desc("order_date"), "order_id")
    )
    lines = found_in(source.read(LINE), latest_orders, "order_id")
    return latest_orders.join(
        lines.groupBy("order_id").agg(m.total_sales()), "order_id", "left"
    ).select(
        "order_id",
        "position",
        "customer_name",
        "order_date",
        zeroifnull("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
    )


def recent_returns(spark: SparkSession, source_dir: str, count: int = 15) -> DataFrame:
    """List the returns with the highest ids, with the customer who placed each order."""
    source = OrderSystem(spark, source_dir)
    returns = lookup(
        source.read(RETURN), _orders_with_customer_name(source), "order_id"
    )
    return top_n(returns, count, desc("return_id")).select(
        "return_id",
        "position",
        "order_id",
        "customer_name",
        "return_status",
        "return_region",
    )


def orders_returns_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders and their returns by order year."""
    source = OrderSystem(spark, source_dir)
    return_counts = (
        source.read(RETURN).groupBy("order_id").agg(F.count("*").alias("returns"))
    )
    return (
        source.read(ORDER)
        .join(return_counts, "order_id", "left")
        .groupBy(year("order_date").alias("year"))
        .agg(
            F.count("*").alias("order_count"),
            zeroifnull(F.sum("returns")).alias("return_count"),
        )
    )


def _orders_with_customer_name(source: OrderSystem) -> DataFrame:
    orders = source.read(ORDER).select("order_id", "order_date", "customer_id")
    customer_names = source.read(CUSTOMER).select("customer_id", "customer_name")
    return lookup(orders, customer_names, "customer_id")
