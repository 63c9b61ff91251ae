"""Order return reports. A return applies to every sale in its order, regardless of return status.

Returns are pre-aggregated per order before joining to sales, which avoids many-to-many fan-out
for orders with multiple lines and multiple returns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, when, zeroifnull

from tillhouse.functions.money import rounded_percent, total
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n
from tillhouse.plans import measures as m
from tillhouse.plans.mart import Location, Mart, open_mart

PRODUCT_GROUP = ("product_name", "category_name")


def return_rate_by_region(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the percentage of sales returned in each customer region."""
    sales = open_mart(spark, location).customer_totals("order_returns")
    return sales.groupBy("region").agg(
        m.sale_count(), m.returned_sales(), m.return_rate_pct()
    )


def return_rate_by_category(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the percentage of sales returned in each product category."""
    sales = open_mart(spark, location).product_totals("category_name", "order_returns")
    return sales.groupBy("category_name").agg(
        m.sale_count(), m.returned_sales(), m.return_rate_pct()
    )


def returns_by_status(spark: SparkSession, location: Location) -> DataFrame:
    """Compute return counts and returned value by status, counting each order once per status."""
    orders = _returned_orders(open_mart(spark, location), "return_status")
    return orders.groupBy("return_status").agg(
        F.sum("returns").alias("return_count"),
        F.count("*").alias("related_orders"),
        total("sales").alias("returned_value"),
    )


def returns_by_status_region(spark: SparkSession, location: Location) -> DataFrame:
    """Compute return counts, affected customers and lost profit by status and return region."""
    mart = open_mart(spark, location)
    orders = _returned_orders(mart, "return_status", "return_region")
    return orders.groupBy("return_status", "return_region").agg(
        F.sum("returns").alias("return_count"),
        count_distinct(mart.customer_key).alias("affected_customers"),
        total("sales").alias("returned_value"),
        total("profit").alias("lost_profit"),
    )


def most_returned_products(
    spark: SparkSession, location: Location, count: int = 10
) -> DataFrame:
    """Find the top ``count`` products by number of returns."""
    sales = open_mart(spark, location).returned_sales(*PRODUCT_GROUP)
    products = (
        _totals_per_returned_order(sales)
        .groupBy(*PRODUCT_GROUP)
        .agg(
            F.sum("order_returns").alias("return_count"),
            F.count("*").alias("related_orders"),
            total("sales").alias("returned_value"),
        )
    )
    return top_n(products, count, desc("return_count"), *PRODUCT_GROUP)


def product_return_risk(spark: SparkSession, location: Location) -> DataFrame:
    """Compute revenue, profit and return metrics to identify underperforming products.

    ``return_rate_pct`` counts each returned sale only once; ``returns_per_100_sales``
    counts every return and may exceed 100.
    """
    sales = open_mart(spark, location).sales(*PRODUCT_GROUP, "order_returns")
    return_count = zeroifnull(F.sum("order_returns"))
    return (
        _totals_per_returned_order(sales)
        .groupBy(*PRODUCT_GROUP)
        .agg(
            m.sale_count(),
            m.returned_sales(),
            m.return_rate_pct(),
            return_count.alias("return_count"),
            rounded_percent(return_count, F.sum("lines")).alias(
                "returns_per_100_sales"
            ),
            m.total_sales(),
            m.total_profit(),
        )
    )


def returns_by_product_status(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate returns by product and status, counting each sale once per return."""
    mart = open_mart(spark, location)
    return_counts = _count_returns(mart, "return_status")
    return (
        lookup(mart.returned_sales(*PRODUCT_GROUP), return_counts, "order_id")
        .groupBy(*PRODUCT_GROUP, "return_status")
        .agg(
            F.sum("returns").alias("return_count"),
            total(col("sales") * col("returns")).alias("returned_value"),
        )
    )


def _count_returns(mart: Mart, *keys: str) -> DataFrame:
    return mart.returns().groupBy("order_id", *keys).agg(F.count("*").alias("returns"))


def _returned_orders(mart: Mart, *keys: str) -> DataFrame:
    """Join return counts per order and ``keys`` to order totals, for orders with sales."""
    order_totals = (
        mart.returned_sales()
        .groupBy("order_id", mart.customer_key)
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    )
    return lookup(_count_returns(mart, *keys), order_totals, "order_id")


def _totals_per_returned_order(sales: DataFrame) -> DataFrame:
    """Aggregate by product and returned order, with one row per product for all other orders.

    This avoids double-counting an order's returns when two of its products have the same name.
    """
    returned_order_id = when(col("order_returns").isNotNull(), col("order_id"))
    agg_exprs = [F.sum(name).alias(name) for name in ("lines", "sales", "profit")]
    return sales.groupBy(*PRODUCT_GROUP, returned_order_id, "order_returns").agg(
        *agg_exprs
    )
