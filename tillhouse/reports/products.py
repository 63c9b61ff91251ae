"""Product sales reports. Products with the same name are aggregated together."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, when

from tillhouse.functions.money import TOTAL_TYPE, rounded_ratio, total
from tillhouse.operators.ranking import top_n, top_n_per_group
from tillhouse.plans import measures as m
from tillhouse.plans.mart import Location, open_mart


def _group_products_by(
    spark: SparkSession, location: Location, *attributes: str
) -> GroupedData:
    return open_mart(spark, location).product_totals(*attributes).groupBy(*attributes)


def category_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Return sales, units and average unit price by product category."""
    return _group_products_by(spark, location, "category_name").agg(
        m.sale_count(),
        m.total_sales(),
        m.total_units(),
        m.mean_per_sale("quantity", "avg_units"),
        rounded_ratio(total("sales"), F.sum("quantity")).alias("avg_price_per_unit"),
    )


def subcategory_margin(spark: SparkSession, location: Location) -> DataFrame:
    """Return profit margin by subcategory name, aggregated across categories."""
    return _group_products_by(spark, location, "subcategory_name").agg(
        m.total_sales(), m.total_profit(), m.profit_margin_pct()
    )


def subcategory_profit(spark: SparkSession, location: Location) -> DataFrame:
    """Return units, revenue and profit by category and subcategory."""
    return _group_products_by(spark, location, "category_name", "subcategory_name").agg(
        m.sale_count(),
        m.total_units(),
        m.total_sales(),
        m.total_profit(),
        m.profit_margin_pct(),
        m.rounded_mean_per_sale("profit", "avg_profit"),
    )


def product_performance(spark: SparkSession, location: Location) -> DataFrame:
    """Return revenue, profit and units for each product with sales."""
    return _group_products_by(spark, location, "product_name").agg(
        m.total_sales(), m.total_profit(), m.total_units()
    )


def top_products(spark: SparkSession, location: Location, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue."""
    products = _group_products_by(spark, location, "product_name", "category_name").agg(
        m.total_sales(), m.total_units(), m.total_profit()
    )
    return top_n(products, count, desc("total_sales"), "product_name", "category_name")


def product_profit_by_region(spark: SparkSession, location: Location) -> DataFrame:
    """Return profit by customer region and product."""
    return _group_products_by(spark, location, "region", "product_name").agg(
        m.total_profit(), m.total_sales(), m.sale_count()
    )


def top_products_per_region(
    spark: SparkSession, location: Location, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by profit in each customer region."""
    products = product_profit_by_region(spark, location)
    ranked = top_n_per_group(
        products, "region", count, desc("total_profit"), "product_name"
    )
    return ranked.select("region", "position", *products.drop("region").columns)


def top_margin_combinations(
    spark: SparkSession, location: Location, count: int = 20
) -> DataFrame:
    """Return the top (category, product, region) groups by margin, regardless of sales volume."""
    keys = ("category_name", "product_name", "region")
    combinations = _group_products_by(spark, location, *keys).agg(
        m.total_sales(), m.total_profit(), m.profit_margin_pct()
    )
    return top_n(combinations, count, desc_nulls_last("profit_margin_pct"), *keys)


def shipping_by_category(spark: SparkSession, location: Location) -> DataFrame:
    """Return shipping costs by category, with profit before and after shipping."""
    return _group_products_by(spark, location, "category_name").agg(
        m.sale_count(),
        m.total_shipping(),
        m.rounded_mean_per_sale("shipping_cost", "avg_shipping"),
        m.total_sales(),
        m.total_profit(),
        (total("profit") - total("shipping_cost"))
        .cast(TOTAL_TYPE)
        .alias("profit_after_shipping"),
    )


def category_drilldown(
    spark: SparkSession, location: Location, category: str = "Technology"
) -> DataFrame:
    """Return revenue, units and margin for each product in ``category``.

    ``order_priority`` is the lexicographic maximum over the product's orders, not the most urgent.
    """
    mart = open_mart(spark, location)
    return (
        mart.narrowed_to(
            mart.products("category_name").filter(col("category_name") == category)
        )
        .product_totals("product_name", "order_priority")
        .groupBy("product_name")
        .agg(
            m.total_sales(),
            m.total_units(),
            m.total_profit(),
            m.profit_margin_pct(places=1),
            F.max("order_priority").alias("order_priority"),
        )
    )


def discount_impact(spark: SparkSession, location: Location) -> DataFrame:
    """Return sales and profit metrics by discount range."""
    discount_pct = col("discount") * 100
    discount_range = (
        when(discount_pct == 0, "No Discount")
        .when(discount_pct < 10, "0-10%")
        .when(discount_pct < 20, "10-20%")
        .otherwise("20%+")
    )
    sales = open_mart(spark, location).sales()
    return sales.groupBy(discount_range.alias("discount_range")).agg(
        m.sale_count(),
        m.mean_per_sale("sales", "avg_sale"),
        m.mean_per_sale("profit", "avg_profit"),
        m.profit_margin_pct(),
    )
