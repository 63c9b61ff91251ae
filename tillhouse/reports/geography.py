"""Sales reports by customer geography."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count_distinct, desc, when

from tillhouse.functions.money import percent, rounded_percent, total
from tillhouse.operators.ranking import top_n
from tillhouse.plans import measures as m
from tillhouse.plans.mart import Location, open_mart

# Case- and accent-insensitive collation. Whitespace is still significant.
FOLDED = "UNICODE_CI_AI"


def _group_customers_by(
    spark: SparkSession, location: Location, *attributes: str
) -> GroupedData:
    return open_mart(spark, location).customer_totals().groupBy(*attributes)


def region_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate sales, unique customers, profit and margin by customer region."""
    return _group_customers_by(spark, location, "region").agg(
        m.sale_count(),
        m.unique_customers(),
        m.total_sales(),
        m.total_profit(),
        m.mean_per_sale("sales", "avg_sale"),
        m.mean_per_sale("profit", "avg_profit"),
        m.profit_margin_pct(),
    )


def country_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate unique customers, sales and units by customer country."""
    return _group_customers_by(spark, location, "country").agg(
        m.unique_customers(),
        m.sale_count(),
        m.total_sales(),
        m.total_units(),
        m.mean_per_sale("sales", "avg_sale"),
    )


def state_region_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate unique customers, sales and margin by state and region.

    States with the same name in a region are combined.
    """
    return _group_customers_by(spark, location, "state", "region").agg(
        m.unique_customers(),
        m.total_sales(),
        m.total_units(),
        m.total_profit(),
        m.profit_margin_pct(),
    )


def region_country_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate sales and profit by region and country."""
    return _group_customers_by(spark, location, "region", "country").agg(
        m.total_sales(), m.total_profit()
    )


def segment_region_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate unique customers, sales and margin by customer segment and region."""
    return _group_customers_by(spark, location, "segment_name", "region").agg(
        m.unique_customers(),
        m.sale_count(),
        m.total_sales(),
        m.total_profit(),
        m.profit_margin_pct(places=1),
    )


def top_cities(spark: SparkSession, location: Location, count: int = 20) -> DataFrame:
    """Return the top ``count`` customer cities by total sales."""
    city_totals = _group_customers_by(spark, location, "city", "country").agg(
        m.unique_customers(),
        m.total_sales(),
        m.total_profit(),
        m.rounded_mean_per_sale("sales", "avg_sale"),
    )
    return top_n(city_totals, count, desc("total_sales"), "city", "country")


def city_sales_folded(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate sales by city, ignoring differences in case and accents.

    Each city is labelled with the spelling that sorts first, and ``spellings`` counts its variants.
    Collation is expensive, so it is applied once per distinct spelling, not once per customer.
    """
    totals_by_spelling = _group_customers_by(spark, location, "city", "country").agg(
        m.unique_customers(), m.total_sales(), m.total_profit()
    )
    collated_keys = {
        f"folded_{name}": collate(name, FOLDED) for name in ("city", "country")
    }
    return (
        totals_by_spelling.withColumns(collated_keys)
        .groupBy(*collated_keys)
        .agg(
            F.min("city").alias("city"),
            F.min("country").alias("country"),
            count_distinct("city").alias("spellings"),
            F.sum("unique_customers").alias("unique_customers"),
            total("total_sales").alias("total_sales"),
            total("total_profit").alias("total_profit"),
        )
        .drop(*collated_keys)
    )


def shipping_by_region(spark: SparkSession, location: Location) -> DataFrame:
    """Compute shipping cost and profit margin net of shipping for each region."""
    sales = total("sales")
    profit = total("profit")
    shipping = total("shipping_cost")
    return _group_customers_by(spark, location, "region").agg(
        m.sale_count(),
        m.total_sales(),
        m.total_shipping(),
        m.total_profit(),
        m.mean_per_sale("profit", "avg_profit"),
        m.rounded_mean_per_sale("shipping_cost", "avg_shipping"),
        rounded_percent(shipping, sales).alias("shipping_pct"),
        rounded_percent(profit - shipping, sales).alias("true_margin_pct"),
    )


def region_drilldown(
    spark: SparkSession, location: Location, region: str = "West"
) -> DataFrame:
    """Break down one region's sales by category and subcategory.

    ``category_share_pct`` is the category's share of the region, and ``region_share_pct`` the
    region's share of all sales. A single scan yields up to two rows per subcategory, inside and
    outside the region, and window functions compute the shares over that small aggregate.
    """
    subcategory_totals = (
        open_mart(spark, location)
        .sales("region", "category_name", "subcategory_name")
        .groupBy(
            (col("region") == region).alias("inside"),
            "category_name",
            "subcategory_name",
        )
        .agg(m.total_sales())
    )
    global_window = Window.partitionBy()
    category_window = Window.partitionBy("category_name")
    region_sum = F.sum(when(col("inside"), col("total_sales")))
    shares = {
        "category_share_pct": percent(
            region_sum.over(category_window), region_sum.over(global_window)
        ),
        "region_share_pct": percent(
            region_sum.over(global_window), F.sum("total_sales").over(global_window)
        ),
    }
    return subcategory_totals.withColumns(shares).filter("inside").drop("inside")
