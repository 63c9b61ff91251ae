"""Sales trend reports, based on ship date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_distinct,
    dayofmonth,
    month,
)

from tillhouse.functions.dates import iso_weekday
from tillhouse.functions.money import TOTAL_TYPE, rounded_percent
from tillhouse.operators.frames import explode_variants
from tillhouse.plans import measures as m
from tillhouse.plans.mart import AMOUNT_COLUMNS, Location, open_mart


def daily_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Return daily sales and profit, omitting days without sales."""
    sales = open_mart(spark, location).sales()
    return sales.groupBy(col("ship_date").alias("full_date")).agg(
        m.sale_count(), m.total_sales(), m.total_profit()
    )


def monthly_trend(spark: SparkSession, location: Location) -> DataFrame:
    """Return distinct customer count, sales, units, profit and margin by month."""
    mart = open_mart(spark, location)
    return (
        mart.sales()
        .groupBy("year", "month")
        .agg(
            count_distinct(mart.customer_key).alias("unique_customers"),
            m.sale_count(),
            m.total_sales(),
            m.total_units(),
            m.total_profit(),
            m.mean_per_sale("sales", "avg_sale"),
            m.profit_margin_pct(),
        )
    )


def calendar_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Return sales by weekday (Monday = 1), by day of month and by month, across all years."""
    sales = open_mart(spark, location).sales()
    exploded = _explode_by_cycle(sales, ("weekday", "day_of_month", "month"))
    return exploded.groupBy("cycle", "slot").agg(
        m.sale_count(), m.total_sales(), m.mean_per_sale("sales", "avg_sale")
    )


def day_region_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Return each region's sales by weekday (Monday = 1) and by day of month."""
    sales = open_mart(spark, location).sales("region")
    exploded = _explode_by_cycle(sales, ("weekday", "day_of_month"), "region")
    return exploded.groupBy("cycle", "slot", "region").agg(
        m.sale_count(),
        m.total_sales(),
        m.total_units(),
        m.total_profit(),
        m.rounded_mean_per_sale("sales", "avg_sale"),
    )


def _explode_by_cycle(
    sales: DataFrame, cycles: tuple[str, ...], *keys: str
) -> DataFrame:
    """Explode daily totals into one row per cycle. Pre-aggregating keeps the explode cheap."""
    slot_exprs: dict[str, Column] = {
        "weekday": iso_weekday("ship_date"),
        "day_of_month": dayofmonth("ship_date"),
        "month": month("ship_date"),
    }
    agg_exprs = [F.sum(name).alias(name) for name in (*AMOUNT_COLUMNS, "lines")]
    daily_totals = sales.groupBy("ship_date", *keys).agg(*agg_exprs)
    return daily_totals.select(
        "*",
        explode_variants({"cycle": name, "slot": slot_exprs[name]} for name in cycles),
    )


def region_profit_growth(spark: SparkSession, location: Location) -> DataFrame:
    """Return month-over-month profit growth by region.

    Growth is null if the previous calendar month has no sales; an earlier month is never used.
    """
    sales = open_mart(spark, location).sales("region")
    monthly_profit = sales.groupBy("region", "year", "month").agg(m.total_profit())
    month_index = col("year") * 12 + col("month")
    prev_month_window = (
        Window.partitionBy("region").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        monthly_profit.withColumn(
            "previous_profit", F.max("total_profit").over(prev_month_window)
        )
        .withColumn(
            "growth", (col("total_profit") - col("previous_profit")).cast(TOTAL_TYPE)
        )
        .withColumn(
            "growth_pct", rounded_percent(col("growth"), F.abs("previous_profit"))
        )
    )


def approx_unique_customers(
    spark: SparkSession, location: Location, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct customers and products by region and month, with exact sales totals.

    Only fixed-size HyperLogLog++ sketches are shuffled, whereas exact counts shuffle every ID.
    ``relative_error`` is the maximum relative standard deviation. The estimates do not depend on
    row order.
    """
    mart = open_mart(spark, location)
    return (
        mart.sales("region")
        .groupBy("region", "year", "month")
        .agg(
            m.sale_count(),
            m.total_sales(),
            approx_count_distinct(mart.customer_key, relative_error).alias(
                "approx_customers"
            ),
            approx_count_distinct(mart.product_key, relative_error).alias(
                "approx_products"
            ),
        )
    )
