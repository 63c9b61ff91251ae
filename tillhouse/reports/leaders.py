"""Top customers and products, and their share of sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, struct

from tillhouse.functions.masking import mask_name
from tillhouse.functions.money import percent, total
from tillhouse.operators.frames import explode_variants
from tillhouse.operators.ranking import argmax_label, top_n
from tillhouse.plans import measures as m
from tillhouse.plans.mart import Location, open_mart
from tillhouse.sources.scratch import Scratch


def yearly_leaders(spark: SparkSession, location: Location) -> DataFrame:
    """Return each year's top customer and top product, with their share of that year's sales."""
    sales = open_mart(spark, location).sales("customer_id", "product_name")
    candidates = explode_variants(
        [
            {"leader_type": "customer", "leader": col("customer_id")},
            {"leader_type": "product", "leader": col("product_name")},
        ]
    )
    return (
        sales.select("year", "sales", candidates)
        .groupBy("year", "leader_type", "leader")
        .agg(m.total_sales())
        .groupBy("year", "leader_type")
        .agg(
            argmax_label("leader", "total_sales").alias("leader"),
            F.max("total_sales").alias("leader_sales"),
            total("total_sales").alias("year_sales"),
        )
        .withColumn("share_pct", percent(col("leader_sales"), col("year_sales")))
    )


def top_customers_masked(
    spark: SparkSession, location: Location, count: int = 5
) -> DataFrame:
    """The biggest customers as a store manager may see them, with their preferred category."""
    mart = open_mart(spark, location)
    # Both the ranking and the grand total read these rows, so materialize them to avoid a second scan.
    # The saved data outlives the job, so it excludes customer names.
    customer_totals = Scratch(spark).save(
        mart.customer_totals("category_name")
        .groupBy("customer_id")
        .agg(
            m.total_sales(),
            argmax_label("category_name", "sales").alias("preferred_category"),
        )
    )
    grand_total = customer_totals.agg(total("total_sales")).scalar()
    top_customers = top_n(customer_totals, count, desc("total_sales"), "customer_id")
    return top_customers.join(mart.customers(), "customer_id").select(
        "position",
        "customer_id",
        mask_name(col("customer_name")).alias("customer_name"),
        "region",
        "total_sales",
        percent(col("total_sales"), grand_total).alias("share_pct"),
        "preferred_category",
    )


def top_customer_mix(spark: SparkSession, location: Location) -> DataFrame:
    """Break down the top customer's sales by category and subcategory.

    Every customer's product mix, at most one entry per subcategory, is collected in the same pass
    that finds the top customer, so the sales are scanned once.
    """
    category_columns = ("category_name", "subcategory_name")
    top_customer = (
        open_mart(spark, location)
        .sales("customer_id", *category_columns)
        .groupBy("customer_id", *category_columns)
        .agg(m.total_sales())
        .groupBy("customer_id")
        .agg(
            total("total_sales").alias("spent"),
            collect_list(struct(*category_columns, "total_sales")).alias("mix"),
        )
        .orderBy(desc("spent"), "customer_id")
        .limit(1)
    )
    category_total = F.sum("total_sales").over(Window.partitionBy("category_name"))
    return top_customer.select("customer_id", "spent", inline("mix")).select(
        *category_columns,
        "customer_id",
        "total_sales",
        percent(category_total, col("spent")).alias("category_share_pct"),
    )
