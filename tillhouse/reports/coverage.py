"""Data coverage reports: totals, date ranges and available dimension values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, datediff, lit

from tillhouse.operators.frames import (
    create_literal_df,
    explode_variants,
    combine_aggregates,
    union_by_name,
)
from tillhouse.plans import measures as m
from tillhouse.plans.mart import Location, open_mart

# Years explicitly referenced by the stored questions.
ASKED_YEARS = (2014, 2020, 2025)


def sales_totals(spark: SparkSession, location: Location) -> DataFrame:
    """Return total revenue, sale count, average sale value and the date range covered."""
    sales = open_mart(spark, location).sales()
    daily_totals = sales.groupBy("ship_date").agg(
        F.sum("sales").alias("sales"), F.sum("lines").alias("lines")
    )
    return daily_totals.agg(
        m.total_sales(),
        m.sale_count(),
        m.mean_per_sale("sales", "avg_sale"),
        F.min("ship_date").alias("earliest_date"),
        F.max("ship_date").alias("latest_date"),
        count("*").alias("days_with_data"),
        datediff(F.max("ship_date"), F.min("ship_date")).alias("days_of_data"),
    )


def year_coverage(
    spark: SparkSession, location: Location, asked_years: Sequence[int] = ASKED_YEARS
) -> DataFrame:
    """Return sales and date range per year, including any ``asked_years`` that have no sales."""
    sales = open_mart(spark, location).sales()
    placeholders = create_literal_df(
        spark, [{"year": year} for year in asked_years], "year int"
    )
    return (
        union_by_name([sales, placeholders])
        .groupBy("year")
        .agg(
            m.sale_count(),
            F.min("ship_date").alias("first_date"),
            F.max("ship_date").alias("last_date"),
            m.total_sales(),
            m.total_units(),
        )
    )


def warehouse_overview(spark: SparkSession, location: Location) -> DataFrame:
    """Summarize the warehouse contents, with one row per metric.

    'Total' customers and products count those with a sale; 'Unique' counts all dimension rows.
    """
    mart = open_mart(spark, location)
    first_date = F.min("ship_date").cast("string")
    last_date = F.max("ship_date").cast("string")
    metrics = combine_aggregates(
        mart.sales().agg(
            count("*").alias("Sales Records"),
            count_distinct(mart.customer_key).alias("Total Customers"),
            count_distinct(mart.product_key).alias("Total Products"),
            concat(first_date, lit(" to "), last_date).alias("Date Range"),
        ),
        mart.return_facts().agg(count("*").alias("Return Records")),
        mart.customers().agg(count("*").alias("Unique Customers")),
        mart.products().agg(count("*").alias("Unique Products")),
    )
    return metrics.select(
        explode_variants(
            {"metric": name, "metric_value": col(name).cast("string")}
            for name in metrics.columns
        )
    )


def dimension_values(spark: SparkSession, location: Location) -> DataFrame:
    """Return the distinct product categories and customer regions."""
    mart = open_mart(spark, location)
    dimension_dfs = {
        "category": mart.products("category_name").select("category_name"),
        "region": mart.customers().select("region"),
    }
    return union_by_name(
        df.toDF("member").select(lit(dimension).alias("dimension"), "member")
        for dimension, df in dimension_dfs.items()
    ).distinct()
