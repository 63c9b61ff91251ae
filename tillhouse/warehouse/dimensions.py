"""Build the rows that a load writes to the dimension tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    sequence,
    struct,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.dates import (
    date_key,
    month_name,
    timestamp_ntz_literal,
    weekday_name,
)
from tillhouse.operators.joins import shuffled
from tillhouse.plans.hierarchy import join_product_hierarchy
from tillhouse.sources.schemas import PRODUCT, Table
from tillhouse.sources.store import STORED_IN
from tillhouse.warehouse.run_log import Run
from tillhouse.warehouse.schema import VERSION_COLUMNS

# Start of the date dimension when there are no orders to derive it from.
DEFAULT_FIRST_DAY = date(2020, 1, 1)

_HIERARCHY_COLUMNS = ("subcategory_name", "category_id", "category_name")


def with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add the run's audit columns, preserving any existing ``created_at``."""
    now = timestamp_ntz_literal(run.time)
    created_at = coalesce("created_at", now) if "created_at" in df.columns else now
    run_id = lit(run.id).cast("bigint")
    return df.withColumns(
        {"created_at": created_at, "updated_at": now, "run_id": run_id}
    )


def filter_newer_versions(
    table: Table, incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the incoming rows that have a new key or are newer than the existing version.

    Updates carry the existing surrogate key, ``created_at`` and ``STORED_IN``; for inserts these
    are null. Duplicate and stale versions are dropped, so merge order does not affect the result.
    """
    version = struct(*VERSION_COLUMNS)
    preserved_columns = (table.surrogate_key, "created_at", STORED_IN)
    existing_versions_df = existing_df.select(
        *table.key, *preserved_columns, version.alias("stored")
    )
    joined_df = incoming_df.join(
        shuffled(existing_versions_df), list(table.key), "left"
    )
    return joined_df.filter(col("stored").isNull() | (version > col("stored"))).drop(
        "stored"
    )


def resolve_product_hierarchy(
    upserts_df: DataFrame,
    existing_df: DataFrame,
    subcategories_df: DataFrame,
    categories_df: DataFrame,
) -> DataFrame:
    """Return product upserts with their hierarchy, plus existing rows whose hierarchy changed."""
    hierarchy = struct(*_HIERARCHY_COLUMNS)
    existing_hierarchy_df = existing_df.select(
        *upserts_df.columns, hierarchy.alias("stored")
    )
    hierarchy_changes_df = (
        join_product_hierarchy(existing_hierarchy_df, subcategories_df, categories_df)
        .filter(~hierarchy.eqNullSafe(col("stored")))
        .join(shuffled(upserts_df), list(PRODUCT.key), "left_anti")
    )
    return join_product_hierarchy(
        upserts_df, subcategories_df, categories_df
    ).unionByName(hierarchy_changes_df.drop("stored"))


def build_date_dimension(
    order_dates_df: DataFrame, other_dates_df: DataFrame, today: date
) -> DataFrame:
    """Build one row per day, spanning the dates in two single-column DataFrames.

    If there are no order dates, the range is ``DEFAULT_FIRST_DAY`` to ``today``.
    """
    dates_df = order_dates_df.toDF("day").withColumn("ordered", lit(True))
    dates_df = dates_df.unionByName(
        other_dates_df.toDF("day").withColumn("ordered", lit(False))
    )
    has_orders = bool_or("ordered")
    start_date = when(has_orders, F.min("day")).otherwise(lit(DEFAULT_FIRST_DAY))
    end_date = when(has_orders, F.max("day")).otherwise(lit(today))
    calendar_df = dates_df.agg(sequence(start_date, end_date).alias("days")).select(
        explode("days").alias("day")
    )
    return calendar_df.select(
        date_key("day").alias("date_key"),
        col("day").alias("full_date"),
        year("day").alias("year"),
        quarter("day").alias("quarter"),
        month("day").alias("month"),
        dayofmonth("day").alias("day"),
        weekofyear("day").alias("week"),
        month_name("day").alias("month_name"),
        weekday_name("day").alias("day_of_week"),
    )
