"""Validate that ids exist and look up their attributes, using 'N/A' for unknown values.

The ``check_*_ids`` functions accept any DataFrame of distinct ids. The ``validate_*`` jobs run
these checks on every id referenced in the order system.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import with_match_flag, lookup
from tillhouse.plans.hierarchy import join_product_hierarchy
from tillhouse.sources.order_system import OrderSystem, TableReader
from tillhouse.sources.schemas import (
    CATEGORY,
    CHANGES,
    CUSTOMER,
    FORMS,
    LINE,
    ORDER,
    PRODUCT,
    RETURN,
    SUBCATEGORY,
)
from tillhouse.warehouse.change_feed import changed_rows

VALID = "Valid"
UNKNOWN = "N/A"


def check_customer_ids(ids: DataFrame, source: TableReader) -> DataFrame:
    """Check that each ``customer_id`` exists and add its name and segment."""
    results = _verdicts(
        ids, source.read(CUSTOMER), "customer_id", "customer_name", "segment_name"
    )
    return results.withColumn(
        "message", _when_not_found("Customer not found").otherwise(VALID)
    )


def check_product_ids(ids: DataFrame, source: TableReader) -> DataFrame:
    """Check that each ``product_id`` exists and add the hierarchy levels that can be resolved."""
    products = join_product_hierarchy(
        source.read(PRODUCT), source.read(SUBCATEGORY), source.read(CATEGORY)
    )
    detail_cols = ("product_name", "subcategory_name", "category_name")
    results = _verdicts(ids, products, "product_id", *detail_cols)
    return results.withColumn(
        "message", _when_not_found("Product not found").otherwise(VALID)
    )


def check_order_ids(ids: DataFrame, source: TableReader) -> DataFrame:
    """Check that each ``order_id`` exists and add its customer and line count."""
    line_counts = (
        source.read(LINE).groupBy("order_id").agg(count("*").alias("product_count"))
    )
    return _check_counted_order_ids(
        ids.join(line_counts, "order_id", "left").fillna({"product_count": 0}), source
    )


def check_return_ids(ids: DataFrame, source: TableReader) -> DataFrame:
    """Check that each ``return_id`` exists. A bad order id affects ``message``, not ``is_valid``."""
    returns = with_match_flag(
        source.read(RETURN), source.read(ORDER), "order_id", "order_known"
    )
    order_message = (
        when(col("order_id").isNull(), "Order reference missing")
        .when(~col("order_known"), "Referenced order not found")
        .otherwise(VALID)
    )
    detail_cols = ("order_id", "return_status", "return_region", "message")
    results = _verdicts(
        ids, returns.withColumn("message", order_message), "return_id", *detail_cols
    )
    message = _when_not_found("Return not found").otherwise(col("message"))
    return results.withColumn("message", message)


def validate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every customer id referenced by an order."""
    source = OrderSystem(spark, source_dir)
    return check_customer_ids(_distinct_ids("customer_id", source.read(ORDER)), source)


def validate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every product id referenced by an order line."""
    source = OrderSystem(spark, source_dir)
    return check_product_ids(_distinct_ids("product_id", source.read(LINE)), source)


def validate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every order id referenced by a line, return or form.

    A single aggregation deduplicates the ids and counts their lines, so lines are scanned once.
    """
    source = OrderSystem(spark, source_dir)
    order_refs = union_by_name(
        source.read(table).select("order_id", lit(table is LINE).alias("is_line"))
        for table in (LINE, RETURN, FORMS)
    )
    ids = (
        order_refs.dropna()
        .groupBy("order_id")
        .agg(count_if("is_line").alias("product_count"))
    )
    return _check_counted_order_ids(ids, source)


def validate_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every return id in the source or change feed against the source tables only."""
    source = OrderSystem(spark, source_dir)
    ids = _distinct_ids(
        "return_id", source.read(RETURN), changed_rows(source.read(CHANGES), RETURN)
    )
    return check_return_ids(ids, source)


def _distinct_ids(column: str, *dfs: DataFrame) -> DataFrame:
    return union_by_name(df.select(column) for df in dfs).dropna().distinct()


def _verdicts(
    ids: DataFrame, reference_df: DataFrame, key: str, *detail_cols: str
) -> DataFrame:
    """Look up each id, returning ``is_valid`` and ``detail_cols`` before its other columns."""
    lookup_df = reference_df.select(key, lit(True).alias("is_valid"), *detail_cols)
    results = ids.join(lookup_df, key, "left").select(
        *lookup_df.columns, *ids.drop(key).columns
    )
    return results.fillna({"is_valid": False, **dict.fromkeys(detail_cols, UNKNOWN)})


def _check_counted_order_ids(
    ids_with_counts: DataFrame, source: TableReader
) -> DataFrame:
    customer_names = source.read(CUSTOMER).select("customer_id", "customer_name")
    orders = lookup(source.read(ORDER), customer_names, "customer_id", "left")
    results = _verdicts(
        ids_with_counts, orders, "order_id", "customer_id", "customer_name"
    )
    return results.withColumn(
        "message", _when_not_found("Order not found").otherwise(VALID)
    )


def _when_not_found(message: str) -> Column:
    return when(~col("is_valid"), message)
