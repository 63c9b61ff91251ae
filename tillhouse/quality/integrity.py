"""Referential integrity and null checks for the order system. Ids must match exactly."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from tillhouse.functions.money import rounded_percent
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import anti_join
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CUSTOMER, LINE, ORDER, PRODUCT, RETURN, Table

ORPHANED = "Orphaned Records"
MISSING_CUSTOMER = "Missing Customer"
NULL_VALUES = "NULL Values"


class ForeignKey(NamedTuple):
    """A constraint that each row of the child table references a row of the parent table."""

    child: Table
    parent: Table
    check_type: str


LINKS = (
    ForeignKey(LINE, ORDER, ORPHANED),
    ForeignKey(RETURN, ORDER, ORPHANED),
    ForeignKey(ORDER, CUSTOMER, MISSING_CUSTOMER),
)


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders with no matching customer."""
    return anti_join(orders, customers, "customer_id")


def incomplete_products(products: DataFrame) -> DataFrame:
    """Return products with a null id, name or subcategory."""
    return products.filter(~_all_not_null(*PRODUCT.business_columns))


def missing_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned lines, returns and orders per missing parent id.

    This is the detail behind :func:`check_data_integrity`; use it when there are too many orphans
    to list in a single field. Returns with no order id are counted under a null id.
    """
    source = OrderSystem(spark, source_dir)
    return union_by_name(
        _find_missing_parent_ids(source, fk).select(
            lit(fk.child.name).alias("table_name"),
            lit(fk.parent.name).alias("parent_table"),
            "parent_id",
            "issue_count",
        )
        for fk in LINKS
    )


def check_data_integrity(
    spark: SparkSession, source_dir: str, list_ids: bool = True
) -> DataFrame:
    """Count orphaned lines and returns, orders without a customer and incomplete products.

    Each check produces a row, even with no issues. For orphan checks, ``order_ids`` concatenates
    all distinct missing order ids, so its size is unbounded. If there could be millions, disable
    ``list_ids`` and use :func:`missing_parents`.
    """
    source = OrderSystem(spark, source_dir)
    checks = []
    for fk in LINKS:
        include_ids = list_ids and fk.parent is ORDER
        ids = (
            array_join(sort_array(collect_list("parent_id")), ", ")
            if include_ids
            else lit("")
        )
        issues = zeroifnull(F.sum("issue_count"))
        checks.append(
            _build_check_result(
                _find_missing_parent_ids(source, fk),
                fk.child,
                fk.check_type,
                issues,
                ids,
            )
        )
    products = incomplete_products(source.read(PRODUCT))
    return union_by_name(
        [
            *checks,
            _build_check_result(products, PRODUCT, NULL_VALUES, count("*"), lit("")),
        ]
    )


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score customers, products, orders and returns by their percentage of valid rows.

    An order is valid if its customer exists. Other rows are valid if their ids and names are
    non-null, so a return that references a missing order is both valid and orphaned.
    """
    source = OrderSystem(spark, source_dir)
    customers = source.read(CUSTOMER)
    orders = source.read(ORDER)
    unit_count = {"row_count": lit(1)}
    never_orphaned = lit(False)
    has_parent = col("found")
    returns = source.read(RETURN).withColumn(
        "filled", _all_not_null("return_id", "order_id")
    )
    entities = {
        CUSTOMER: (
            customers.withColumns(unit_count),
            _all_not_null("customer_id", "customer_name"),
            never_orphaned,
        ),
        PRODUCT: (
            source.read(PRODUCT).withColumns(unit_count),
            _all_not_null(*PRODUCT.business_columns),
            never_orphaned,
        ),
        ORDER: (
            _count_per_parent(orders, customers, "customer_id"),
            has_parent,
            ~has_parent,
        ),
        RETURN: (
            _count_per_parent(returns, orders, "order_id", "filled"),
            col("filled"),
            col("order_id").isNotNull() & ~has_parent,
        ),
    }
    scores = union_by_name(
        df.agg(
            lit(table.name).alias("entity"),
            _count_rows_where(lit(True)).alias("total_count"),
            _count_rows_where(is_valid).alias("valid_count"),
            _count_rows_where(is_orphaned).alias("orphaned_count"),
        )
        for table, (df, is_valid, is_orphaned) in entities.items()
    )
    valid_pct = rounded_percent(col("valid_count"), col("total_count"))
    return scores.withColumn("quality_percentage", valid_pct)


def _all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("row_count"))))


def _count_per_parent(
    children: DataFrame, parents: DataFrame, key: str, *group_cols: str
) -> DataFrame:
    """Count child rows per parent key, with a ``found`` flag for whether the parent exists.

    Aggregating before the join avoids skew from hot parent keys.
    """
    counts = children.groupBy(key, *group_cols).agg(count("*").alias("row_count"))
    counts = counts.join(parents.select(key, lit(True).alias("found")), key, "left")
    return counts.withColumn("found", col("found").isNotNull())


def _find_missing_parent_ids(source: OrderSystem, fk: ForeignKey) -> DataFrame:
    join_key = fk.parent.key[0]
    counts = _count_per_parent(source.read(fk.child), source.read(fk.parent), join_key)
    return counts.filter("NOT found").select(
        col(join_key).alias("parent_id"), col("row_count").alias("issue_count")
    )


def _build_check_result(
    rows: DataFrame, table: Table, name: str, issues: Column, ids: Column
) -> DataFrame:
    return rows.agg(
        lit(table.name).alias("table_name"),
        lit(name).alias("check_type"),
        issues.alias("issue_count"),
        ids.alias("order_ids"),
    )
