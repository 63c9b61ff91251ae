"""Reporting views of sales and returns, backed by either the order system or the warehouse.

A *sale* is an order line whose product, order and order's customer all exist. A return applies to
every sale in its order, regardless of status. Reports request the attributes they need, and only
the tables that provide them are read:

* customer: ``CUSTOMER_ATTRIBUTES``
* product: ``PRODUCT_ATTRIBUTES``
* order: ``order_priority`` and ``order_returns`` (the return count, or null if there are none);
  the latter also adds ``returned_order``, the order id if the order has any returns
* order line: its own columns, and the ``year`` and ``month`` of its ship date

Every view has the additive columns ``AMOUNT_COLUMNS`` and ``lines``, so the aggregates in
:mod:`tillhouse.plans.measures` mean the same on individual sales and on pre-aggregated totals.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillhouse.functions.dates import year_and_month
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import found_in, lookup, shuffled
from tillhouse.plans.hierarchy import join_product_hierarchy
from tillhouse.sources.order_system import OrderSystem, TableReader
from tillhouse.sources.schemas import (
    CATEGORY,
    CUSTOMER,
    LINE,
    ORDER,
    PRODUCT,
    RETURN,
    SUBCATEGORY,
    Table,
)
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Store
from tillhouse.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_RETURN,
    FACT_SALES,
    RUN_LOG,
)

AMOUNT_COLUMNS = ("sales", "profit", "quantity", "shipping_cost")
PRODUCT_ATTRIBUTES = ("product_name", "subcategory_name", "category_name")
CUSTOMER_ATTRIBUTES = (
    "customer_id",
    "customer_name",
    "country",
    "state",
    "city",
    "postal_code",
    "market",
    "region",
    "segment_name",
)


class Mart(ABC):
    """Base class for the views that reports query."""

    customer_key: str
    product_key: str

    def __init__(self, tables: TableReader, only_products: DataFrame | None = None):
        self._tables = tables
        self._only_products = only_products

    @abstractmethod
    def narrowed_to(self, products: DataFrame) -> "Mart":
        """Return a mart whose sales are filtered to the given products before any other join."""

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return all customers, including those with no sales."""

    @abstractmethod
    def products(self, *attributes: str) -> DataFrame:
        """Return all products, including unsold ones, with at least the requested attributes."""

    @abstractmethod
    def returns(self) -> DataFrame:
        """Read returns for joining to sales on ``order_id``: at least all that match a sale."""

    @abstractmethod
    def return_facts(self) -> DataFrame:
        """Read the returns whose order and order's customer exist, with the ``order_date``."""

    @abstractmethod
    def _sales(
        self, attributes: Sequence[str], joined_later: str | None = None
    ) -> DataFrame:
        """Return sales with the attributes, leaving the join on ``joined_later`` to the caller."""

    def sales(self, *attributes: str) -> DataFrame:
        """Return one row per sale."""
        return self._sales(attributes).withColumn("lines", lit(1))

    def returned_sales(self, *attributes: str) -> DataFrame:
        """Return one row per sale whose order has a return, with ``order_returns``."""
        return self.sales("order_returns", *attributes).filter(
            col("order_returns").isNotNull()
        )

    def customer_totals(self, *group_keys: str) -> DataFrame:
        """Aggregate sales by customer and ``group_keys``, and add all customer attributes.

        Sales are aggregated before the customer join, so the walk-in account does not skew it and
        names and addresses are not shuffled with the order lines.
        """
        totals = self._add_up(self.customer_key, group_keys)
        join = lookup if group_keys else DataFrame.join
        return join(totals, self.customers(), self.customer_key)

    def product_totals(self, *attributes: str) -> DataFrame:
        """Aggregate sales by product and by any non-product ``attributes``.

        Like :meth:`customer_totals`, this aggregates first so best sellers do not skew the join.
        """
        group_keys = [name for name in attributes if name not in PRODUCT_ATTRIBUTES]
        totals = self._add_up(self.product_key, group_keys)
        join = lookup if group_keys else DataFrame.join
        return join(totals, self.products(*attributes), self.product_key)

    def _add_up(self, dimension_key: str, group_keys: Sequence[str]) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in AMOUNT_COLUMNS]
        sales = self._sales(group_keys, joined_later=dimension_key)
        return sales.groupBy(dimension_key, *group_keys).agg(
            count("*").alias("lines"), *sums
        )

    def _returns_per_order(self) -> DataFrame:
        return_counts = (
            self.returns().groupBy("order_id").agg(count("*").alias("order_returns"))
        )
        return return_counts.withColumn("returned_order", col("order_id"))

    def _lines(self, table: Table) -> DataFrame:
        lines = self._tables.read(table)
        products = self._only_products
        return (
            lines if products is None else found_in(lines, products, self.product_key)
        )


class SourceMart(Mart):
    """Mart that reads directly from the order system, where any row may be orphaned."""

    customer_key = "customer_id"
    product_key = "product_id"

    def narrowed_to(self, products: DataFrame) -> Mart:
        return SourceMart(self._tables, products)

    def customers(self) -> DataFrame:
        return self._tables.read(CUSTOMER).select(*CUSTOMER_ATTRIBUTES)

    def products(self, *attributes: str) -> DataFrame:
        products = self._tables.read(PRODUCT).select(*PRODUCT.business_columns)
        if "category_name" in attributes:
            return join_product_hierarchy(
                products, self._tables.read(SUBCATEGORY), self._tables.read(CATEGORY)
            )
        if "subcategory_name" in attributes:
            return join_product_hierarchy(products, self._tables.read(SUBCATEGORY))
        return products

    def returns(self) -> DataFrame:
        return self._tables.read(RETURN).select(*RETURN.business_columns)

    def return_facts(self) -> DataFrame:
        orders = found_in(self._orders(), self.customers(), "customer_id")
        return lookup(self.returns(), orders, "order_id")

    def _sales(
        self, attributes: Sequence[str], joined_later: str | None = None
    ) -> DataFrame:
        # Join customers and returns to the orders, which have fewer rows than the order lines.
        orders = self._orders()
        if "order_returns" in attributes:
            orders = orders.join(self._returns_per_order(), "order_id", "left")
        if joined_later != "customer_id":
            requested = _filter_attributes(attributes, CUSTOMER_ATTRIBUTES)
            orders = _join_parent(orders, self.customers(), "customer_id", requested)
        lines = self._lines(LINE).select(*LINE.business_columns)
        sales = lookup(lines, orders, "order_id")
        if joined_later != "product_id":
            requested = _filter_attributes(attributes, PRODUCT_ATTRIBUTES)
            sales = _join_parent(
                sales, self.products(*requested), "product_id", requested
            )
        return sales.withColumns(year_and_month("ship_date"))

    def _orders(self) -> DataFrame:
        return self._tables.read(ORDER).select(*ORDER.business_columns)


class StarMart(Mart):
    """Mart over the warehouse, where referential integrity holds and joins only add attributes."""

    customer_key = "customer_key"
    product_key = "product_key"

    def narrowed_to(self, products: DataFrame) -> Mart:
        return StarMart(self._tables, products)

    def customers(self) -> DataFrame:
        return self._tables.read(DIM_CUSTOMER).select(
            "customer_key", *CUSTOMER_ATTRIBUTES
        )

    def products(self, *attributes: str) -> DataFrame:
        return self._tables.read(DIM_PRODUCT).select("product_key", *PRODUCT_ATTRIBUTES)

    def returns(self) -> DataFrame:
        return self.return_facts().select(*RETURN.business_columns)

    def return_facts(self) -> DataFrame:
        return self._tables.read(FACT_RETURN)

    def _sales(
        self, attributes: Sequence[str], joined_later: str | None = None
    ) -> DataFrame:
        sales = self._lines(FACT_SALES)
        if "order_returns" in attributes:
            # Only sales with a return key have returns to count, so the rest skip the join.
            is_returned = isnotnull("return_key")
            return_counts = shuffled(self._returns_per_order())
            returned_df = lookup(
                sales.filter(is_returned), return_counts, "order_id", "left"
            )
            sales = union_by_name([returned_df, sales.filter(~is_returned)])
        for join_key, dimension_df in self._dimensions(attributes).items():
            sales = lookup(sales, dimension_df, join_key)
        return sales

    def _dimensions(self, attributes: Sequence[str]) -> dict[str, DataFrame]:
        """Return the required dimensions by join key, projected to the requested attributes."""
        dimensions = {}
        if requested := _filter_attributes(attributes, CUSTOMER_ATTRIBUTES):
            dimensions["customer_key"] = self.customers().select(
                "customer_key", *requested
            )
        if requested := _filter_attributes(attributes, PRODUCT_ATTRIBUTES):
            dimensions["product_key"] = self.products().select(
                "product_key", *requested
            )
        return dimensions


class CachedStarMart(StarMart):
    """Mart for concurrent reports that materializes totals on first use and then reuses them.

    Totals are cached with their dimension attributes, because a broadcast join would collect the
    whole dimension again for every report. Returned sales are cached as well.
    """

    def __init__(self, tables: TableReader, scratch: Scratch):
        super().__init__(tables)
        self._scratch = scratch
        self._saved: dict[tuple[str, ...], DataFrame] = {}
        self._locks: dict[tuple[str, ...], Lock] = {}

    def returned_sales(self, *attributes: str) -> DataFrame:
        sales = self._once(("returned",), super().returned_sales)
        for join_key, dimension_df in self._dimensions(attributes).items():
            sales = lookup(sales, shuffled(dimension_df), join_key)
        return sales

    def customer_totals(self, *group_keys: str) -> DataFrame:
        return self._once(
            (self.customer_key, *group_keys),
            partial(super().customer_totals, *group_keys),
        )

    def product_totals(self, *attributes: str) -> DataFrame:
        group_keys = [name for name in attributes if name not in PRODUCT_ATTRIBUTES]
        return self._once(
            (self.product_key, *group_keys),
            partial(super().product_totals, *group_keys),
        )

    def _add_up(self, dimension_key: str, group_keys: Sequence[str]) -> DataFrame:
        return shuffled(super()._add_up(dimension_key, group_keys))

    def _once(
        self, cache_key: tuple[str, ...], build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._saved:
                self._saved[cache_key] = self._scratch.save(build_df())
        return self._saved[cache_key]


# A report's data source: a warehouse directory, an order system directory, or an open mart.
Location = str | Mart


def open_mart(spark: SparkSession, location: Location) -> Mart:
    """Open the mart at a location. A directory with a run log is treated as a warehouse."""
    if isinstance(location, Mart):
        return location
    store = Store(spark, location)
    return (
        StarMart(store)
        if store.has(RUN_LOG)
        else SourceMart(OrderSystem(spark, location))
    )


def _filter_attributes(
    attributes: Sequence[str], available: Sequence[str]
) -> list[str]:
    return [name for name in attributes if name in available]


def _join_parent(
    df: DataFrame, parent_df: DataFrame, join_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the rows that have a matching parent, with the requested parent attributes."""
    parent_columns = [name for name in attributes if name != join_key]
    return lookup(
        df,
        parent_df.select(join_key, *parent_columns),
        join_key,
        "inner" if parent_columns else "left_semi",
    )
