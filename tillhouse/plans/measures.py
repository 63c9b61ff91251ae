"""Shared aggregate expressions for report measures, each aliased to its output column name.

They can aggregate any view in :mod:`tillhouse.plans.mart`. Averages and percentages are doubles
when unrounded and exact decimals when rounded. Division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tillhouse.functions.money import ratio, rounded_percent, rounded_ratio, total


def sale_count() -> Column:
    """Return the number of sales, counting order lines rather than orders."""
    return zeroifnull(F.sum("lines")).alias("sale_count")


def total_sales() -> Column:
    """Return total revenue."""
    return total("sales").alias("total_sales")


def total_profit() -> Column:
    """Return total profit, using the values stored by the order system."""
    return total("profit").alias("total_profit")


def total_shipping() -> Column:
    """Return total shipping cost."""
    return total("shipping_cost").alias("total_shipping")


def total_units() -> Column:
    """Return total units sold."""
    return F.sum("quantity").alias("total_units")


def profit_margin_pct(places: int = 2) -> Column:
    """Return profit as a rounded percentage of revenue."""
    return rounded_percent(total("profit"), total("sales"), places).alias(
        "profit_margin_pct"
    )


def mean_per_sale(amount_col: str, alias: str) -> Column:
    """Return the unrounded average amount per sale."""
    return ratio(F.sum(amount_col), F.sum("lines")).alias(alias)


def rounded_mean_per_sale(amount_col: str, alias: str) -> Column:
    """Return the average amount per sale, rounded to cents."""
    return rounded_ratio(total(amount_col), F.sum("lines")).alias(alias)


def unique_customers() -> Column:
    """Count customers. Only valid on ``customer_totals()``, which has one row per customer."""
    return count("*").alias("unique_customers")


def returned_sales() -> Column:
    """Count sales with at least one return. Requires the ``order_returns`` column."""
    return _returned_line_count().alias("returned_sales")


def return_rate_pct() -> Column:
    """Compute the rounded percentage of sales with a return. Requires ``order_returns``."""
    return rounded_percent(_returned_line_count(), F.sum("lines")).alias(
        "return_rate_pct"
    )


def _returned_line_count() -> Column:
    return F.sum(when(col("order_returns").isNotNull(), col("lines")).otherwise(0))
