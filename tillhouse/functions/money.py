"""Exact monetary arithmetic: sums, ratios and profit formulas."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when

AMOUNT_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(5,2)"
TOTAL_TYPE = "decimal(22,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts and cast to ``TOTAL_TYPE`` so repeated aggregation does not widen the type."""
    return F.sum(amount).cast(TOTAL_TYPE)


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2).cast(TOTAL_TYPE)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is zero."""
    return ratio(part * 100, whole)


def rounded_ratio(dividend: Column, divisor: Column, scale: int = 2) -> Column:
    """Divide and round half away from zero to ``scale`` places; return null for a zero divisor.

    Decimal division already rounds, and double rounding can be off by a cent. Subtracting the
    remainder first gives an exact quotient with at most ``scale + 1`` decimal places.
    """
    divisor = when(divisor != 0, divisor)
    remainder = dividend % (divisor * lit(Decimal(1).scaleb(-scale - 1)))
    return F.round((dividend - remainder) / divisor, scale).cast(f"decimal(22,{scale})")


def rounded_percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(part * 100, whole, scale)


def profit_before_shipping(sales: Column, discount_rate: Column) -> Column:
    """Return sales net of discount, the warehouse's estimate when a line's profit is missing."""
    return sales - discount_rate * sales


def profit_from_rate(
    sales: Column, discount_rate: Column, shipping_cost: Column
) -> Column:
    """Calculate profit for an uploaded order line, whose discount is a rate between 0 and 1."""
    return sales * (1 - discount_rate) - shipping_cost


def profit_from_percent(
    sales: Column, discount_percent: Column, shipping_cost: Column
) -> Column:
    """Calculate profit for an order line entered in a form, whose discount is a percentage."""
    return profit_from_rate(sales, percent_to_rate(discount_percent), shipping_cost)


def percent_to_rate(percentage: Column) -> Column:
    """Convert a percentage to an exact rate: 12.5 becomes 0.125."""
    return percentage * lit(Decimal("0.01"))
