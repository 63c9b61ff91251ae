"""Shared helpers for the ``sql`` modules, which define expected job results in DuckDB SQL.

These reference queries favor clarity over scale. Tests compare the Spark jobs against them.
"""

# One denormalized row per sale. Follow with a SELECT, or add CTEs with ", more AS (...)".
SALES_CTE = """
WITH sale AS (
    SELECT l.* EXCLUDE (row_id, tbl_last_dt), c.* EXCLUDE (row_id, tbl_last_dt),
           o.order_priority, p.product_name, s.subcategory_name, g.category_name,
           year(l.ship_date)::INT AS year, month(l.ship_date)::INT AS month,
           EXISTS (SELECT 1 FROM src_return r WHERE r.order_id = l.order_id) AS returned
    FROM src_order_product l
    JOIN src_order o ON o.order_id = l.order_id
    JOIN src_customer c ON c.customer_id = o.customer_id
    JOIN src_product p ON p.product_id = l.product_id
    LEFT JOIN src_subcategory s ON s.subcategory_id = p.subcategory_id
    LEFT JOIN src_category g ON g.category_id = s.category_id
), return_fact AS (
    SELECT r.*, o.order_date, c.customer_id, c.customer_name
    FROM src_return r
    JOIN src_order o ON o.order_id = r.order_id
    JOIN src_customer c ON c.customer_id = o.customer_id
)"""

# Unicode whitespace, for use inside a regex character class.
WHITESPACE = r"\t-\r\x{85}\p{Z}"


def cast_money(expression: str) -> str:
    """Return SQL that casts an expression to the decimal type used for monetary totals."""
    return f"CAST({expression} AS DECIMAL(22,2))"


def rounded_divide(dividend: str, divisor: str, places: int = 2) -> str:
    """Return SQL dividing two amounts with exact rounding. DuckDB divides decimals as doubles."""
    numer, denom = (
        f"CAST(({operand}) * 100 AS HUGEINT)" for operand in (dividend, divisor)
    )
    unscaled = f"((2 * abs({numer}) * {10**places} + abs({denom})) // nullif(2 * abs({denom}), 0))"
    scale_factor = f"{10**-places:.{places}f}"
    signed = f"CAST(sign({numer}) * sign({denom}) * {unscaled} AS DECIMAL(22,0))"
    return f"CAST({signed} * {scale_factor} AS DECIMAL(22,{places}))"


def percentage(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded percentage."""
    return f"100 * ({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


def strip_whitespace(expression: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({expression}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def split_words(expression: str, separators: str = "") -> str:
    """Return SQL that splits a string on whitespace and any additional separators."""
    return f"regexp_extract_all({expression}, '[^{WHITESPACE}{separators}]+')"


def masked_name(expression: str) -> str:
    """Return SQL that masks all but the first character of each word in a name."""
    words = f"[left(word, 1) || repeat('*', length(word) - 1) FOR word IN {split_words(expression)}]"
    return f"coalesce(nullif(array_to_string({words}, ' '), ''), '***')"
