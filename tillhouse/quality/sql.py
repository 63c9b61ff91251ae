"""Reference SQL for the data quality jobs, computed from the source tables."""

from tillhouse.plans.sql import cast_money, rounded_divide
from tillhouse.quality.profile import PROFILED_TABLES
from tillhouse.sources.schemas import SOURCE_TABLES

_UNION = "\nUNION ALL "
_NO_ORDER = "NOT EXISTS (FROM src_order o WHERE o.order_id = t.order_id)"
_NO_CUSTOMER = "customer_id NOT IN (SELECT customer_id FROM src_customer)"


def _coalesce_to_na(*columns: str) -> str:
    return ", ".join(f"coalesce({name}, 'N/A') AS {name}" for name in columns)


CUSTOMER_VERDICTS = f"""
SELECT customer_id, row_id IS NOT NULL AS is_valid, {_coalesce_to_na("customer_name", "segment_name")},
       if(is_valid, 'Valid', 'Customer not found') AS message
FROM (SELECT DISTINCT customer_id FROM src_order) LEFT JOIN src_customer USING (customer_id)"""

PRODUCT_VERDICTS = f"""
SELECT product_id, p.row_id IS NOT NULL AS is_valid,
       {_coalesce_to_na("product_name", "subcategory_name", "category_name")},
       if(is_valid, 'Valid', 'Product not found') AS message
FROM (SELECT DISTINCT product_id FROM src_order_product)
LEFT JOIN src_product p USING (product_id)
LEFT JOIN src_subcategory USING (subcategory_id)
LEFT JOIN src_category USING (category_id)"""

ORDER_VERDICTS = f"""
SELECT order_id, o.row_id IS NOT NULL AS is_valid, {_coalesce_to_na("customer_id", "customer_name")},
       (SELECT count(*) FROM src_order_product l WHERE l.order_id = ids.order_id) AS product_count,
       if(is_valid, 'Valid', 'Order not found') AS message
FROM (SELECT order_id FROM src_order_product UNION SELECT order_id FROM src_return
      UNION SELECT order_id FROM entry_forms) ids
LEFT JOIN src_order o USING (order_id)
LEFT JOIN src_customer USING (customer_id)
WHERE order_id IS NOT NULL"""

RETURN_VERDICTS = f"""
SELECT return_id, tbl_last_dt IS NOT NULL AS is_valid,
       {_coalesce_to_na("order_id", "return_status", "return_region")},
       CASE WHEN tbl_last_dt IS NULL THEN 'Return not found'
            WHEN t.order_id IS NULL THEN 'Order reference missing'
            WHEN {_NO_ORDER} THEN 'Referenced order not found' ELSE 'Valid' END AS message
FROM (SELECT return_id FROM src_return UNION SELECT return_row.return_id FROM src_changes)
LEFT JOIN src_return t USING (return_id)
WHERE return_id IS NOT NULL"""

MISSING_PARENTS = f"""
SELECT 'src_order_product' AS table_name, 'src_order' AS parent_table, order_id AS parent_id,
       count(*) AS issue_count
FROM src_order_product t WHERE {_NO_ORDER} GROUP BY order_id
UNION ALL SELECT 'src_return', 'src_order', order_id, count(*)
FROM src_return t WHERE {_NO_ORDER} GROUP BY order_id
UNION ALL SELECT 'src_order', 'src_customer', customer_id, count(*)
FROM src_order WHERE {_NO_CUSTOMER} GROUP BY customer_id"""

INTEGRITY_CHECKS = _UNION.join(
    [
        *(f"""SELECT '{name}' AS table_name, 'Orphaned Records' AS check_type,
       count(*) AS issue_count,
       coalesce(string_agg(DISTINCT order_id, ', ' ORDER BY order_id), '') AS order_ids
FROM {name} t WHERE {_NO_ORDER}""" for name in ("src_order_product", "src_return")),
        f"SELECT 'src_order', 'Missing Customer', count(*), '' FROM src_order WHERE {_NO_CUSTOMER}",
        """SELECT 'src_product', 'NULL Values', count(*), '' FROM src_product
WHERE product_id || product_name || subcategory_id IS NULL""",
    ]
)

QUALITY_SCORES = f"""
SELECT *, {rounded_divide("100 * valid_count", "total_count")} AS quality_percentage
FROM (
    SELECT 'src_customer' AS entity, count(*) AS total_count,
           count(customer_id || customer_name) AS valid_count, 0::BIGINT AS orphaned_count
    FROM src_customer
    UNION ALL SELECT 'src_product', count(*), count(product_id || product_name || subcategory_id), 0
    FROM src_product
    UNION ALL SELECT 'src_order', count(*), count(*) FILTER (NOT {_NO_CUSTOMER}),
                     count(*) FILTER ({_NO_CUSTOMER})
    FROM src_order
    UNION ALL SELECT 'src_return', count(*), count(return_id || order_id),
                     count(order_id) FILTER ({_NO_ORDER})
    FROM src_return t
)"""


def _deletion_counts_sql(
    name: str, delete_condition: str, extra_columns: str = ""
) -> str:
    return f"""SELECT '{name}' AS table_name, count(*) AS rows_before,
       count(*) FILTER (doomed) AS deleted_rows, rows_before - deleted_rows AS rows_after {extra_columns}
FROM (SELECT order_id, order_id IS NOT NULL AND {delete_condition} AS doomed FROM {name} t)"""


DELETED_ORPHANS = _UNION.join(
    _deletion_counts_sql(
        name, _NO_ORDER, ", count(DISTINCT order_id) FILTER (doomed) AS missing_orders"
    )
    for name in ("src_order_product", "src_return")
)

DELETED_TRIAL_ORDERS = _UNION.join(
    _deletion_counts_sql(name, "starts_with(order_id, 'TEST-')")
    for name in ("src_return", "src_order_product", "src_order")
)


def _column_profile_sql(table: str, column: str, is_numeric: bool) -> str:
    value = f"{column}::DOUBLE" if is_numeric else "NULL::DOUBLE"
    distinct_count = "NULL::BIGINT" if is_numeric else f"count(DISTINCT [{column}])"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       min({value}) AS min_value, max({value}) AS max_value, avg({value}) AS mean_value,
       {distinct_count} AS distinct_values
FROM {table}"""


COLUMN_PROFILES = _UNION.join(
    _column_profile_sql(
        table.name, name, dtype.startswith(("int", "bigint", "decimal"))
    )
    for table in PROFILED_TABLES
    for name, dtype in table.columns.items()
)

# Assumes the stored column types match the declared schema.
DATA_DICTIONARY = _UNION.join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS position,
       '{dtype}' AS data_type, {name in table.key} AS is_key,
       {name in table.optional} AS is_nullable, count(*) - count({name}) AS null_rows,
       is_nullable OR null_rows = 0 AS conforms
FROM {table.name}"""
    for table in SOURCE_TABLES
    for position, (name, dtype) in enumerate(table.columns.items(), start=1)
)

PROFIT_AUDIT = _UNION.join(
    f"""SELECT '{name}' AS formula, count(*) AS line_count,
       count(*) FILTER (computed = profit) AS matching_lines,
       {cast_money("sum(computed)")} AS computed_profit, {cast_money("sum(profit)")} AS stored_profit,
       {cast_money("max(abs(computed - profit))")} AS max_gap
FROM (SELECT profit, round({formula}, 2) AS computed
      FROM (SELECT * REPLACE ({cast_money("sales")} AS sales) FROM src_order_product))"""
    for name, formula in {
        "warehouse": "sales * (1 - discount)",
        "loader": "sales * (1 - discount) - shipping_cost",
        "form": "sales * (1 - discount * 0.01) - shipping_cost",
    }.items()
)
